"""DuckDB SQL equivalent of the inference-only job in `network_jobs`."""

from tabloom.plans.fragments_sql import saved_model_output_query, saved_features_query
from tabloom.plans.trips.tables import COUNT_COLS, CATEGORICAL_COLS

_VECTORS = (
    f"({saved_features_query('trip_test', 'trip', COUNT_COLS, CATEGORICAL_COLS)})"
)

SAVED_NETWORK_CLASSES = f"""
SELECT trip_id, features[1] AS logit_0, features[2] AS logit_1, features[3] AS logit_2,
    list_position(features, list_max(features)) - 1 AS predicted
FROM ({saved_model_output_query(_VECTORS, "trip_network", layers=3)})
"""
