"""DuckDB SQL reference queries for the `saved_models` jobs."""

from tabloom.plans.fragments_sql import (
    classification_report_query,
    saved_model_output_query,
    saved_features_query,
)
from tabloom.plans.loans.features_sql import AFFORDABILITY
from tabloom.plans.loans.recipes import NUMERIC_COLS
from tabloom.plans.loans.tables import CATEGORICAL_COLS

_LAYER_COUNTS = {"loan_logistic": 1, "loan_svm": 1, "loan_network": 4}


def _feature_vectors_query(source: str) -> str:
    return saved_features_query(
        f"(SELECT *, {AFFORDABILITY} FROM {source})",
        "loan",
        NUMERIC_COLS,
        CATEGORICAL_COLS,
    )


def margins_query(source: str, *models: str) -> str:
    """Build a query that adds each model's name, ``margin`` and probability ``p`` to `source`."""
    return " UNION ALL ".join(
        f"""SELECT *, '{model}' AS model_name, features[1] AS margin, 1 / (1 + exp(-margin)) AS p
            FROM ({saved_model_output_query(f"({_feature_vectors_query(source)})", model, _LAYER_COUNTS[model])})"""
        for model in models
    )


FEATURE_VECTORS = (
    f"SELECT profile_id, features FROM ({_feature_vectors_query('loan_test')})"
)

LINEAR_SCORES = f"""
SELECT model_name, profile_id, margin,
    CASE WHEN model_name = 'loan_logistic' THEN p END AS probability, (margin > 0)::INT AS predicted
FROM ({margins_query("loan_test", "loan_logistic", "loan_svm")})
"""

NETWORK_SCORES = f"""
SELECT profile_id, margin AS logit, p AS probability,
    (p > 0.5)::INT AS predicted, (p > 0.65)::INT AS predicted_strict
FROM ({margins_query("loan_test", "loan_network")})
"""

BACK_TEST_REPORT = f"""
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (risk_flag = class) AS support,
        count(*) FILTER (guess = class) AS predicted,
        count(*) FILTER (guess = class AND risk_flag = class) AS correct
    FROM (SELECT model_name, risk_flag, (margin > 0)::INT AS guess, unnest([0, 1]) AS class
          FROM ({margins_query("loan_train", *_LAYER_COUNTS)}))
    GROUP BY ALL)
SELECT * FROM ({classification_report_query("classes", "model_name")})
"""
