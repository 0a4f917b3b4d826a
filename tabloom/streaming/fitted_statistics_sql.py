"""DuckDB reference queries for the final results of `fitted_statistics`."""

from tabloom.plans.loans.exploration_sql import MEASURE_VALUES
from tabloom.plans.trips.encodings_sql import TARGET_ENCODINGS

SCALER_STATISTICS = f"""
SELECT column_name, count(x) AS value_count, count(*) - count(x) AS missing_count,
    avg(x) AS mean, stddev_pop(x) AS deviation
FROM ({MEASURE_VALUES}) GROUP BY column_name
"""

TRAINED_LEVEL_ENCODINGS = f"""
SELECT column_name, level_text, train_count, level_mean, encoded_sharp AS encoded
FROM ({TARGET_ENCODINGS}) WHERE train_count > 0
"""
