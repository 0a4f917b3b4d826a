"""DuckDB reference queries for the loan `exploration` jobs."""

from tabloom.plans.fragments_sql import (
    FINITE,
    column_summary_query,
    correlation_query,
    union_per_column,
)
from tabloom.plans.loans.tables import CATEGORICAL_COLS, MEASURE_COLS, TRAIN_TABLE

MEASURE_VALUES = union_per_column(
    f"SELECT profile_id AS row_no, '{{c}}' AS column_name, {FINITE} AS x, risk_flag"
    " FROM loan_train",
    MEASURE_COLS,
)
_LEVELS = union_per_column(
    "SELECT '{c}' AS column_name, {c} AS level_text, risk_flag FROM loan_train",
    CATEGORICAL_COLS,
)

COLUMN_PROFILE = column_summary_query("loan_train", TRAIN_TABLE.types)

LABEL_COUNTS_BY_LEVEL = f"""
SELECT *, count(*) AS row_count FROM ({_LEVELS}) WHERE level_text IS NOT NULL GROUP BY ALL
"""

MEASURE_CORRELATIONS = (
    f"WITH numbers AS ({MEASURE_VALUES}) {correlation_query('numbers')}"
)

BINNED_MUTUAL_INFORMATION = f"""
WITH binned AS (
    {_LEVELS} UNION ALL
    SELECT column_name, CASE WHEN x IS NOT NULL THEN (
            10 * (rank() OVER (PARTITION BY column_name ORDER BY x NULLS LAST) - 1)
            // greatest(count(x) OVER (PARTITION BY column_name), 1))::VARCHAR END, risk_flag
    FROM ({MEASURE_VALUES})),
cells AS (SELECT *, count(*) / (SELECT count(*) FROM loan_train) AS p FROM binned GROUP BY 1, 2, 3),
terms AS (
    SELECT *, p * ln(p / sum(p) OVER (PARTITION BY column_name, level_text)
                       / sum(p) OVER (PARTITION BY column_name, risk_flag)) AS term
    FROM cells)
SELECT column_name, count(DISTINCT [level_text]) AS bin_count,
    greatest(sum(term), 0) AS information,
    row_number() OVER (ORDER BY round(information, 12) DESC, column_name)::INT AS place
FROM terms GROUP BY column_name
"""
