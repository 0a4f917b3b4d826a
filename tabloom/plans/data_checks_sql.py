"""DuckDB reference queries for `data_checks`."""

from tabloom.plans.fragments_sql import union_per_column
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import tables as trips

CLASS_BALANCE = """
WITH classes AS (
    SELECT 'loan' AS task, risk_flag AS label, count(*) AS row_count FROM loan_train GROUP BY ALL
    UNION ALL
    SELECT 'trip', spend_category, count(*) FROM trip_train
    WHERE spend_category IS NOT NULL GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER of_task AS share,
    sum(row_count) OVER of_task / (count(*) OVER of_task * row_count) AS balanced_weight,
    CASE WHEN task = 'trip' THEN NULL WHEN label = 0 THEN 1
         ELSE (SELECT count(*) FROM loan_train WHERE risk_flag = 0) / row_count
    END AS imbalance_weight
FROM classes WINDOW of_task AS (PARTITION BY task)
"""

_YES_NO_VALUES = " UNION ALL ".join(
    union_per_column(f"SELECT '{table}', '{{c}}', {{c}} FROM {table}", columns)
    for table, columns in {
        "loan_train": loans.YES_NO_COLS,
        "loan_test": loans.YES_NO_COLS,
        "trip_train": trips.YES_NO,
        "trip_test": trips.YES_NO,
    }.items()
)

YES_NO_COUNTS = f"""
WITH answers AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, t) AS n
    FROM ({_YES_NO_VALUES}) AS stacked (table_name, column_name, t))
SELECT table_name, column_name,
    count(*) FILTER (t = 'Yes') AS yes_count, count(*) FILTER (t = 'No') AS no_count,
    count(*) FILTER (t IS NULL) AS null_count,
    count(*) FILTER (t NOT IN ('Yes', 'No')) AS other_count,
    first(t ORDER BY n DESC, t) FILTER (t NOT IN ('Yes', 'No')) AS commonest_other,
    other_count = 0 AS is_valid
FROM answers GROUP BY table_name, column_name
"""
