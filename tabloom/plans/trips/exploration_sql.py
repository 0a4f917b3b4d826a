"""DuckDB SQL reference queries for the trip `exploration` jobs."""

from tabloom.plans.fragments_sql import (
    FINITE,
    column_summary_query,
    correlation_query,
    render_per_column,
    union_per_column,
)
from tabloom.plans.trips.encodings_sql import ALL_TRIPS, BAND_CODES
from tabloom.plans.trips.features_sql import YES_NO_COLUMNS
from tabloom.plans.trips.recipes import BANDS
from tabloom.plans.trips.tables import (
    COUNT_COLS,
    LABEL,
    TEST_TABLE,
    CATEGORICAL_COLS,
    TRAIN_TABLE,
    YES_NO,
)

_LABELLED = "SELECT * FROM trip_train WHERE spend_category IS NOT NULL"

COLUMN_PROFILES = f"""
SELECT split, column_name, data_type, row_count, missing_count, missing_percent,
    row_number() OVER (PARTITION BY split ORDER BY missing_count DESC, column_name)::INT
        AS missing_rank,
    mean, std, minimum, q1, median, q3, maximum
FROM (SELECT 'train' AS split, * FROM ({column_summary_query("trip_train", TRAIN_TABLE.types)})
      UNION ALL SELECT 'test', * FROM ({column_summary_query("trip_test", TEST_TABLE.types)}))
"""

_TEXT_VALUES = """
    SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, false AS is_number,
        list_sort(list_distinct(list({c}))) = ['No', 'Yes'] AS is_yes_no FROM labelled"""

COLUMN_ROLES = f"""
WITH labelled AS ({_LABELLED})
SELECT column_name, distinct_count,
    CASE WHEN distinct_count = 2 THEN 'binary' WHEN is_number THEN 'numeric'
         WHEN distinct_count <= 10 THEN 'low_cardinality'
         ELSE 'high_cardinality' END AS column_role,
    is_yes_no
FROM ({union_per_column(_TEXT_VALUES, CATEGORICAL_COLS)} UNION ALL
      {union_per_column(f"SELECT '{{c}}', count(DISTINCT {FINITE}), true, false FROM labelled", COUNT_COLS)})
"""

LEVEL_INVENTORY = f"""
WITH trips AS ({ALL_TRIPS})
SELECT column_name, level_text, count(*) FILTER (split = 'train') AS train_count,
    count(*) FILTER (split = 'test') AS test_count
FROM ({union_per_column("SELECT split, '{c}' AS column_name, {c} AS level_text FROM trips", CATEGORICAL_COLS)})
GROUP BY ALL
"""

_NUMBER = f"SELECT row_no, '{{c}}' AS column_name, {FINITE} AS x FROM coded"

COLUMN_CORRELATIONS = f"""
WITH coded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * REPLACE ({BAND_CODES},
        {render_per_column("CASE {c} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS {c}", YES_NO)})
    FROM ({_LABELLED})),
numbers AS (
    {union_per_column(_NUMBER, [LABEL, *COUNT_COLS, *BANDS])} UNION ALL
    SELECT * FROM ({union_per_column(_NUMBER, YES_NO)})
    WHERE column_name IN (SELECT column_name FROM ({YES_NO_COLUMNS})))
{correlation_query("numbers")}
"""

SPENDING_CORRELATIONS = f"""
SELECT *, place <= 15 AS in_top, place > count(*) OVER () - 10 AS in_bottom
FROM (SELECT column_a AS column_name, pair_count, correlation,
        row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_a)::INT AS place
      FROM ({COLUMN_CORRELATIONS}) WHERE column_b = 'spend_category')
"""

_LEVEL_SPEND = """
    SELECT '{c}' AS column_name, {c} AS level_text, count(*) AS row_count,
        sum(spend_category)::DOUBLE / count(*) AS mean_spend
    FROM trip_train WHERE spend_category IS NOT NULL AND {c} IS NOT NULL GROUP BY {c}"""
_MEAN_SPEND = union_per_column(
    _LEVEL_SPEND, ["country", "main_activity", "visit_purpose", "travel_companions"]
)

SPENDING_BY_LEVEL = f"""
SELECT *,
    row_number() OVER (PARTITION BY column_name ORDER BY mean_spend, level_text)::INT AS place,
    place <= 10 AS in_lowest_ten
FROM ({_MEAN_SPEND})
"""

TOP_SPENDING_LEVELS = f"""
SELECT * FROM ({_MEAN_SPEND})
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY mean_spend DESC, level_text) <= 10
"""
