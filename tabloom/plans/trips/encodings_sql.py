"""DuckDB SQL reference queries for the trip `encodings` jobs."""

from tabloom.plans.fragments_sql import FINITE, render_per_column, union_per_column
from tabloom.plans.trips.recipes import (
    DUMMY_CANDIDATES,
    LABEL_ENCODED_COLS,
    TARGET_ENCODED_COLS,
)
from tabloom.plans.trips.tables import HEAD_COUNT_COLS, YES_NO

ALL_TRIPS = """
    SELECT 'train' AS split, * FROM trip_train UNION ALL SELECT 'test', *, NULL FROM trip_test"""
USABLE_TRIPS = (
    f"SELECT * FROM ({ALL_TRIPS}) WHERE split = 'test' OR spend_category IS NOT NULL"
)

BAND_CODES = """
    coalesce(list_position(['15-24', '25-44', '45-64', '65+'], age_group), 0) AS age_group,
    coalesce(list_position(['0-7', '8-14', '15-30', '31-60', '61-90', '90+'],
        days_booked_before_trip), 0) AS days_booked_before_trip,
    coalesce(list_position(['1-3', '4-6', '7-14', '15-30', '30+'], total_trip_days), 0)
        AS total_trip_days"""
COMPANION_CODE = """
    coalesce(list_position(['With Spouse and Children', 'With Spouse', 'With Children',
        'With Other Friends/Relatives', 'Alone'], travel_companions), 0) AS travel_companions"""

_STRIPPED = r"regexp_replace({c}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
_CLEANED_BAND = f"""coalesce(CASE WHEN {{c}} NOT IN ('Nan', 'nan', 'NaN')
    THEN replace({_STRIPPED}, ',', '') END, 'Unknown') AS {{c}}"""
_ACTIVITY = _STRIPPED.format(c="main_activity")

CLEANED_TRIPS = f"""
SELECT *, num_females + num_males AS total_group_size,
    mainland_stay_nights + island_stay_nights AS total_stay_nights,
    coalesce(island_stay_nights > 0, false)::INT AS has_island_stay
FROM (
    SELECT * REPLACE (
        {render_per_column("coalesce({c}, 'Unknown') AS {c}", ["country", "age_group", "travel_companions"])},
        {render_per_column(_CLEANED_BAND, ["days_booked_before_trip", "total_trip_days"])},
        coalesce(replace({_STRIPPED.format(c="arrival_weather")}, ',', ''), 'Unknown')
            AS arrival_weather,
        CASE WHEN {_ACTIVITY} = 'Widlife Tourism' THEN 'Wildlife Tourism'
             ELSE coalesce({_ACTIVITY}, 'Unknown') END AS main_activity,
        CASE WHEN has_special_requirements NOT IN ('NaN', 'nan') THEN has_special_requirements
             ELSE 'none' END AS has_special_requirements,
        {render_per_column(f"coalesce({FINITE}, 0) AS {{c}}", HEAD_COUNT_COLS)},
        {render_per_column("coalesce({c} = 'Yes', false)::INT AS {c}", YES_NO)})
    FROM ({USABLE_TRIPS}) WHERE {render_per_column("coalesce({c} IN ('Yes', 'No'), true)", YES_NO, " AND ")})
"""


def level_stats_query(source: str, columns: list[str], fill_value: str) -> str:
    """Build a query for each category level's row count per split and mean training label.

    ``n`` is the column's position in `columns`.
    """
    template = f"""
        SELECT {{n}} AS n, '{{c}}' AS column_name, coalesce({{c}}, '{fill_value}') AS level_text,
            count(*) FILTER (split = 'train') AS train_count,
            count(*) FILTER (split = 'test') AS test_count, avg(spend_category) AS level_mean
        FROM source GROUP BY level_text"""
    return f"(WITH source AS ({source}) {union_per_column(template, columns)})"


LABEL_CODES = f"""
WITH coded AS (
    SELECT *, CASE WHEN train_count > 0 THEN
        row_number() OVER (PARTITION BY n, train_count > 0 ORDER BY level_text) - 1 END AS own
    FROM {level_stats_query(CLEANED_TRIPS, LABEL_ENCODED_COLS, "Unknown")})
SELECT column_name, level_text,
    coalesce(own, max(own) FILTER (level_text = 'Unknown') OVER (PARTITION BY n),
        count(own) OVER (PARTITION BY n))::INT AS code,
    train_count, test_count
FROM coded
"""

ORDINAL_CODES = (
    f"SELECT split, trip_id, {BAND_CODES}, {COMPANION_CODE} FROM ({ALL_TRIPS})"
)

TARGET_ENCODINGS = f"""
SELECT column_name, level_text, train_count, level_mean, prior,
    prior + coalesce(level_mean - prior, 0) / (1 + exp((20 - train_count) / 0.3)) AS encoded_sharp,
    prior + coalesce(level_mean - prior, 0) / (1 + exp((20 - train_count) / 10)) AS encoded_smooth
FROM (SELECT *, (SELECT avg(spend_category) FROM trip_train) AS prior
      FROM {level_stats_query(USABLE_TRIPS, TARGET_ENCODED_COLS, "Missing")})
"""

SHARED_DUMMIES = f"""
SELECT (row_number() OVER (ORDER BY n, level_text) - 1)::INT AS dummy_no,
    column_name || '_' || level_text AS feature, column_name, level_text, train_count, test_count
FROM (SELECT * FROM {level_stats_query(USABLE_TRIPS, DUMMY_CANDIDATES, "Missing")}
      QUALIFY count(*) FILTER (train_count > 0) OVER (PARTITION BY n) <= 10
          AND level_text > min(level_text) OVER (PARTITION BY n))
"""
