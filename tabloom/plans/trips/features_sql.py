"""DuckDB SQL reference queries for the trip `features` jobs."""

from tabloom.plans.fragments_sql import (
    MEDIAN_IMPUTED,
    SCALED,
    render_per_column,
    union_per_column,
)
from tabloom.plans.trips import recipes
from tabloom.plans.trips.encodings_sql import (
    BAND_CODES,
    CLEANED_TRIPS,
    COMPANION_CODE,
    LABEL_CODES,
    SHARED_DUMMIES,
    TARGET_ENCODINGS,
    USABLE_TRIPS,
    level_stats_query,
)
from tabloom.plans.trips.tables import (
    COUNT_COLS,
    HEAD_COUNT_COLS,
    INCLUSION_COLS,
    NIGHT_COUNT_COLS,
    CATEGORICAL_COLS,
    YES_NO,
)

_KEYS = "split, trip_id, spend_category"
_IMPUTED = f"SELECT * REPLACE ({render_per_column(MEDIAN_IMPUTED, HEAD_COUNT_COLS)}) FROM ({USABLE_TRIPS})"
_FLAG_CANDIDATES = [
    name
    for name in CATEGORICAL_COLS
    if name not in [*recipes.TARGET_ENCODED_COLS, "travel_companions"]
]


def _target_encoding_exprs(encoding_col: str) -> str:
    lookup = f"""(SELECT {encoding_col} FROM encodings
        WHERE column_name = '{{c}}' AND level_text = coalesce(t.{{c}}, 'Missing')) AS {{c}}"""
    return render_per_column(lookup, recipes.TARGET_ENCODED_COLS)


def _with_scaled_dummies(levels_query: str, order_by: str, columns: list[str]) -> str:
    level_expr = (
        "CASE d.column_name "
        + render_per_column("WHEN '{c}' THEN {c}", columns, " ")
        + " END"
    )
    return f"""(
        SELECT * EXCLUDE (levels), list_transform(levels, lambda d:
            ((coalesce({level_expr}, 'Missing') = d.level_text)::INT - d.p)
            / CASE WHEN d.p IN (0, 1) THEN 1 ELSE sqrt(d.p * (1 - d.p)) END) AS dummies
        FROM (SELECT *, (SELECT list(l ORDER BY {order_by}) FROM (
                SELECT *, train_count / (SELECT count(spend_category) FROM trip_train) AS p
                FROM {levels_query}) l) AS levels
            FROM ({_IMPUTED})))"""


_LABEL_CODE = """(SELECT code FROM codes
    WHERE column_name = '{c}' AND level_text = coalesce(t.{c}, 'Unknown')) AS {c}"""

LABEL_FEATURES = f"""
WITH codes AS MATERIALIZED ({LABEL_CODES})
SELECT {_KEYS}, {render_per_column(_LABEL_CODE, recipes.LABEL_ENCODED_COLS)},
    coalesce(list_position(['0-7', '8-14', '15-30', '31-60', '61-90', '90+'],
        days_booked_before_trip), 0) - 1 AS days_booked_before_trip,
    coalesce(list_position(['1-3', '4-6', '7-14', '15-29', '30+'], total_trip_days), 0) - 1
        AS total_trip_days,
    {render_per_column("{c}", YES_NO)}, has_island_stay, {render_per_column(SCALED, recipes.LABEL_SCALED_COLS)}
FROM ({CLEANED_TRIPS}) t
"""

_ALL_LEVELS = level_stats_query(USABLE_TRIPS, recipes.NOMINAL_COLS, "Missing")

ONE_HOT_FEATURES = f"""
SELECT {_KEYS}, {render_per_column(SCALED, [*COUNT_COLS, *recipes.BANDS])}, dummies
FROM (SELECT * REPLACE ({BAND_CODES})
      FROM {_with_scaled_dummies(_ALL_LEVELS, "n, level_text", recipes.NOMINAL_COLS)})
"""

YES_NO_COLUMNS = union_per_column(
    """SELECT {n} AS n, '{c}' AS column_name FROM trip_train WHERE spend_category IS NOT NULL
       HAVING list_sort(list_distinct(list({c}))) = ['No', 'Yes']""",
    _FLAG_CANDIDATES,
)

COMPACT_FEATURES = f"""
WITH encodings AS MATERIALIZED ({TARGET_ENCODINGS})
SELECT {_KEYS}, num_females, num_males, {render_per_column("coalesce({c}, 0) AS {c}", NIGHT_COUNT_COLS)},
    {COMPANION_CODE}, {_target_encoding_exprs("encoded_smooth")}, flag_names,
    list_transform(flag_names, lambda name: coalesce(
        CASE name {render_per_column("WHEN '{c}' THEN {c}", _FLAG_CANDIDATES, " ")} END = 'Yes', false)::INT
    ) AS flags
FROM (SELECT *, (SELECT coalesce(list(column_name ORDER BY n), [])
                 FROM ({YES_NO_COLUMNS})) AS flag_names
      FROM ({_IMPUTED})) t
"""

_UNSCALED_TARGET_FEATURES = f"""
    WITH encodings AS MATERIALIZED ({TARGET_ENCODINGS})
    SELECT * REPLACE ({BAND_CODES}, {_target_encoding_exprs("encoded_sharp")}),
        (has_special_requirements IS NOT NULL)::INT AS has_special_req_flag
    FROM {_with_scaled_dummies(f"({SHARED_DUMMIES})", "dummy_no", recipes.DUMMY_CANDIDATES)} t"""

TARGET_FEATURES = f"""
SELECT {_KEYS}, {render_per_column(SCALED, recipes.TARGET_FEATURES)}, dummies FROM ({_UNSCALED_TARGET_FEATURES})
"""

_CLIPPED = "CASE WHEN abs({c}) > 5000 THEN 5000 * sign({c})::INT ELSE {c} END AS {c}"

ENGINEERED_FEATURES = f"""
WITH combined AS (
    SELECT *, main_activity * visit_purpose AS activity_x_purpose,
        num_females / nullif(num_females + num_males + 1e-6, 0) AS female_ratio,
        mainland_stay_nights + island_stay_nights AS total_nights,
        {render_per_column("coalesce({c} = 'Yes', false)::INT", INCLUSION_COLS, " + ")} AS package_inclusions_count
    FROM ({_UNSCALED_TARGET_FEATURES}))
SELECT {_KEYS}, {render_per_column(SCALED, recipes.ENGINEERED_FEATURES)}, dummies
FROM (SELECT * REPLACE ({render_per_column(_CLIPPED, recipes.ENGINEERED_FEATURES)}) FROM combined)
"""

SCALED_MOMENTS = f"""
WITH named AS (
    SELECT split, [{render_per_column("{c}", recipes.TARGET_FEATURES)}] || dummies AS entries,
        [{render_per_column("'{c}'", recipes.TARGET_FEATURES)}]
            || (SELECT list(feature ORDER BY dummy_no) FROM ({SHARED_DUMMIES})) AS names
    FROM ({TARGET_FEATURES}))
SELECT split, feature, count(*) - count(x) AS null_count,
    round_even(avg(x), 3) + 0 AS mean, round_even(stddev_pop(x), 3) AS deviation
FROM (SELECT split, unnest(names) AS feature, unnest(entries) AS x FROM named) GROUP BY ALL
"""
