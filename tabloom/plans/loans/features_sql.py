"""DuckDB reference queries for the loan `features` jobs."""

from tabloom.plans.fragments_sql import (
    FINITE,
    MEDIAN_IMPUTED,
    SCALED,
    render_per_column,
    union_per_column,
)
from tabloom.plans.loans.recipes import DERIVED_COLS, NUMERIC_COLS, SKEWED_AMOUNT_COLS
from tabloom.plans.loans.tables import (
    CATEGORICAL_COLS,
    MEASURE_COLS,
    NOMINAL_COLS,
    YES_NO_COLS,
)

AFFORDABILITY = """
    requested_sum / (annual_earnings + 1e0) AS loan_to_income,
    annual_earnings / (active_accounts + 1e0) AS income_per_account,
    requested_sum / (repay_period + 1e0) AS emi_burden,
    debt_factor * requested_sum AS debt_stress"""

_TRAIN = "SELECT 'train' AS split, * FROM loan_train"
_TRAIN_AND_TEST = f"{_TRAIN} UNION ALL SELECT 'test', *, NULL FROM loan_test"
_LOG_TRANSFORMED = render_per_column(
    "ln(1 + greatest({c}, 0)) AS {c}", SKEWED_AMOUNT_COLS
)
_FINITE_MEASURES = render_per_column(FINITE + " AS {c}", MEASURE_COLS)
_ZERO_FILLED = f"coalesce({FINITE}, 0) AS {{c}}"


def _with_dummies(
    source: str, columns: list[str], is_level: str = "{c} IS NOT NULL"
) -> str:
    levels_template = f"""(SELECT coalesce(list({{c}} ORDER BY {{c}} NULLS FIRST), [])
        FROM (SELECT DISTINCT {{c}} FROM {source} WHERE {is_level})) AS levels_{{n}}"""
    dummies_template = "list_transform(levels_{n}[2:], lambda level: coalesce(level = {c}, false)::INT)"
    return f"""(SELECT *, {render_per_column(dummies_template, columns, " || ")} AS dummies
        FROM (SELECT *, {render_per_column(levels_template, columns)} FROM {source}))"""


_IMPUTE_AND_LOG_CTES = f"""
derived AS (SELECT *, {AFFORDABILITY} FROM ({_TRAIN_AND_TEST})),
filled AS (SELECT * REPLACE ({render_per_column(MEDIAN_IMPUTED, NUMERIC_COLS)}) FROM derived),
logged AS (SELECT * REPLACE ({_LOG_TRANSFORMED}) FROM filled)"""

FULL_FEATURES = f"""
WITH {_IMPUTE_AND_LOG_CTES}
SELECT split, profile_id, risk_flag, {render_per_column(SCALED, NUMERIC_COLS)},
    {render_per_column("coalesce({c} = 'Yes', false)::INT AS {c}", YES_NO_COLS)}, dummies
FROM {_with_dummies("logged", NOMINAL_COLS)}
"""

BASIC_FEATURES = f"""
WITH cleaned AS (SELECT * REPLACE ({_FINITE_MEASURES}) FROM ({_TRAIN}))
SELECT profile_id, risk_flag, {render_per_column(SCALED, MEASURE_COLS)}, dummies
FROM {_with_dummies("cleaned", CATEGORICAL_COLS)}
"""

ZERO_FILLED_FEATURES = f"""
WITH filled AS (SELECT * REPLACE ({render_per_column(_ZERO_FILLED, MEASURE_COLS)}) FROM ({_TRAIN})),
derived AS (SELECT *, {AFFORDABILITY} FROM filled),
logged AS (SELECT * REPLACE ({render_per_column(_ZERO_FILLED, DERIVED_COLS)}, {_LOG_TRANSFORMED}) FROM derived)
SELECT profile_id, risk_flag, {render_per_column(SCALED, NUMERIC_COLS)}, dummies
FROM {_with_dummies("logged", CATEGORICAL_COLS, is_level="true")}
"""

TREE_FEATURES = f"""
WITH valid AS (
    SELECT * REPLACE ({_FINITE_MEASURES}) FROM ({_TRAIN_AND_TEST})
    WHERE {render_per_column("coalesce({c} IN ('Yes', 'No', '1', '0'), true)", YES_NO_COLS, " AND ")})
SELECT split, profile_id, risk_flag, {render_per_column(SCALED, MEASURE_COLS)},
    {render_per_column("coalesce({c} IN ('Yes', '1'), false)::INT AS {c}", YES_NO_COLS)}, dummies
FROM {_with_dummies("valid", NOMINAL_COLS)}
"""

DERIVED_MEASURES = f"""
SELECT split, profile_id, {render_per_column(FINITE + " AS {c}", DERIVED_COLS)},
    ln(1e0 + CASE WHEN annual_earnings < 0 THEN 0 ELSE annual_earnings END) AS log_earnings,
    ln(1e0 + CASE WHEN requested_sum < 0 THEN 0 ELSE requested_sum END) AS log_requested_sum
FROM (SELECT *, {AFFORDABILITY} FROM ({_TRAIN_AND_TEST}))
"""

_NUMERIC_STATE = f"""
    SELECT CASE WHEN {{n}} <= {len(MEASURE_COLS)} THEN 1 ELSE 4 END AS part,
        {{n}} AS n, '{{c}}' AS feature,
        (SELECT coalesce(median({FINITE}), 0) FROM derived WHERE split = 'train') AS fill_value,
        avg({{c}}) AS center,
        CASE WHEN min({{c}}) = max({{c}}) THEN 1 ELSE stddev_pop({{c}}) END AS spread
    FROM logged WHERE split = 'train'"""
_DUMMY_STATE = """
    SELECT DISTINCT 3, {n}, '{c}_' || {c}, NULL, NULL, NULL FROM logged
    WHERE {c} > (SELECT min({c}) FROM logged)"""

PREPROCESSING_STATE = f"""
WITH {_IMPUTE_AND_LOG_CTES}
SELECT (row_number() OVER (ORDER BY part, n, feature) - 1)::INT AS input_no,
    feature, fill_value, center, spread
FROM ({union_per_column(_NUMERIC_STATE, NUMERIC_COLS)}
    UNION ALL {union_per_column("SELECT 2, {n}, '{c}', NULL, NULL, NULL", YES_NO_COLS)}
    UNION ALL {union_per_column(_DUMMY_STATE, NOMINAL_COLS)})
"""
