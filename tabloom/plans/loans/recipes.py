"""Four feature preprocessing recipes for loan applications. Stage order matters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabloom.features.indicators import DUMMIES, one_hot
from tabloom.features.numeric import impute_median, standardize
from tabloom.features.stages import (
    FunctionTransformer,
    FunctionEstimator,
    ParallelEstimator,
    Recipe,
    Screen,
)
from tabloom.features.vectors import assemble_features
from tabloom.operators.cleaning import encode_yes_no, fill_constant, nonfinite_to_null
from tabloom.operators.derived import (
    log1p_columns,
    add_product_feature,
    add_ratio_feature,
)
from tabloom.plans.loans.tables import (
    CATEGORICAL_COLS,
    MEASURE_COLS,
    NOMINAL_COLS,
    YES_NO_COLS,
)

DERIVED_COLS = ["loan_to_income", "income_per_account", "emi_burden", "debt_stress"]
NUMERIC_COLS = [*MEASURE_COLS, *DERIVED_COLS]
SKEWED_AMOUNT_COLS = ["annual_earnings", "requested_sum"]

# Values accepted by the tree recipe's strict Yes/No encoding.
STRICT_YES = ["Yes", "1"]
STRICT_NO = ["No", "0"]
TREE_VALIDATION_RULE = Screen(YES_NO_COLS, [*STRICT_YES, *STRICT_NO])


def add_affordability(df: DataFrame, income_offset: float = 1.0) -> DataFrame:
    """Add the loan affordability features listed in `DERIVED_COLS`."""
    df = add_ratio_feature(
        df, "requested_sum", "annual_earnings", "loan_to_income", income_offset
    )
    df = add_ratio_feature(
        df, "annual_earnings", "active_accounts", "income_per_account"
    )
    df = add_ratio_feature(df, "requested_sum", "repay_period", "emi_burden")
    return add_product_feature(df, "debt_factor", "requested_sum", "debt_stress")


def full_recipe(income_offset: float = 1.0) -> Recipe:
    """Build a recipe that derives, median-imputes and standardizes numeric features.

    Skewed amounts are log-transformed before scaling. Yes/No columns are encoded leniently, and
    nominal columns are one-hot encoded.
    """
    return [
        FunctionTransformer(add_affordability, income_offset=income_offset),
        ParallelEstimator(
            FunctionEstimator(impute_median, columns=NUMERIC_COLS),
            FunctionEstimator(one_hot, columns=NOMINAL_COLS),
        ),
        FunctionTransformer(log1p_columns, columns=SKEWED_AMOUNT_COLS),
        FunctionEstimator(standardize, columns=NUMERIC_COLS),
        FunctionTransformer(encode_yes_no, columns=YES_NO_COLS),
        FunctionEstimator(
            assemble_features,
            columns=[*MEASURE_COLS, *YES_NO_COLS, DUMMIES, *DERIVED_COLS],
        ),
    ]


def basic_recipe() -> Recipe:
    """Build a recipe that standardizes numeric columns and one-hot encodes all categoricals.

    Missing values are filled with 0 only in the assembled feature vector.
    """
    return [
        FunctionTransformer(nonfinite_to_null, columns=MEASURE_COLS),
        ParallelEstimator(
            FunctionEstimator(standardize, columns=MEASURE_COLS),
            FunctionEstimator(one_hot, columns=CATEGORICAL_COLS),
        ),
        FunctionEstimator(
            assemble_features, columns=[*MEASURE_COLS, DUMMIES], fill=0.0
        ),
    ]


def zero_fill_recipe() -> Recipe:
    """Build a recipe that fills missing numeric values with 0 before deriving features.

    One-hot encoding treats null as a separate category.
    """
    return [
        FunctionTransformer(nonfinite_to_null, columns=MEASURE_COLS),
        FunctionTransformer(fill_constant, columns=MEASURE_COLS, value=0.0),
        FunctionTransformer(add_affordability),
        FunctionTransformer(fill_constant, columns=DERIVED_COLS, value=0.0),
        FunctionTransformer(log1p_columns, columns=SKEWED_AMOUNT_COLS),
        ParallelEstimator(
            FunctionEstimator(standardize, columns=NUMERIC_COLS),
            FunctionEstimator(one_hot, columns=CATEGORICAL_COLS, null_is_level=True),
        ),
        FunctionEstimator(assemble_features, columns=[*NUMERIC_COLS, DUMMIES]),
    ]


def tree_recipe() -> Recipe:
    """Build a recipe with strict Yes/No encoding, one-hot encoding and standardization.

    Missing numeric values are not imputed because the tree models handle them natively.
    """
    return [
        TREE_VALIDATION_RULE,
        FunctionTransformer(nonfinite_to_null, columns=MEASURE_COLS),
        ParallelEstimator(
            FunctionEstimator(standardize, columns=MEASURE_COLS),
            FunctionEstimator(one_hot, columns=NOMINAL_COLS),
        ),
        FunctionTransformer(
            encode_yes_no,
            columns=YES_NO_COLS,
            other="error",
            yes=STRICT_YES,
            no=STRICT_NO,
        ),
        FunctionEstimator(
            assemble_features, columns=[*MEASURE_COLS, *YES_NO_COLS, DUMMIES]
        ),
    ]
