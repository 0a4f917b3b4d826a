"""Data cleaning and five feature preprocessing recipes for the trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabloom.features.indicators import DUMMIES, encode_binary_auto, one_hot
from tabloom.features.lookups import encode_labels, encode_target
from tabloom.features.numeric import impute_median, standardize
from tabloom.features.stages import (
    FunctionTransformer,
    FunctionEstimator,
    ParallelEstimator,
    Recipe,
    Screen,
)
from tabloom.features.vectors import assemble_features
from tabloom.functions.text import NO, YES
from tabloom.operators import cleaning, derived
from tabloom.plans.trips.tables import (
    COUNT_COLS,
    HEAD_COUNT_COLS,
    INCLUSION_COLS,
    LABEL,
    NIGHT_COUNT_COLS,
    CATEGORICAL_COLS,
    YES_NO,
)

# Levels of the ordinal columns, in ascending order. Values must match exactly.
BANDS = {
    "age_group": ["15-24", "25-44", "45-64", "65+"],
    "days_booked_before_trip": ["0-7", "8-14", "15-30", "31-60", "61-90", "90+"],
    "total_trip_days": ["1-3", "4-6", "7-14", "15-30", "30+"],
}
COMPANIONS = {
    "travel_companions": [
        "With Spouse and Children",
        "With Spouse",
        "With Children",
        "With Other Friends/Relatives",
        "Alone",
    ]
}
# The fourth trip length appears as both '15-30' and '15-29'; `label_recipe` uses the latter.
DAY_BANDS = {
    "days_booked_before_trip": BANDS["days_booked_before_trip"],
    "total_trip_days": ["1-3", "4-6", "7-14", "15-29", "30+"],
}

# Fill values for null strings: UNKNOWN in the cleaned table, MISSING in recipes on raw input.
UNKNOWN = "Unknown"
MISSING = "Missing"
# Cleaning only accepts rows whose Yes/No columns are exactly 'Yes', 'No' or null.
CLEANING_VALIDATION_RULE = Screen(YES_NO, [YES, NO])

LABEL_ENCODED_COLS = [
    name for name in CATEGORICAL_COLS if name not in [*DAY_BANDS, *YES_NO]
]
LABEL_SCALED_COLS = [*COUNT_COLS, "total_group_size", "total_stay_nights"]
LABEL_FEATURES = [
    *LABEL_ENCODED_COLS,
    *DAY_BANDS,
    *YES_NO,
    "has_island_stay",
    *LABEL_SCALED_COLS,
]

NOMINAL_COLS = [name for name in CATEGORICAL_COLS if name not in BANDS]
TARGET_ENCODED_COLS = ["country", "main_activity", "visit_purpose"]
WEAK_SMOOTHING = 0.3
STRONG_SMOOTHING = 10.0
DUMMY_CANDIDATES = [
    "travel_companions",
    "tour_type",
    "info_source",
    "arrival_weather",
    *YES_NO,
]
MAX_DUMMY_LEVELS = 10
TARGET_FEATURES = [*COUNT_COLS, "has_special_req_flag", *BANDS, *TARGET_ENCODED_COLS]

ENGINEERED_FEATURES = [
    *TARGET_FEATURES,
    "activity_x_purpose",
    "female_ratio",
    "total_nights",
    "package_inclusions_count",
]
CLIP_LIMIT = 5000.0


def clean_trips(df: DataFrame) -> DataFrame:
    """Normalise strings, fill nulls, encode Yes/No as flags and add group and stay totals."""
    df = cleaning.sentinels_to_null(df, [*DAY_BANDS], ["Nan", "nan", "NaN"])
    df = cleaning.clean_text(df, ["arrival_weather", *DAY_BANDS], remove=",")
    df = cleaning.clean_text(df, ["main_activity"], remove="")
    df = cleaning.replace_values(
        df, "main_activity", {"Widlife Tourism": "Wildlife Tourism"}
    )
    df = cleaning.fill_constant(
        df,
        ["country", "main_activity", "arrival_weather", *COMPANIONS, *BANDS],
        UNKNOWN,
    )
    df = cleaning.sentinels_to_null(df, ["has_special_requirements"], ["NaN", "nan"])
    df = cleaning.fill_constant(df, ["has_special_requirements"], "none")
    df = cleaning.encode_yes_no(df, YES_NO, other="error")

    df = cleaning.fill_constant(
        cleaning.nonfinite_to_null(df, HEAD_COUNT_COLS), HEAD_COUNT_COLS, 0.0
    )
    df = derived.add_sum_feature(df, HEAD_COUNT_COLS, "total_group_size")
    df = derived.add_sum_feature(df, NIGHT_COUNT_COLS, "total_stay_nights")
    return derived.add_positive_flag(df, "island_stay_nights", "has_island_stay")


def label_recipe() -> Recipe:
    """Build a recipe that cleans trips, label-encodes categories, adds flags and scales counts."""
    return [
        CLEANING_VALIDATION_RULE,
        FunctionTransformer(clean_trips),
        FunctionTransformer(
            cleaning.fill_constant, columns=LABEL_ENCODED_COLS, value=UNKNOWN
        ),
        ParallelEstimator(
            FunctionEstimator(
                encode_labels, columns=LABEL_ENCODED_COLS, unseen=UNKNOWN
            ),
            FunctionEstimator(standardize, columns=LABEL_SCALED_COLS),
        ),
        FunctionTransformer(cleaning.encode_ordinal, levels=DAY_BANDS, start=0),
        FunctionEstimator(assemble_features, columns=LABEL_FEATURES, fill=0.0),
    ]


def one_hot_recipe() -> Recipe:
    """Build a recipe that one-hot encodes every nominal level and scales all features."""
    return [
        FunctionTransformer(cleaning.encode_ordinal, levels=BANDS),
        FunctionTransformer(
            cleaning.fill_constant, columns=NOMINAL_COLS, value=MISSING
        ),
        ParallelEstimator(
            FunctionEstimator(impute_median, columns=HEAD_COUNT_COLS),
            FunctionEstimator(
                one_hot, columns=NOMINAL_COLS, drop_first=False, scaled=True
            ),
        ),
        *_scale_and_assemble([*COUNT_COLS, *BANDS]),
    ]


def compact_recipe() -> Recipe:
    """Build an unscaled recipe: counts, ordinal companions, target encodings and Yes/No flags."""
    other_categorical_cols = [
        name
        for name in CATEGORICAL_COLS
        if name not in [*TARGET_ENCODED_COLS, *COMPANIONS]
    ]
    return [
        FunctionTransformer(cleaning.fill_constant, columns=NIGHT_COUNT_COLS, value=0),
        FunctionTransformer(cleaning.encode_ordinal, levels=COMPANIONS),
        FunctionTransformer(
            cleaning.fill_constant, columns=TARGET_ENCODED_COLS, value=MISSING
        ),
        ParallelEstimator(
            FunctionEstimator(impute_median, columns=HEAD_COUNT_COLS),
            FunctionEstimator(
                encode_target,
                columns=TARGET_ENCODED_COLS,
                label=LABEL,
                smoothing=STRONG_SMOOTHING,
            ),
            FunctionEstimator(encode_binary_auto, columns=other_categorical_cols),
        ),
    ]


def target_recipe() -> Recipe:
    """Build a scaled recipe: target encoding for high-cardinality columns, one-hot for low."""
    return [*_target_encoding_steps(), *_scale_and_assemble(TARGET_FEATURES)]


def engineered_recipe() -> Recipe:
    """Extend `target_recipe` with an interaction, a ratio and two totals; clip before scaling."""
    return [
        *_target_encoding_steps(),
        FunctionTransformer(add_combinations),
        FunctionTransformer(
            derived.clip_columns,
            columns=ENGINEERED_FEATURES,
            low=-CLIP_LIMIT,
            high=CLIP_LIMIT,
        ),
        *_scale_and_assemble(ENGINEERED_FEATURES),
    ]


def add_combinations(df: DataFrame) -> DataFrame:
    """Add the four engineered features. Activity and purpose must already be target-encoded."""
    df = derived.add_product_feature(
        df, "main_activity", "visit_purpose", "activity_x_purpose"
    )
    df = derived.add_share_feature(df, "num_females", "num_males", "female_ratio")
    df = derived.add_sum_feature(df, NIGHT_COUNT_COLS, "total_nights")
    df = cleaning.encode_yes_no(df, INCLUSION_COLS)
    return derived.add_row_total(df, "_included", "package_inclusions_count")


def _target_encoding_steps() -> Recipe:
    return [
        FunctionTransformer(
            derived.presence_flag,
            column="has_special_requirements",
            output="has_special_req_flag",
        ),
        FunctionTransformer(cleaning.encode_ordinal, levels=BANDS),
        FunctionTransformer(
            cleaning.fill_constant,
            columns=[*TARGET_ENCODED_COLS, *DUMMY_CANDIDATES],
            value=MISSING,
        ),
        ParallelEstimator(
            FunctionEstimator(impute_median, columns=HEAD_COUNT_COLS),
            FunctionEstimator(
                encode_target,
                columns=TARGET_ENCODED_COLS,
                label=LABEL,
                smoothing=WEAK_SMOOTHING,
            ),
            FunctionEstimator(
                one_hot,
                columns=DUMMY_CANDIDATES,
                scaled=True,
                max_levels=MAX_DUMMY_LEVELS,
            ),
        ),
    ]


def _scale_and_assemble(numeric_cols: list[str]) -> Recipe:
    return [
        FunctionEstimator(standardize, columns=numeric_cols),
        FunctionEstimator(
            assemble_features, columns=[*numeric_cols, DUMMIES], fill=0.0
        ),
    ]
