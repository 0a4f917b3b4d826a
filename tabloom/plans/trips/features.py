"""Trip feature tables: one row per labelled training row (including duplicates) and test row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bround, col, zeroifnull

from tabloom.features.indicators import DUMMIES, YesNoFlags
from tabloom.features.stages import find_stage, fit_transform
from tabloom.features.vectors import FEATURES, assemble_features
from tabloom.functions.columns import literal_array
from tabloom.jobs import job
from tabloom.operators.columns import unpivot_numeric
from tabloom.operators.profiling import summarize_unpivoted
from tabloom.operators.sizing import create_local_dataframe, spread
from tabloom.operators.splits import SPLIT, TEST, TRAIN
from tabloom.plans.trips import recipes
from tabloom.plans.trips.tables import COUNT_COLS, ID, LABEL, read_trips
from tabloom.session import run_concurrently
from tabloom.sources.outputs import JobOutput

_KEYS = [SPLIT, ID, LABEL]


@job
def trip_features_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 26 label-encoded features and quarantine rows with invalid Yes/No values."""
    output = JobOutput.create(spark, output_dir, "trip_features_labels")
    trips_df = read_trips(spark, input_dir)
    (_, features_df), _ = run_concurrently(
        spark,
        lambda: fit_transform(recipes.label_recipe(), trips_df),
        lambda: output.quarantine(recipes.CLEANING_VALIDATION_RULE.rejected(trips_df)),
    )
    return features_df.select(*_KEYS, *recipes.LABEL_FEATURES)


@job
def trip_features_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build scaled features from counts, bands and a one-hot indicator for every category level."""
    _, features_df = fit_transform(
        recipes.one_hot_recipe(), read_trips(spark, input_dir)
    )
    return features_df.select(*_KEYS, *COUNT_COLS, *recipes.BANDS, DUMMIES)


@job
def trip_features_compact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the compact, unscaled features. ``flag_names`` lists the columns in ``flags``."""
    pipeline, features_df = fit_transform(
        recipes.compact_recipe(), read_trips(spark, input_dir)
    )
    flag_cols = find_stage(pipeline, YesNoFlags).columns
    return features_df.select(
        *_KEYS,
        *COUNT_COLS,
        *recipes.COMPANIONS,
        *recipes.TARGET_ENCODED_COLS,
        literal_array(flag_cols, "string").alias("flag_names"),
        array(*flag_cols).cast("array<int>").alias("flags"),
    )


@job
def trip_features_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build scaled features, using target encoding for high-cardinality columns.

    Low-cardinality columns are dummy-encoded.
    """
    _, features_df = fit_transform(
        recipes.target_recipe(), read_trips(spark, input_dir)
    )
    return features_df.select(*_KEYS, *recipes.TARGET_FEATURES, DUMMIES)


@job
def trip_features_engineered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the final features: the target-encoded set plus an interaction, a ratio and totals."""
    _, features_df = fit_transform(
        recipes.engineered_recipe(), read_trips(spark, input_dir)
    )
    return features_df.select(*_KEYS, *recipes.ENGINEERED_FEATURES, DUMMIES)


@job
def trip_scaling_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each scaled feature's mean and standard deviation per split, to three decimals.

    Training features must have mean 0 and standard deviation 1. Differences in the test split
    indicate data drift.
    """
    features_df = spread(trip_features_target(spark, input_dir))
    assembler = assemble_features(features_df, [*recipes.TARGET_FEATURES, DUMMIES])
    unpivoted_df = unpivot_numeric(
        assembler.transform(features_df), col(FEATURES), keep=[SPLIT]
    )
    feature_index_df = create_local_dataframe(
        spark,
        [
            (split, *feature)
            for split in (TRAIN, TEST)
            for feature in enumerate(assembler.names)
        ],
        f"{SPLIT} string, column_no int, feature string",
    )
    audit_df = feature_index_df.join(
        summarize_unpivoted(unpivoted_df, [SPLIT]), [SPLIT, "column_no"], "left"
    )
    return audit_df.select(
        SPLIT,
        "feature",
        zeroifnull("missing_count").alias("null_count"),
        *(bround(name, 3).alias(name) for name in ("mean", "deviation")),
    )
