"""Exploratory analysis of trips: column profiles, category levels and spending correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from tabloom.features.indicators import encode_binary_auto
from tabloom.jobs import job
from tabloom.operators.cleaning import encode_ordinal
from tabloom.operators.columns import select_columns, select_features
from tabloom.operators.correlation import (
    compute_correlation_matrix,
    compute_target_correlation,
)
from tabloom.operators.levels import count_levels, mean_target_by_category
from tabloom.operators.profiling import infer_column_roles
from tabloom.operators.ranking import (
    global_row_number,
    preview,
    rank_within_groups,
    top_k,
)
from tabloom.operators.splits import HELD_OUT, SPLIT, union_splits
from tabloom.plans import profiles
from tabloom.plans.trips.recipes import (
    BANDS,
    COMPANIONS,
    MAX_DUMMY_LEVELS,
    TARGET_ENCODED_COLS,
)
from tabloom.plans.trips.tables import (
    ID,
    LABEL,
    TEST_TABLE,
    CATEGORICAL_COLS,
    TRAIN_TABLE,
    YES_NO,
    build_holdout_condition,
    read_labelled,
    read_trips,
)
from tabloom.session import run_concurrently
from tabloom.sources.outputs import JobOutput
from tabloom.sources.tables import read_tables

TOP_COLUMNS = 15
BOTTOM_COLUMNS = 10
MAX_LISTED_LEVELS = 10


@job
def trip_profile_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw training and test tables, ranking columns by missing value count.

    Also writes both tables' sizes by column type and the first five training rows as reports.
    """
    output = JobOutput.create(spark, output_dir, "trip_profile_job")
    train_df, test_df = read_tables(spark, input_dir, TRAIN_TABLE, TEST_TABLE)
    train_profile_df, test_profile_df, _ = run_concurrently(
        spark,
        lambda: profiles.profile_columns(train_df, output, "train_info"),
        lambda: profiles.profile_columns(test_df, output, "test_info"),
        lambda: output.report("preview", preview(train_df, ID)),
    )
    rank_window = Window.partitionBy(SPLIT).orderBy(
        desc("missing_count"), "column_name"
    )
    rank = row_number().over(rank_window).alias("missing_rank")
    return union_splits(train_profile_df, test_profile_df).select(
        SPLIT, "column_name", *profiles.COUNT_STATS, rank, *profiles.SUMMARY_STATS
    )


@job
def trip_column_roles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify feature columns as binary, numeric, or low- or high-cardinality categorical."""
    features_df = select_features(read_labelled(spark, input_dir), ID, LABEL).drop(ID)
    return infer_column_roles(features_df, features_df.columns, MAX_DUMMY_LEVELS)


@job
def trip_level_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each raw categorical value per split to detect typos and unseen levels."""
    return count_levels(
        read_trips(spark, input_dir, keep_unlabelled=True), CATEGORICAL_COLS
    )


@job
def trip_correlation_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the numeric and encodable columns by their signed correlation with spending."""
    numeric_df = _encode_as_numeric(read_labelled(spark, input_dir))
    # Round to nine decimals so floating-point noise does not affect the ranking.
    rank = global_row_number(F.round("correlation", 9).desc_nulls_last(), "column_name")
    return (
        compute_target_correlation(numeric_df, numeric_df.columns, LABEL)
        .withColumn("place", rank)
        .withColumn("in_top", col("place") <= TOP_COLUMNS)
        .withColumn(
            "in_bottom", col("place") > len(numeric_df.columns) - BOTTOM_COLUMNS
        )
    )


@job
def trip_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric and encodable columns, including the label."""
    numeric_df = _encode_as_numeric(read_labelled(spark, input_dir))
    return compute_correlation_matrix(numeric_df, numeric_df.columns)


@job
def trip_spend_by_category_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all countries, activities, purposes and companion types by ascending mean spend."""
    ranked_df = rank_within_groups(
        _compute_mean_spend(spark, input_dir),
        "column_name",
        ["mean_spend", "level_text"],
    )
    rank = col("place")
    return ranked_df.withColumns(
        {"place": rank.cast("int"), "in_lowest_ten": rank <= MAX_LISTED_LEVELS}
    )


@job
def trip_top_spending_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten countries, activities, purposes and companion types by mean spend."""
    order_by = [desc("mean_spend"), "level_text"]
    return top_k(
        _compute_mean_spend(spark, input_dir),
        order_by,
        MAX_LISTED_LEVELS,
        per=["column_name"],
    )


@job
def trip_stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled trips, stratified by class.

    Duplicate rows of a trip stay in the same split.
    """
    labelled_df = read_labelled(spark, input_dir)
    trips_df = labelled_df.groupBy(ID, LABEL).agg(count("*").alias("copies"))
    return trips_df.withColumn(HELD_OUT, build_holdout_condition(labelled_df))


def _encode_as_numeric(trips_df: DataFrame) -> DataFrame:
    """Return the label, counts, and encoded bands and valid Yes/No columns, without imputation."""
    encoded_df = encode_binary_auto(trips_df, YES_NO, other="null").transform(trips_df)
    return select_columns(encode_ordinal(encoded_df, BANDS), "numeric")


def _compute_mean_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    trips_df = TRAIN_TABLE.read(spark, input_dir)
    means_df = mean_target_by_category(
        trips_df, [*TARGET_ENCODED_COLS, *COMPANIONS], LABEL
    )
    return means_df.withColumnRenamed("label_mean", "mean_spend")
