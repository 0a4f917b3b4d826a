"""Exploratory analysis of the loan table's columns and their relationship to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabloom.features.indicators import DUMMIES
from tabloom.features.vectors import FEATURES, assemble_features
from tabloom.jobs import job
from tabloom.operators.correlation import compute_correlation_matrix
from tabloom.operators.information import binned_mutual_information
from tabloom.operators.levels import count_by_category_and_label
from tabloom.operators.neighbours import knn_mutual_information
from tabloom.operators.profiling import count_distinct_values
from tabloom.operators.quantiles import approximate_quantiles
from tabloom.operators.ranking import global_row_number, preview
from tabloom.operators.sizing import spread
from tabloom.plans.loans.features import loan_features_basic
from tabloom.plans.loans.recipes import NUMERIC_COLS, add_affordability
from tabloom.plans.loans.tables import (
    CATEGORICAL_COLS,
    ID,
    LABEL,
    MEASURE_COLS,
    TRAIN_TABLE,
)
from tabloom.plans.profiles import COUNT_STATS, SUMMARY_STATS, profile_columns
from tabloom.session import run_concurrently
from tabloom.sources.outputs import JobOutput

TOP_FEATURES = 15


@job
def loan_profile_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column: data type, missing and distinct counts, and exact summary statistics.

    Also writes two reports: table size by column type and a preview of the first five applicants.
    """
    output = JobOutput.create(spark, output_dir, "loan_profile_job")
    train = TRAIN_TABLE.read(spark, input_dir)
    profile, _ = run_concurrently(
        spark,
        lambda: profile_columns(train, output, "table_info"),
        lambda: output.report("preview", preview(train, ID)),
    )
    return profile.join(
        count_distinct_values(train, train.columns), "column_name"
    ).select("column_name", *COUNT_STATS, "distinct_count", *SUMMARY_STATS)


@job
def loan_approx_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quartiles of the raw and derived measures in one pass, within 0.05% rank error."""
    measures = spread(TRAIN_TABLE.read(spark, input_dir).select(*MEASURE_COLS))
    return approximate_quantiles(
        add_affordability(measures), NUMERIC_COLS, [25, 50, 75]
    )


@job
def loan_category_label_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count defaults and non-defaults for each value of each categorical column."""
    return count_by_category_and_label(
        TRAIN_TABLE.read(spark, input_dir), CATEGORICAL_COLS, LABEL
    )


@job
def loan_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of the measures using pairwise-complete observations."""
    return compute_correlation_matrix(TRAIN_TABLE.read(spark, input_dir), MEASURE_COLS)


@job
def loan_mutual_information_binned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the raw columns by mutual information with the label, binning by category or decile."""
    train = TRAIN_TABLE.read(spark, input_dir)
    mutual_info = binned_mutual_information(
        train, MEASURE_COLS, CATEGORICAL_COLS, LABEL
    )
    # Round to 12 decimal places so that floating-point noise does not affect the ranking.
    rank = global_row_number(F.round("information", 12).desc(), "column_name")
    return mutual_info.withColumn("place", rank)


@job
def loan_mutual_information_neighbours(
    spark: SparkSession, input_dir: str
) -> DataFrame:
    """Rank the basic features by mutual information with the label, using a k-NN estimate (k=3)."""
    features = spread(loan_features_basic(spark, input_dir))
    assembler = assemble_features(features, [*MEASURE_COLS, DUMMIES])
    return (
        knn_mutual_information(
            assembler.transform(features), FEATURES, assembler.names, LABEL, ID
        )
        .withColumn(
            "place", global_row_number(col("information").desc_nulls_last(), "feature")
        )
        .withColumn("in_top", col("place") <= TOP_FEATURES)
    )
