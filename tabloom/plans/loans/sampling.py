"""Deterministic sampling, splitting and class weighting of the labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import job
from tabloom.operators.balance import class_sizes, class_weight_column
from tabloom.operators.splits import sample_exact, stratified_split
from tabloom.plans.loans.tables import ID, LABEL, TRAIN_TABLE


@job
def loan_exact_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag a deterministic sample of exactly 20% of the applicants."""
    return sample_exact(TRAIN_TABLE.read(spark, input_dir).select(ID, LABEL), ID)


@job
def loan_stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hold out exactly 20% of the applicants, stratified to preserve the default rate."""
    return stratified_split(
        TRAIN_TABLE.read(spark, input_dir).select(ID, LABEL), ID, LABEL
    )


@job
def loan_row_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each applicant the class weights used to train the logistic and tree models."""
    applicants_df = TRAIN_TABLE.read(spark, input_dir).select(ID, LABEL)
    class_counts = class_sizes(applicants_df, LABEL)
    return applicants_df.select(
        "*",
        class_weight_column(class_counts, LABEL, "balanced").alias("balanced_weight"),
        class_weight_column(class_counts, LABEL, "positive").alias("imbalance_weight"),
    )
