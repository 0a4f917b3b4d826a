"""Data quality checks on the loan and trip tables, run before choosing encoders and class weights."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabloom.jobs import job
from tabloom.operators.balance import compute_class_distribution
from tabloom.operators.levels import audit_yes_no_columns
from tabloom.operators.profiling import approximate_distinct_counts
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import tables as trips
from tabloom.sources.tables import read_tables


@job
def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report class counts, proportions and balancing weights for both tasks."""
    loan_df, trip_df = read_tables(
        spark, input_dir, loans.TRAIN_TABLE, trips.TRAIN_TABLE
    )
    loan_classes = compute_class_distribution(
        loan_df.withColumnRenamed(loans.LABEL, "label"), "label"
    )
    trip_classes = compute_class_distribution(
        trip_df.withColumnRenamed(trips.LABEL, "label"), "label"
    )
    return _union_reports(
        "task", {"loan": loan_classes, "trip": trip_classes.drop("imbalance_weight")}
    )


@job
def yes_no_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the Yes/No columns for unexpected values that the strict encoders would reject."""
    tables = [loans.TRAIN_TABLE, loans.TEST_TABLE, trips.TRAIN_TABLE, trips.TEST_TABLE]
    yes_no_columns = [*loans.YES_NO_COLS, *trips.YES_NO]
    audits = {
        table.name: audit_yes_no_columns(
            df, [name for name in yes_no_columns if name in table.columns]
        )
        for table, df in zip(
            tables, read_tables(spark, input_dir, *tables), strict=True
        )
    }
    return _union_reports("table_name", audits)


@job
def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate training column cardinality to distinguish id, numeric and categorical columns."""
    tables = [loans.TRAIN_TABLE, trips.TRAIN_TABLE]
    estimates = {
        table.name: approximate_distinct_counts(df)
        for table, df in zip(
            tables, read_tables(spark, input_dir, *tables), strict=True
        )
    }
    return _union_reports("table_name", estimates)


def _union_reports(name_column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (
        report.select(lit(name).alias(name_column), "*")
        for name, report in reports.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
