"""CSV ingestion jobs for loan and trip deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabloom.jobs import job
from tabloom.operators.sizing import cached, spread
from tabloom.plans.loans import tables as loans
from tabloom.plans.trips import tables as trips
from tabloom.session import run_concurrently
from tabloom.sources import deliveries
from tabloom.sources.csv import infer_types
from tabloom.sources.deliveries import Delivery
from tabloom.sources.outputs import JobOutput


@job
def loan_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the loan CSV files into a typed table and quarantine invalid lines.

    A line is invalid if it has the wrong field count, an unparseable number, no id, or a label
    other than 0 or 1. Records are not deduplicated.
    """
    output = JobOutput.create(spark, output_dir, "loan_csv_ingest")
    return ingest(
        deliveries.read_lines(spark, input_dir, loans.DELIVERY), loans.DELIVERY, output
    )


@job
def trip_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the trip CSV files into a typed table and quarantine invalid lines.

    Strings are not trimmed or truncated. Unlike loans, trips may have a null label.
    """
    output = JobOutput.create(spark, output_dir, "trip_csv_ingest")
    return ingest(
        deliveries.read_lines(spark, input_dir, trips.DELIVERY), trips.DELIVERY, output
    )


def ingest(lines: DataFrame, delivery: Delivery, output: JobOutput) -> DataFrame:
    """Parse the lines once, write ``records`` and ``quarantine``, and return the valid records."""
    with cached(deliveries.parse_lines(lines, delivery)) as parsed:
        valid_records = deliveries.get_valid_records(parsed).select(
            "file_name", *delivery.table.columns
        )
        records, _ = run_concurrently(
            lines.sparkSession,
            lambda: output.table("records", valid_records),
            lambda: output.quarantine(deliveries.get_rejected_lines(parsed)),
        )
    return records


@job
def csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each CSV column's type from a full scan and report the supporting counts."""

    def infer_schema(task: str, delivery: Delivery) -> DataFrame:
        lines = spread(
            deliveries.filter_data_lines(
                deliveries.read_lines(spark, input_dir, delivery)
            )
        )
        fields = deliveries.split_fields(lines, delivery).filter("has_all_fields")
        renamed = fields.select(*delivery.table.columns).toDF(*delivery.table.header)
        return infer_types(renamed).select(lit(task).alias("task"), "*")

    loan_types, trip_types = run_concurrently(
        spark,
        lambda: infer_schema("loan", loans.DELIVERY),
        lambda: infer_schema("trip", trips.DELIVERY),
    )
    return loan_types.union(trip_types)
