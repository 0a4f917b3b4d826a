"""Incremental upserts of delivered files into a stored copy of the loan training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tabloom.jobs import job
from tabloom.operators.joins import join_lookup
from tabloom.operators.ranking import latest_per_key
from tabloom.operators.sizing import cached
from tabloom.plans.loans.tables import DELIVERY, ID, TRAIN_TABLE
from tabloom.session import run_concurrently
from tabloom.sources import deliveries
from tabloom.sources.storage import Location, resolve_location, work_tables
from tabloom.sources.versions import KeyedTable, StoredTable

# Stored with each row so that a late-arriving file cannot overwrite a newer record.
_PRECEDENCE_COLUMNS = ["exported_at", "line_id", "file_name"]
# A redelivered file with a different export time or line count is treated as new.
_FILE_KEY = ["file_name", "exported_at", "line_count"]


@job
def loan_delivery_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected applicants into the stored training table and return it.

    The first run copies the training table to the output directory; later runs merge into that
    copy. An applicant's most recently exported record replaces their entire row, and
    ``source_file`` records its origin. Files may arrive out of order; those already applied are
    skipped.
    """
    location = resolve_location(spark, output_dir, "loan_delivery_upsert")
    lines = deliveries.read_lines(spark, input_dir, DELIVERY)
    if not applicant_table(location).latest():
        initialize_applicant_table(TRAIN_TABLE.read(spark, input_dir), location)
    upsert_deliveries(lines, location)
    source_file = col("file_name").alias("source_file")
    return applicant_table(location).read().select(*TRAIN_TABLE.columns, source_file)


def applicant_table(location: Location) -> KeyedTable:
    """Return the stored table, which has one row per applicant."""
    return KeyedTable(location / "applicants", [ID], winning_records, compact_after=0)


def winning_records(records: DataFrame) -> DataFrame:
    """Return the most recently exported record for each applicant."""
    return latest_per_key(records, [ID], _PRECEDENCE_COLUMNS)


def initialize_applicant_table(applicants: DataFrame, location: Location) -> None:
    """Seed the table, leaving precedence columns null so any delivered record takes priority."""
    null_precedence = {
        name: lit(None).cast(deliveries.LINE_TYPES[name])
        for name in _PRECEDENCE_COLUMNS
    }
    applicant_table(location).replace(applicants.withColumns(null_precedence))


def upsert_deliveries(lines: DataFrame, location: Location) -> None:
    """Upsert valid records from new files into the stored table and quarantine invalid lines.

    Files are marked as applied last, so a run that fails earlier reprocesses them on retry. The
    table and quarantine writes are both idempotent.
    """
    applied_files = StoredTable(location / "applied_files")
    quarantine = StoredTable(location / "quarantine")
    files = (
        lines.groupBy("file_name")
        .agg(F.max("exported_at"), count("*"))
        .toDF(*_FILE_KEY)
    )
    with work_tables(location.spark, "new-files") as materialize:
        new_files = materialize(_exclude_existing_rows(applied_files, files, _FILE_KEY))
        if new_files.isEmpty():
            return
        if applied_files.latest():
            lines = join_lookup(
                lines, new_files.select("file_name"), "file_name", "left_semi"
            )
        with cached(deliveries.parse_lines(lines, DELIVERY)) as parsed:
            rejected = _exclude_existing_rows(
                quarantine, deliveries.get_rejected_lines(parsed), _PRECEDENCE_COLUMNS
            )
            run_concurrently(
                location.spark,
                lambda: applicant_table(location).merge(
                    deliveries.get_valid_records(parsed)
                ),
                lambda: quarantine.append(rejected),
            )
        applied_files.append(new_files)


def _exclude_existing_rows(
    table: StoredTable, df: DataFrame, keys: list[str]
) -> DataFrame:
    if not table.latest():
        return df
    return df.join(table.read(), keys, "left_anti").select(*df.columns)
