"""Score loan applications as their CSV files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabloom.jobs import job
from tabloom.operators.sizing import cached
from tabloom.plans.loans.saved_models import LOGISTIC, score_applications
from tabloom.plans.loans.tables import DELIVERY, ID
from tabloom.session import run_concurrently
from tabloom.sources import deliveries
from tabloom.sources.storage import Location, resolve_location, work_tables
from tabloom.sources.versions import StoredTable
from tabloom.streaming.runner import (
    get_max_files_per_batch,
    start_stream,
    read_table_stream,
)

_OUTPUT_COLUMNS = ["probability", "predicted"]


@job
def stream_loan_file_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score unprocessed input files with the saved logistic model.

    Returns all decisions, one per valid line, so a corrected record gets a second decision.
    """
    output_root = resolve_location(spark, output_dir, "stream_loan_file_scoring")
    has_landing_table = deliveries.has_landing_table(spark, input_dir, DELIVERY)
    if has_landing_table:
        lines = read_table_stream(spark, input_dir, DELIVERY.lines_table, output_root)
    else:
        lines = read_line_stream(DELIVERY.files(spark, input_dir))
    start_file_scoring(
        lines, input_dir, output_root, numbered=has_landing_table
    ).awaitTermination()
    return StoredTable(output_root / "decisions").read()


def read_line_stream(folder: Location) -> DataFrame:
    """Stream the lines of existing and newly arriving CSV files in a directory."""
    max_files = get_max_files_per_batch(len(folder.child_names()))
    text_df = folder.spark.readStream.option("maxFilesPerTrigger", max_files).text(
        folder.path
    )
    return deliveries.text_to_line_records(text_df)


def start_file_scoring(
    lines: DataFrame,
    model_dir: str,
    output_root: Location,
    numbered: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends predictions to ``decisions`` and rejected lines to ``quarantine``.

    An invalid header fails the query. Unless lines are `numbered`, batches must hold whole files.
    """
    parsed = deliveries.parse_lines(lines, DELIVERY)
    scored = score_applications(parsed, model_dir, [LOGISTIC], _OUTPUT_COLUMNS)
    decisions = StoredTable(output_root / "decisions")
    quarantine = StoredTable(output_root / "quarantine")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), work_tables(
            batch_df.sparkSession, "first-lines"
        ) as materialize:
            if numbered:
                deliveries.validate_headers(batch_df, DELIVERY)
            else:
                batch_df = deliveries.validate_and_mark_headers(
                    batch_df, DELIVERY, materialize
                )
            valid_df = deliveries.get_valid_records(batch_df).select(
                "file_name", ID, *_OUTPUT_COLUMNS
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: decisions.append(valid_df, batch_id),
                lambda: quarantine.append(
                    deliveries.get_rejected_lines(batch_df), batch_id
                ),
            )

    output_df = scored.select(*deliveries.LINE_TYPES, "reason", ID, *_OUTPUT_COLUMNS)
    return start_stream(output_df, output_root, append_batch, interval=interval)
