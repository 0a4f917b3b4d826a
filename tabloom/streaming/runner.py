"""Helpers for reading tables as streams and writing streams to tables.

Progress is checkpointed alongside the output and every micro-batch write is idempotent, so a
stopped job can be restarted without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tabloom.errors import InputError
from tabloom.sources.storage import Location
from tabloom.sources.tables import Table
from tabloom.sources.versions import VersionedFolder

# Split a backlog into at least this many micro-batches, or more if they would be too large.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession, input_dir: str, table: Table, output_root: Location
) -> DataFrame:
    """Read a table as a stream of multiple micro-batches.

    A Parquet directory is streamed in place, so files added later are picked up too. Spark's file
    source cannot split a single file across batches, so such a table is first staged as multiple
    files under `output_root`. Raises `InputError` if the original file changes between runs.
    """
    source = table.parquet(spark, input_dir)
    if not source.is_folder():
        original = source if source.exists() else table.csv(spark, input_dir)
        source = _stage_stream_files(
            table.read(spark, input_dir), original, output_root / "input_parts"
        )
    backlog = spark.read.parquet(source.path)
    max_files = get_max_files_per_batch(len(backlog.inputFiles()))
    reader = spark.readStream.schema(backlog.schema).option(
        "maxFilesPerTrigger", max_files
    )
    return table.conform(reader.parquet(source.path), source.path)


def get_max_files_per_batch(num_backlog_files: int) -> int:
    """Compute ``maxFilesPerTrigger`` from the number of files pending at startup."""
    return min(max(num_backlog_files // BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch containing it. Requires update mode.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so one task would
    receive every copy of a heavily duplicated row. An aggregation avoids that skew, and uses the
    batch timestamp to tell micro-batches apart.
    """
    timestamped = df.withColumn("_batch", current_timestamp())
    aggregated = timestamped.groupBy(*df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return aggregated.filter("_is_new").drop("_is_new")


def start_stream(
    df: DataFrame,
    output_root: Location,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or else processes available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", (output_root / "checkpoint").path)
        .trigger(**trigger)
        .start()
    )


def create_stream_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session for one stream that inherits the caller's config and applies `overrides`."""
    stream_session = spark.newSession()
    inherited = spark.conf.getAll.items() - stream_session.conf.getAll.items()
    for key, value in {**dict(inherited), **overrides}.items():
        stream_session.conf.set(key, value)
    return stream_session


def _stage_stream_files(df: DataFrame, source: Location, target: Location) -> Location:
    """Stage `df` as Parquet files only once, since a restarted stream must see the same files."""
    staging = VersionedFolder(target)
    file_versions = source.file_versions()
    if not staging.latest():
        num_partitions = BACKLOG_BATCHES * max(df.rdd.getNumPartitions(), 1)
        with staging.publish(files=file_versions) as version_dir:
            df.repartition(num_partitions).write.parquet(version_dir.path)
    if staging.latest().facts.get("files") != file_versions:
        raise InputError(
            f"{source.path} has changed since this stream first read it. Use a new output "
            "folder, or deliver new rows as further files in a Parquet folder."
        )
    return staging.latest().folder
