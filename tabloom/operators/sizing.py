"""Size checks that guard every collect and broadcast in this package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.errors import SizeLimitError
from tabloom.session import ensure_checkpoint_dir

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_REPARTITION_BYTES = 512 * 2**10


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, or raise `SizeLimitError` with `description` if `max_rows` is exceeded."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise SizeLimitError(f"There are more than {max_rows} {description}.")
    return rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return a conservative size estimate without running a job.

    The result is at least the total size of the input files. Spark's own estimate assumes equally
    sized columns, so it badly underestimates an id column selected from a wide table.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    source_sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max(int(plan.stats().sizeInBytes()), sum(source_sizes))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a ``with`` block."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the input has too few files and row groups to use more than half the cores."""
    estimated_tasks = max(
        len(df.inputFiles()), estimate_size_bytes(df) // _ROW_GROUP_BYTES
    )
    return 2 * estimated_tasks <= df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition an underpartitioned input across all cores before expensive per-row work.

    Large inputs already saturate the cluster and tiny ones do not justify a shuffle, so both are
    returned unchanged.
    """
    if estimate_size_bytes(df) >= _MIN_REPARTITION_BYTES and is_underpartitioned(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
