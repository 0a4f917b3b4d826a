"""Pack training data into cached NumPy blocks and aggregate over them.

Training iterates over the same rows tens to hundreds of times. Packing them into matrices once, as
MLlib does for its own trainers, avoids query planning and row conversion on every pass. Each pass
sends the model to the executors and sums the per-block results, whose size depends only on the
model. Blocks lost to an executor failure are recomputed from their lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, xxhash64

from tabloom.models.compact import CompactMatrix
from tabloom.operators.sizing import cached, is_underpartitioned
from tabloom.session import run_concurrently
from tabloom.shipping import ship_package

SHARD_BYTES = 64 * 2**20
UNSHUFFLED_BLOCK_BYTES = 8 * 2**20
MIN_SHARD_ROWS = 2048
# A task buffers rows until it has this many bytes per shard or reaches MAX_BUFFER_BYTES.
SHUFFLE_BLOCK_BYTES = 64 * 2**10
MAX_BUFFER_BYTES = 16 * 2**20
# Maximum number of partial sums received by any task or by the driver.
FAN_IN = 32
_PACKED_SCHEMA = "features binary, labels binary, keys binary"

Block = TypeVar("Block")
Sums = tuple[np.ndarray, ...]


class Shard(NamedTuple):
    """A block of training rows, deterministically ordered by content hash."""

    number: int
    features: np.ndarray
    labels: np.ndarray

    def __reduce__(self) -> tuple[Callable[..., Shard], tuple]:
        """Pickle compactly: Spark caches shards pickled and sends them to Python on every pass."""
        return _restore_shard, (
            self.number,
            CompactMatrix.of(self.features),
            self.labels,
        )


def _restore_shard(number: int, features: CompactMatrix, labels: np.ndarray) -> Shard:
    return Shard(number, features.restored(), labels)


def pack_shards(
    df: DataFrame,
    row_count: int,
    width: int,
    dtype: type[np.floating] = np.float64,
    shards: int | None = None,
) -> RDD[Shard]:
    """Pack a DataFrame of ``features`` (arrays of length `width`) and ``label`` into shards.

    If `shards` is set, rows are repartitioned round-robin, so each shard is a representative sample
    and duplicates are spread evenly. Otherwise, a large table is packed without a shuffle and a
    small one is repartitioned across the cores, which suits sums independent of partitioning.
    """
    if shards:
        df = df.repartition(shards)
    elif is_underpartitioned(df):
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(max(min(num_cores, row_count // MIN_SHARD_ROWS), 2))
    ship_package(df.sparkSession)
    keyed_df = df.select("features", "label", xxhash64("features", "label"))
    packed_df = keyed_df.mapInArrow(partial(_to_bytes, dtype), _PACKED_SCHEMA)
    max_bytes = 2 * SHARD_BYTES if shards else UNSHUFFLED_BLOCK_BYTES
    return packed_df.rdd.mapPartitionsWithIndex(
        partial(_to_shards, width, dtype, max_bytes)
    )


def pack_rounds(
    df: DataFrame, width: int, dtype: type[np.floating], rounds: int, shards: int
) -> list[RDD[Shard]]:
    """Split rows round-robin into `rounds` RDDs of `shards` partitions, evaluating `df` only once.

    Rows are shuffled as packed blocks. Each task sorts its rows first, so the assignment is
    deterministic across retries and duplicates are spread evenly. Each round has its own shuffle,
    so it never reads another round's rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    keyed_df = df.select(
        "features", "label", xxhash64("features", "label").alias("key")
    )
    blocks_df = keyed_df.sortWithinPartitions("key").mapInArrow(
        partial(_partition_round_robin, dtype, rounds * shards),
        f"{_PACKED_SCHEMA}, hand bigint",
    )
    to_shards = partial(_to_shards, width, dtype, 2 * SHARD_BYTES)

    def build_round(round_index: int) -> RDD[Shard]:
        shard_id = (col("hand") - round_index * shards).cast("int")
        round_rdd = (
            blocks_df.filter(shard_id.between(0, shards - 1))
            .repartitionById(shards, shard_id)
            .rdd
        )
        # Read one partition to force the full shuffle write while the blocks are still cached.
        spark.sparkContext.runJob(
            round_rdd, lambda partition: [sum(1 for _ in partition)], [0]
        )
        return round_rdd.mapPartitionsWithIndex(to_shards)

    with cached(blocks_df, StorageLevel.MEMORY_AND_DISK):
        blocks_df.count()
        return run_concurrently(
            spark, *(partial(build_round, round_index) for round_index in range(rounds))
        )


@contextmanager
def persisted(blocks: RDD[Block], twice: bool = False) -> Iterator[RDD[Block]]:
    """Persist `blocks` for the duration of the context, on two executors if `twice` is set."""
    blocks.persist(
        StorageLevel.MEMORY_AND_DISK_2 if twice else StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def sum_blocks(blocks: RDD[Block], summarize: Callable[[Block], Sums]) -> Sums:
    """Sum the arrays that `summarize` returns for each block.

    Unlike ``treeReduce``, the reduction order is fixed, so results are bitwise reproducible.
    """
    partial_sums = _tree_sum(blocks.map(summarize), partitions=FAN_IN)
    ((_, total),) = _sum_partition(0, partial_sums.collect())
    return total


def sum_on_executor(parts: RDD[Sums]) -> RDD[Sums]:
    """Sum arrays like `sum_blocks`, but keep the total on an executor instead of collecting it."""
    return _tree_sum(parts, partitions=1)


def _tree_sum(parts: RDD[Sums], partitions: int) -> RDD[Sums]:
    partial_sums = parts.mapPartitionsWithIndex(_sum_partition)
    while partial_sums.getNumPartitions() > partitions:
        num_groups = math.ceil(partial_sums.getNumPartitions() / FAN_IN)
        sorted_sums = partial_sums.repartitionAndSortWithinPartitions(
            num_groups, partitionFunc=int
        )
        partial_sums = sorted_sums.values().mapPartitionsWithIndex(_sum_partition)
    return partial_sums.values()


def _to_bytes(
    dtype: type[np.floating], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for arrays in map(partial(_to_arrays, dtype), batches):
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _to_arrays(
    dtype: type[np.floating], batch: pa.RecordBatch
) -> dict[str, np.ndarray]:
    vectors, labels, keys = batch.columns
    return {
        "features": vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype),
        "labels": labels.to_numpy().astype(np.int32),
        "keys": keys.to_numpy(),
    }


def _partition_round_robin(
    dtype: type[np.floating], hands: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = int(np.random.default_rng(TaskContext.get().partitionId()).integers(hands))
    arrays = map(partial(_to_arrays, dtype), filter(len, batches))
    flush_bytes = min(hands * SHUFFLE_BLOCK_BYTES, MAX_BUFFER_BYTES)
    for parts in _batch_by_size(
        arrays, lambda part: sum(array.nbytes for array in part.values()), flush_bytes
    ):
        row_count = sum(len(part["keys"]) for part in parts)
        starts, blocks = range(min(hands, row_count)), {}
        for name in parts[0]:
            concatenated = np.concatenate([part[name] for part in parts]).reshape(
                row_count, -1
            )
            blocks[name] = [concatenated[start::hands].tobytes() for start in starts]
        yield pa.record_batch(
            {**blocks, "hand": [(offset + start) % hands for start in starts]}
        )
        offset += row_count


def _batch_by_size(
    blocks: Iterable[Block], size_fn: Callable[[Block], int], target_size: int
) -> Iterator[list[Block]]:
    """Group consecutive blocks, yielding each group as soon as it reaches `target_size`."""
    buffer, size = [], 0
    for block in blocks:
        buffer.append(block)
        size += size_fn(block)
        if size >= target_size:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _to_shards(
    width: int,
    dtype: type[np.floating],
    max_bytes: int,
    number: int,
    packed: Iterable[Row],
) -> Iterator[Shard]:
    def build_shard(parts: list[Row]) -> Shard:
        features, labels, keys = (
            np.frombuffer(b"".join(part[field_index] for part in parts), field_dtype)
            for field_index, field_dtype in enumerate((dtype, np.int32, np.int64))
        )
        order = np.argsort(keys)
        return Shard(number, features.reshape(len(keys), width)[order], labels[order])

    return map(
        build_shard, _batch_by_size(packed, lambda row: len(row.features), max_bytes)
    )


def _sum_partition(number: int, parts: Iterable[Sums]) -> Iterator[tuple[int, Sums]]:
    total = None
    for part in parts:
        total = (
            part
            if total is None
            else tuple(a + b for a, b in zip(total, part, strict=True))
        )
    if total is not None:
        yield number, total
