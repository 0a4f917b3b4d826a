"""Sharding by vector bin packing, balancing bytes, tokens and rows without splitting groups.

Each group is a vector of its fractions of the three totals. In descending size order, each group is
assigned to the shard whose residual capacity has the highest dot product with it (Panigrahy et al.
2011).

For parallelism, groups are packed in tiers of similar size. Each tier is hash-partitioned into
buckets, each packed against an equal fraction of the residual capacities. Only the shard loads are
collected between tiers, so smaller groups correct the imbalance left by earlier buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tabloom.errors import InputError
from tabloom.functions.columns import ColumnLike, as_column
from tabloom.llm.documents import text_digest, text_or_empty
from tabloom.llm.offsets import running_offsets
from tabloom.llm.tasks import map_buckets
from tabloom.llm.tokens import word_count
from tabloom.operators.sizing import checkpoint_dataframe, create_local_dataframe
from tabloom.sources.storage import Location, Store, work_tables

LOAD_COLUMNS = ("bytes", "tokens", "rows")
# Maximum size ratio between the largest and smallest groups in a tier.
_TIER_RATIO = 16.0
_ASSIGNMENT_SCHEMA = "group binary, bytes bigint, tokens bigint, rows bigint, shard int"


@dataclass(frozen=True)
class ShardSettings:
    """Sharding settings. `lane_groups` limits the number of groups per task.

    `emphasis` weights bytes, tokens and rows in the dot product. It only matters when large groups
    prevent balancing all three; by default, bytes take priority.
    """

    shards: int = 16
    emphasis: tuple[float, float, float] = (32.0, 8.0, 1.0)
    lane_groups: int = 2048

    def __post_init__(self) -> None:
        if min(self.shards, self.lane_groups, *self.emphasis) <= 0:
            raise InputError("All sharding settings must be positive.")


def pack_into_shards(
    docs: DataFrame,
    settings: ShardSettings = ShardSettings(),
    group: ColumnLike = "text",
    tokens: ColumnLike | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its shuffled zero-based position in the shard.

    Rows with the same `group` value share a shard. A group larger than the target shard size
    therefore overfills one shard, and the remaining shards are balanced. A row's load is its UTF-8
    byte length plus one, and its `tokens`, which defaults to the word count.

    Null texts, groups and token counts are treated as empty or 0, and there is no length limit.
    Duplicate rows and rows with a null id each get a slot. Ties go to the lowest shard number.
    Empty input returns no rows. The columns in `keep` (all by default) are passed through;
    ``shard`` and ``slot`` are overwritten.
    """
    entry_key = struct(text_digest(group).alias("group"), col("doc_id"))
    token_counts = word_count() if tokens is None else as_column(tokens).cast("bigint")
    loads = docs.select(
        entry_key.alias("entry"),
        (octet_length(text_or_empty()) + 1).alias("bytes"),
        greatest(token_counts, lit(0)).alias("tokens"),
        lit(1).alias("rows"),
    )
    with work_tables(docs.sparkSession, "sharding") as store:
        entries = store(_sum_loads(loads, "entry")).withColumn(
            "group", col("entry.group")
        )
        group_shards = _assign_shards(
            store(_sum_loads(entries, "group")), settings, store
        )
        entry_shards = store(
            entries.join(group_shards, "group").select("entry", "rows", "shard")
        )
        offsets = checkpoint_dataframe(
            running_offsets(entry_shards, "shard", "rows", xxhash64("entry"))
        )

    output_cols = [
        name for name in keep or docs.columns if name.lower() not in ("shard", "slot")
    ]
    keyed_rows = docs.select(
        entry_key.alias("entry"), struct(*map(as_column, output_cols)).alias("row")
    )
    return _with_slots(keyed_rows, offsets.withColumnRenamed("offset", "slot"))


def write_shards(sharded: DataFrame, target: Location) -> None:
    """Write one new directory per shard. Reading its files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(target.path)


def _with_slots(keyed_rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Flatten each ``row`` and add its shard and slot. Rows of one ``entry`` get consecutive slots.

    Duplicate rows cannot be distinguished by content, so each is checkpointed with a pseudo-random
    tiebreaker. Ranges of that value are then used to number arbitrarily many duplicates.
    """
    unique_entries = offsets.filter(col("rows") == 1)
    duplicate_entries = offsets.filter(col("rows") > 1)
    unique_rows = keyed_rows.join(unique_entries, "entry").select(
        "row.*", "shard", "slot"
    )
    if duplicate_entries.isEmpty():
        return unique_rows
    tiebreak_cols = {"rows": lit(1), "draw": xxhash64(monotonically_increasing_id())}
    duplicate_rows = checkpoint_dataframe(
        keyed_rows.join(duplicate_entries, "entry").withColumns(tiebreak_cols)
    )
    numbered = running_offsets(duplicate_rows, "entry", "rows", col("draw"))
    return unique_rows.union(
        numbered.select("row.*", "shard", col("slot") + col("offset"))
    )


def _sum_loads(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(load).alias(load) for load in LOAD_COLUMNS))


def _assign_shards(
    groups: DataFrame, settings: ShardSettings, store: Store
) -> DataFrame:
    """Assign a ``shard`` to each ``group``."""
    totals = np.array([total or 1 for total in _sum_loads(groups).first()], float)
    weights = np.array(settings.emphasis)
    size = sum(
        col(load) * float(scale) for load, scale in zip(LOAD_COLUMNS, weights / totals)
    )
    tiered = groups.withColumns({"size": size, "tier": floor(-log(_TIER_RATIO, size))})

    residual = np.full((settings.shards, len(LOAD_COLUMNS)), 1 / settings.shards)
    assignments = [
        create_local_dataframe(groups.sparkSession, [], "group binary, shard int")
    ]
    for tier, count in sorted(tiered.groupBy("tier").count().collect()):
        num_buckets = math.ceil(count / max(settings.lane_groups, 16 * settings.shards))
        bucket = pmod(xxhash64("group"), lit(num_buckets))
        pack = partial(_pack_bucket, totals, weights, residual / num_buckets)
        assigned = store(
            map_buckets(
                tiered.filter(col("tier") == tier), bucket, pack, _ASSIGNMENT_SCHEMA
            )
        )
        for shard, *load in _sum_loads(assigned, "shard").collect():
            residual[shard] -= load / totals
        assignments.append(assigned.select("group", "shard"))
    return reduce(DataFrame.union, assignments)


def _pack_bucket(
    totals: np.ndarray, emphasis: np.ndarray, capacity: np.ndarray, groups: pa.Table
) -> pa.Table:
    groups = groups.sort_by([("size", "descending"), ("group", "ascending")])
    load_vectors = (
        np.column_stack([groups[load].to_numpy() for load in LOAD_COLUMNS]) / totals
    )
    residual = capacity.copy()
    shards = np.empty(len(load_vectors), np.int32)
    for i, load_vector in enumerate(load_vectors):
        shards[i] = shard = (residual @ (emphasis * load_vector)).argmax()
        residual[shard] -= load_vector
    return groups.select(["group", *LOAD_COLUMNS]).append_column(
        "shard", pa.array(shards)
    )
