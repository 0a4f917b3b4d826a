"""Previews, top-k, deduplication and exact ranking without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, spark_partition_id, struct

from tabloom.functions.columns import ColumnLike, as_column, quoted
from tabloom.operators.sizing import checkpoint_dataframe


def top_k(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows in the given order, overall or grouped by the `per` columns.

    Spark keeps only `k` rows per task and group before the shuffle.
    """
    sort_columns = [as_column(key) for key in order_by]
    if not per:
        return df.orderBy(*sort_columns).limit(k)
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, per)).orderBy(*sort_columns)
    )
    return df.withColumn("_place", row_number).filter(col("_place") <= k).drop("_place")


def preview(df: DataFrame, id_column: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest ids, so the preview does not depend on file order."""
    return top_k(df, [id_column], num_rows)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version`. Nulls sort lowest.

    Partial aggregation runs within each task before the shuffle, so hot keys add no extra cost.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*map(quoted, version)))
    latest_df = df.groupBy(*map(quoted, keys)).agg(latest.alias("_latest"))
    return latest_df.select(*map(quoted, keys), "_latest.*")


def global_row_number(*order_by: ColumnLike) -> Column:
    """Return a 1-based row number over an unpartitioned window.

    Intended only for small reports, with one row per column, class or model.
    """
    return F.row_number().over(Window.orderBy(*map(as_column, order_by)))


def rank_within_groups(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[ColumnLike],
    output: str = "place",
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. The group key must not be null.

    Rows are range-partitioned and numbered within each partition, then offset by the group's row
    count in preceding partitions. The offsets only need a window over one row per partition.
    """
    sort_columns = [as_column(key) for key in order_by]
    checkpointed_df = checkpoint_dataframe(df)
    if checkpointed_df.rdd.getNumPartitions() <= 1:
        # Adaptive query execution found the data small enough for a single partition.
        row_number = F.row_number().over(
            Window.partitionBy(quoted(group_column)).orderBy(*sort_columns)
        )
        return checkpointed_df.coalesce(1).withColumn(output, row_number.cast("bigint"))

    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    repartitioned_df = checkpointed_df.repartitionByRange(
        as_column(group_column), *sort_columns
    )
    ranged_df = checkpoint_dataframe(
        repartitioned_df.withColumn("_range", spark_partition_id())
    )
    offset_window = Window.partitionBy(quoted(group_column)).orderBy("_range")
    offsets_df = (
        ranged_df.groupBy(quoted(group_column), "_range")
        .agg(count("*").alias("_size"))
        .withColumn("_start", F.sum("_size").over(offset_window) - col("_size"))
    )
    partition_window = Window.partitionBy(quoted(group_column), "_range").orderBy(
        *sort_columns
    )
    return (
        ranged_df.join(offsets_df, [group_column, "_range"])
        .withColumn(output, col("_start") + F.row_number().over(partition_window))
        .select(*map(quoted, [*df.columns, output]))
    )
