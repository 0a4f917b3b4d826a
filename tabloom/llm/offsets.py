"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def running_offsets(
    df: DataFrame, group_col: str, size_col: str, sort_hash: Column
) -> DataFrame:
    """Add ``offset``, the sum of `size_col` over preceding rows with the same non-null `group_col`.

    Rows are ordered by `sort_hash`, a 64-bit hash. Its leading bits partition each group into even
    ranges that are summed separately, so no task receives a whole group and no sampling is needed.
    `df` is read twice and should be materialised.
    """
    prefix_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucketed_df = df.withColumns(
        {"_draw": sort_hash, "_range": shiftright(sort_hash, 64 - prefix_bits)}
    )
    group_window = Window.partitionBy(group_col).orderBy("_range")
    range_offsets = (
        bucketed_df.groupBy(group_col, "_range")
        .agg(F.sum(size_col).alias("_total"))
        .withColumn("_start", F.sum("_total").over(group_window) - col("_total"))
    )
    range_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy("_draw", size_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("_start") + F.sum(size_col).over(range_window) - col(size_col)
    return bucketed_df.join(range_offsets, [group_col, "_range"]).select(
        *df.columns, offset.alias("offset")
    )
