"""Mutual information between each feature and a class label, estimated from bin counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, greatest, lit, log

from tabloom.functions.columns import as_column, literal_array
from tabloom.functions.numeric import sum_columns
from tabloom.operators.columns import (
    drop_unlabelled,
    restore_column_names,
    unpivot_numeric,
    unpivot_strings,
)
from tabloom.operators.quantiles import compute_order_statistics


def binned_mutual_information(
    df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    label: str,
    num_bins: int = 10,
) -> DataFrame:
    """Return each column's non-empty bin count and mutual ``information`` with the label, in nats.

    Categorical columns get one bin per distinct value. A numeric value is assigned to bin
    ``floor(num_bins * b / n)``, where b of the column's n finite values are strictly less than it.
    Missing values get a separate bin.
    """
    labelled_df = drop_unlabelled(df, label)
    passthrough_columns = [as_column(label).alias("label")]
    numeric_counts = (
        unpivot_numeric(labelled_df, numeric_columns, passthrough_columns)
        .groupBy(
            "column_no",
            _quantile_bin(labelled_df, numeric_columns, num_bins).alias("bin"),
            "label",
        )
        .count()
        .withColumn("bin", col("bin").cast("string"))
    )
    categorical_counts = (
        unpivot_strings(labelled_df, categorical_columns, passthrough_columns)
        .groupBy("column_no", col("level_text").alias("bin"), "label")
        .count()
    )
    joint_counts = restore_column_names(numeric_counts, numeric_columns).union(
        restore_column_names(categorical_counts, categorical_columns)
    )

    # Mutual information is H(label) - H(label | bin). Aggregating in this order avoids sending
    # all bins of a column to one task, as a string column can have unbounded cardinality.
    row_count = col("count")
    bin_total = F.sum(row_count).over(Window.partitionBy("column_name", "bin"))
    first_label = F.min("label").over(Window.partitionBy("column_name", "bin"))
    class_stats = (
        joint_counts.withColumns(
            {
                "within": row_count * log(row_count / bin_total),
                "opens_bin": col("label") == first_label,
            }
        )
        .groupBy("column_name", "label")
        .agg(
            F.sum(row_count).alias("count"),
            F.sum("within").alias("within"),
            count_if("opens_bin").alias("bins"),
        )
    )
    column_total = F.sum(row_count).over(Window.partitionBy("column_name"))
    gain = (col("within") - row_count * log(row_count / column_total)) / column_total
    return (
        class_stats.withColumn("gain", gain)
        .groupBy("column_name")
        .agg(
            F.sum("bins").alias("bin_count"),
            greatest(F.sum("gain"), lit(0.0)).alias("information"),
        )
    )


def _quantile_bin(
    df: DataFrame, numeric_columns: Sequence[str], num_bins: int
) -> Column:
    """Return an unpivoted value's bin: the number of its column's exact cut points below it."""

    def get_cut_ranks(count: int) -> list[int]:
        return [-(-cut * count // num_bins) - 1 for cut in range(1, num_bins)]

    cut_points = [
        [stats.values.get(rank) for rank in get_cut_ranks(stats.count)]
        for stats in compute_order_statistics(
            df, numeric_columns, get_cut_ranks
        ).values()
    ]
    cuts = get(literal_array(cut_points, "array<double>"), "column_no")
    value = col("value")
    return sum_columns(
        [(value > cuts[index]).cast("int") for index in range(num_bins - 1)]
    )
