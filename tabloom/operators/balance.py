"""Class distributions and class weights for imbalanced data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

from tabloom.functions.columns import as_column, quoted
from tabloom.operators.columns import drop_unlabelled
from tabloom.operators.sizing import collect_bounded

MAX_CLASSES = 1000

Weighting = Literal["balanced", "positive", "equal"]


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present in `df`."""
    counts = collect_bounded(
        _count_by_class(df, label), MAX_CLASSES, f"classes in {label}"
    )
    return dict(sorted(counts))


def compute_class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return each class's ``row_count``, ``share`` and two weights (see `compute_class_weights`).

    ``imbalance_weight``, the 'positive' weighting, is only meaningful for classes 0 and 1.
    """
    global_window = Window.partitionBy()
    row_count = col("row_count")
    label_col = as_column(label)
    total_count = F.sum(row_count).over(global_window)
    negative_count = F.sum(when(label_col == 0, row_count).otherwise(0)).over(
        global_window
    )
    return _count_by_class(df, label).withColumns(
        {
            "share": row_count / total_count,
            "balanced_weight": total_count
            / (F.count("*").over(global_window) * row_count),
            "imbalance_weight": negative_count / row_count,
        }
    )


def compute_class_weights(
    counts: Mapping[int, int], weighting: Weighting
) -> dict[int, float]:
    """Compute the sample weight for each class from its row count.

    'balanced' gives every class the same total weight, with a mean row weight of 1.
    'positive' weights class 1 by the negative-to-positive ratio and other classes by 1.
    """
    if weighting == "balanced":
        return {
            label: sum(counts.values()) / (len(counts) * count)
            for label, count in counts.items()
        }
    if weighting == "positive":
        negative_count = counts.get(0, 0)
        return {
            label: negative_count / count if label == 1 else 1.0
            for label, count in counts.items()
        }
    if weighting == "equal":
        return dict.fromkeys(counts, 1.0)
    raise ValueError(
        f"weighting must be 'balanced', 'positive' or 'equal', not {weighting!r}."
    )


def compute_imbalance_ratio(df: DataFrame, label: str) -> float | None:
    """Return the ratio of class 0 rows to class 1 rows, or None if there are no positives."""
    return compute_class_weights(class_sizes(df, label), "positive").get(1)


def add_class_weights(
    df: DataFrame,
    label: str,
    weighting: Weighting = "balanced",
    output_column: str = "weight",
) -> DataFrame:
    """Add a class weight column for use as the ``weightCol`` of MLlib estimators."""
    return df.withColumn(
        output_column, class_weight_column(class_sizes(df, label), label, weighting)
    )


def class_weight_column(
    counts: Mapping[int, int], label: str, weighting: Weighting
) -> Column:
    """Build a class weight expression from the `class_sizes` counts; null for unlabelled rows."""
    weights = compute_class_weights(counts, weighting)
    weight_map = create_map(*(lit(item) for entry in weights.items() for item in entry))
    return (
        try_element_at(weight_map, as_column(label)) if weights else lit(None)
    ).cast("double")


def _count_by_class(df: DataFrame, label: str) -> DataFrame:
    return (
        drop_unlabelled(df, label)
        .groupBy(quoted(label))
        .agg(F.count("*").alias("row_count"))
    )
