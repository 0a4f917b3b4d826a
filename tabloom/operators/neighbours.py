"""Nearest-neighbour estimate of mutual information between continuous features and a class label.

This is the estimator of Ross (2014). For each row it needs the radius (the distance to the k-th
nearest row of the same class) and the number of rows of other classes within that radius.

All values are range-partitioned into segments of bounded size. Each task counts neighbours for its
interior points, which have k same-class points on both sides within the segment. The few remaining
boundary points are emitted with their surrounding points and resolved with a window and a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.functions.columns import ColumnLike, as_column
from tabloom.functions.numeric import digamma
from tabloom.operators.balance import class_sizes
from tabloom.operators.columns import drop_unlabelled, unpivot_numeric
from tabloom.operators.sizing import checkpoint_dataframe, create_local_dataframe
from tabloom.operators.splits import DEFAULT_SEED
from tabloom.shipping import ship_package

JITTER_SCALE = 1e-10
POINTS_PER_SEGMENT = 2_000_000

# Row roles in a segment summary. SETTLED aggregates `rows` interior points with `closer` neighbours
# each. OPEN marks boundary points that still need that count, SUPPORT their candidate same-class
# neighbours, and NEARBY points that matter only because they may lie within an OPEN point's radius.
_SETTLED, _OPEN, _SUPPORT, _NEARBY = range(4)
_SUMMARY_SCHEMA = pa.schema(
    [
        *((name, pa.int32()) for name in ("segment", "column_no", "label", "role")),
        *((name, pa.float64()) for name in ("position", "residue")),
        *((name, pa.int64()) for name in ("closer", "rows")),
    ]
)


def knn_mutual_information(
    df: DataFrame,
    features: ColumnLike,
    feature_names: Sequence[str],
    label: str,
    id_column: str,
    k: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each feature's non-null ``row_count`` and mutual ``information`` with the label.

    `features` must be an array with one entry per feature name, the label must be an integer, and
    ids must be unique. The estimate is in nats, and is null if any class has `k` or fewer non-null
    values for that feature.
    """
    spark = df.sparkSession
    class_counts = class_sizes(df, label)
    min_segments = math.ceil(
        sum(class_counts.values()) * len(feature_names) / POINTS_PER_SEGMENT
    )
    num_segments = max(min_segments, spark.sparkContext.defaultParallelism)
    ship_package(spark)
    summary_df = checkpoint_dataframe(
        build_jittered_points(
            drop_unlabelled(df, label), features, label, id_column, seed
        )
        .repartitionByRange(num_segments, "column_no", "position", "residue")
        .withColumn("segment", spark_partition_id())
        .mapInArrow(
            partial(_summarize_segment, list(class_counts), k),
            from_arrow_schema(_SUMMARY_SCHEMA),
        )
    )

    row_count = col("rows")
    interior_df = summary_df.where(col("role") == _SETTLED).select(
        "column_no", "label", "closer", row_count
    )
    class_stats = (
        interior_df.unionByName(_resolve_boundary_points(summary_df, k))
        .groupBy("column_no", "label")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count * digamma("closer")).alias("closer_terms"),
        )
    )
    total = F.sum(row_count)
    estimate = (
        digamma(total)
        + digamma(lit(k))
        - F.sum(row_count * digamma(row_count) + col("closer_terms")) / total
    )
    is_defined = (count("*") == max(len(class_counts), 2)) & (F.min(row_count) > k)
    feature_stats = class_stats.groupBy("column_no").agg(
        total.alias("row_count"),
        when(is_defined, greatest(estimate, lit(0.0))).alias("information"),
    )
    return (
        create_local_dataframe(
            spark, enumerate(feature_names), "column_no int, feature string"
        )
        .join(feature_stats, "column_no", "left")
        .fillna({"row_count": 0})
        .drop("column_no")
    )


def build_jittered_points(
    df: DataFrame,
    features: ColumnLike,
    label: str,
    id_column: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one point per row and non-missing feature, with seeded jitter to break ties.

    A double lacks the precision to distinguish millions of points within 1e-10 of 1.0, so each
    point is stored as the nearest double, ``position``, plus the rounding error, ``residue``.
    """
    row_seed = xxhash64(lit(seed), as_column(id_column)).alias("row_seed")
    passthrough_columns = [as_column(label).cast("int").alias("label"), row_seed]
    value = col("value")
    noise = xxhash64("row_seed", "column_no") * (JITTER_SCALE / 2**63)
    position = value + noise
    return (
        unpivot_numeric(df, as_column(features), passthrough_columns)
        .where(value.isNotNull())
        .select(
            "column_no",
            "label",
            position.alias("position"),
            (noise - (position - value)).alias("residue"),
        )
    )


def _distance(position: Column, residue: Column) -> Column:
    return F.abs((position - col("position")) + (residue - col("residue")))


def _resolve_boundary_points(summary_df: DataFrame, k: int) -> DataFrame:
    """Compute each boundary point's radius, then count its neighbours in the segments it spans.

    The windows process at most 4k points per class and segment, and a segment is spanned by at
    most 4k boundary points per class.
    """
    class_window = Window.partitionBy("column_no", "label").orderBy(
        "position", "residue"
    )
    feature_window = Window.partitionBy("column_no")
    distances = [
        _distance(
            lag("position", offset).over(class_window),
            lag("residue", offset).over(class_window),
        )
        for offset in range(-k, k + 1)
        if offset
    ]
    first_segment = coalesce(
        lag("segment", k).over(class_window), F.min("segment").over(feature_window)
    )
    last_segment = coalesce(
        lead("segment", k).over(class_window), F.max("segment").over(feature_window)
    )
    boundary_df = (
        summary_df.where(col("role").isin(_OPEN, _SUPPORT))
        .repartition("column_no")
        .withColumns(
            {
                "reach": array_sort(array(*distances))[k - 1],
                "first": first_segment,
                "last": last_segment,
            }
        )
        .where(col("role") == _OPEN)
        .withColumn("segment", explode(sequence("first", "last")))
    )
    candidates_df = summary_df.where(col("role") != _SETTLED).select(
        struct("segment", "column_no", "label", "position", "residue").alias("other")
    )
    candidate = col("other")
    join_condition = (
        (candidate["segment"] == col("segment"))
        & (candidate["column_no"] == col("column_no"))
        & (candidate["label"] != col("label"))
        & (_distance(candidate["position"], candidate["residue"]) < col("reach"))
    )
    return (
        boundary_df.join(candidates_df, join_condition, "left")
        .groupBy("column_no", "label", "position", "residue")
        .agg((count("other") + k).alias("closer"))
        .select("column_no", "label", "closer", lit(1).alias("rows"))
    )


def _summarize_segment(
    classes: Sequence[int], k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    segment = table["segment"][0].as_py()
    column_indices = table["column_no"].to_numpy()
    labels = table["label"].to_numpy()
    # NumPy sorts and searches complex numbers by real part, then imaginary part.
    points = table["position"].to_numpy() + 1j * table["residue"].to_numpy()
    for column_index in np.unique(column_indices):
        column_mask = column_indices == column_index
        points_by_class = {
            label: np.sort(points[column_mask & (labels == label)]) for label in classes
        }
        for label in classes:
            for batch_data in (
                _count_interior_neighbours(points_by_class, label, k),
                _select_boundary_points(points_by_class, label, k),
            ):
                num_rows = len(batch_data["role"])
                batch_data |= {
                    "segment": segment,
                    "column_no": column_index,
                    "label": label,
                }
                arrays = [
                    np.full(num_rows, batch_data.get(name, 0))
                    for name in _SUMMARY_SCHEMA.names
                ]
                yield pa.record_batch(arrays, schema=_SUMMARY_SCHEMA)


def _count_interior_neighbours(
    points_by_class: dict[int, np.ndarray], label: int, k: int
) -> dict[str, np.ndarray]:
    class_points = points_by_class[label]
    interior_indices = np.arange(k, len(class_points) - k)
    centres = class_points[interior_indices]

    def distance_at(offset: int) -> np.ndarray:
        difference = class_points[interior_indices + offset] - centres
        return np.abs(difference.real + difference.imag)

    # Try every left/right split of the k neighbours and take the smallest radius.
    radius = np.min(
        [
            np.maximum(distance_at(-left), distance_at(k - left))
            for left in range(k + 1)
        ],
        axis=0,
    )
    neighbour_counts = np.full(len(interior_indices), k)
    for other_label, points in points_by_class.items():
        if other_label != label:
            neighbour_counts += np.searchsorted(
                points, _shift_points(centres, radius), "left"
            )
            neighbour_counts -= np.searchsorted(
                points, _shift_points(centres, -radius), "right"
            )
    unique_counts, frequencies = np.unique(
        np.maximum(neighbour_counts, k), return_counts=True
    )
    return {
        "role": np.full(len(unique_counts), _SETTLED),
        "closer": unique_counts,
        "rows": frequencies,
    }


def _select_boundary_points(
    points_by_class: dict[int, np.ndarray], label: int, k: int
) -> dict[str, np.ndarray]:
    class_points = points_by_class[label]
    edge_offset = np.minimum(
        np.arange(len(class_points)), np.arange(len(class_points))[::-1]
    )
    role = np.select([edge_offset < k, edge_offset < 2 * k], [_OPEN, _SUPPORT], _NEARBY)
    # A boundary point's radius never extends past its class's 2k-th point from either end.
    mask = np.zeros(len(class_points), bool)
    for points in points_by_class.values():
        if len(points) <= 4 * k:
            mask[:] = True
        else:
            mask |= (class_points <= points[2 * k - 1]) | (
                class_points >= points[-2 * k]
            )
    return {
        "role": role[mask],
        "position": class_points[mask].real,
        "residue": class_points[mask].imag,
    }


def _shift_points(points: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Shift the points, returning the nearest double and rounding error (Knuth's two-sum)."""
    base, delta = points.real, points.imag + shift
    total = base + delta
    rounded_delta = total - base
    return total + 1j * ((base - (total - rounded_delta)) + (delta - rounded_delta))
