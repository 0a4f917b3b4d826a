"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tabloom.functions.columns import quoted
from tabloom.functions.numeric import clip, finite
from tabloom.operators.columns import (
    restore_column_names,
    unpivot_numeric,
    append_null_row,
)
from tabloom.shipping import ship_package

_PAIR_SUMS_SCHEMA = (
    "column_a string, column_b string, rows double, sum_a double, sum_b double, "
    "squares_a double, squares_b double, products double, "
    "low_a double, low_b double, high_a double, high_b double"
)


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for every ordered pair of columns.

    The correlation is null if either column is constant over the pair's complete rows. With SQL
    aggregates, d columns would need several times d^2 buffers, too many for code generation.
    Instead, each task sums masked matrix products of the centred columns and emits d^2 rows, which
    Spark then aggregates.
    """
    numeric_df = df.select(*map(quoted, columns))
    means = [
        mean or 0.0 for mean in numeric_df.agg(*map(avg, map(finite, columns))).first()
    ]
    ship_package(df.sparkSession)
    pair_sums_df = append_null_row(numeric_df).mapInArrow(
        partial(_compute_pair_sums, columns, means), _PAIR_SUMS_SCHEMA
    )

    pair_count = F.sum("rows")
    sum_a = F.sum("sum_a")
    sum_b = F.sum("sum_b")
    norm_a = sqrt(F.sum("squares_a") - sum_a * sum_a / pair_count)
    norm_b = sqrt(F.sum("squares_b") - sum_b * sum_b / pair_count)
    pearson = try_divide(
        F.sum("products") - sum_a * sum_b / pair_count, norm_a * norm_b
    )
    both_nonconstant = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    is_diagonal = col("column_a") == col("column_b")
    correlation = when(
        both_nonconstant, when(is_diagonal, 1.0).otherwise(clip(pearson, -1.0, 1.0))
    )
    return pair_sums_df.groupBy("column_a", "column_b").agg(
        pair_count.cast("bigint").alias("pair_count"), correlation.alias("correlation")
    )


def compute_target_correlation(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute each column's ``pair_count`` and ``correlation`` with the label in a single pass."""
    unpivoted_df = unpivot_numeric(
        append_null_row(df), columns, keep=[finite(label).alias("target")]
    )
    pairs_df = unpivoted_df.withColumns(
        {
            "value": when(col("target").isNotNull(), col("value")),
            "target": when(col("value").isNotNull(), col("target")),
        }
    )
    both_nonconstant = (F.min("value") < F.max("value")) & (
        F.min("target") < F.max("target")
    )
    # Spark's built-in corr raises a division-by-zero error on a constant column.
    pearson = try_divide(
        covar_pop("value", "target"), stddev_pop("value") * stddev_pop("target")
    )
    correlations_df = pairs_df.groupBy("column_no").agg(
        count("value").alias("pair_count"),
        when(both_nonconstant, clip(pearson, -1.0, 1.0)).alias("correlation"),
    )
    return restore_column_names(correlations_df, columns)


def _compute_pair_sums(
    columns: Sequence[str], means: Sequence[float], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial aggregates for every pair of columns.

    Entry [a, b] of each matrix aggregates column a over the rows where column b is finite.
    """
    shape = (len(columns), len(columns))
    counts, sums, squares, products = (np.zeros(shape) for _ in range(4))
    mins = np.full(shape, np.inf)
    maxs = np.full(shape, -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
        )
        is_finite = np.isfinite(values)
        values[~is_finite] = np.nan
        mask = is_finite.astype(float)
        centred = np.where(is_finite, values - np.array(means)[:, None], 0.0)
        counts += mask @ mask.T
        sums += centred @ mask.T
        squares += (centred * centred) @ mask.T
        products += centred @ centred.T
        for index_b, mask_b in enumerate(is_finite):
            paired_values = values if mask_b.all() else values.compress(mask_b, axis=1)
            mins[:, index_b] = np.fmin(
                mins[:, index_b], np.fmin.reduce(paired_values, 1, initial=np.inf)
            )
            maxs[:, index_b] = np.fmax(
                maxs[:, index_b], np.fmax.reduce(paired_values, 1, initial=-np.inf)
            )

    matrices = {"rows": counts, "products": products}
    for name, matrix in (
        ("sum", sums),
        ("squares", squares),
        ("low", mins),
        ("high", maxs),
    ):
        matrices |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
    names = np.repeat(columns, len(columns)).reshape(shape)
    matrices |= {"column_a": names, "column_b": names.T}
    field_names = [field.split()[0] for field in _PAIR_SUMS_SCHEMA.split(",")]
    yield pa.record_batch({name: matrices[name].ravel() for name in field_names})
