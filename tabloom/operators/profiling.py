"""Column profiling: data types, missing values, distinct counts and summary statistics.

A value is missing if it is null, NaN or infinite. Strings such as '' and 'nan' are not missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from tabloom.functions.columns import as_column, literal_array, quoted
from tabloom.functions.numeric import finite
from tabloom.functions.text import NO, YES
from tabloom.operators.columns import (
    column_names,
    restore_column_names,
    unpivot_array,
    unpivot_numeric,
    append_null_row,
)
from tabloom.operators.quantiles import exact_quantiles
from tabloom.operators.sizing import create_local_dataframe

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14

Aggregate = Callable[[Column], Column]
_MOMENTS = {"mean": avg, "std": stddev_samp, "minimum": F.min, "maximum": F.max}


def profile_nulls(df: DataFrame, with_moments: bool = False) -> DataFrame:
    """Return each column's ``data_type``, ``row_count``, ``missing_count`` and ``missing_percent``.

    `with_moments` adds ``mean``, sample ``std``, ``minimum`` and ``maximum`` in the same pass.
    These are null for non-numeric columns.
    """
    moments = _MOMENTS if with_moments else {}
    stats_df = _aggregate_columns(df, moments, value_count=F.count)
    missing_count = col("row_count") - col("value_count")
    return stats_df.select(
        "column_name",
        "data_type",
        "row_count",
        missing_count.alias("missing_count"),
        try_divide(100 * missing_count, "row_count").alias("missing_percent"),
        *moments,
    )


def table_info(profile: DataFrame) -> DataFrame:
    """Roll up `profile_nulls` into row, column and missing counts per ``data_type`` and 'all'."""
    return (
        profile.rollup("data_type")
        .agg(
            F.max("row_count").alias("row_count"),
            F.count("*").alias("column_count"),
            F.sum("missing_count").alias("missing_count"),
        )
        .fillna({"data_type": "all"})
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(quoted(column)).distinct()


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``distinct_count``, excluding missing values."""
    return _profile_distinct_values(df, columns).select("column_name", "distinct_count")


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``value_count`` and HyperLogLog ``distinct_estimate``.

    Only the sketches are shuffled, not the values.
    """
    hashes = {
        name: when(
            _null_if_non_finite(name, data_type).isNotNull(), xxhash64(quoted(name))
        )
        for name, data_type in df.dtypes
    }
    estimates_df = _aggregate_columns(
        df.withColumns(hashes),
        value_count=F.count,
        estimate=lambda value: hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS)),
    )
    estimate = least("estimate", "value_count").alias("distinct_estimate")
    return estimates_df.select("column_name", "value_count", estimate)


def infer_column_roles(
    df: DataFrame, columns: Sequence[str], max_categories: int = 10
) -> DataFrame:
    """Classify columns as 'binary', 'numeric', 'low_cardinality' or 'high_cardinality'.

    ``is_yes_no`` marks the binary columns whose two values are 'Yes' and 'No'.
    """
    distinct_count = col("distinct_count")
    role = (
        when(distinct_count == 2, "binary")
        .when(col("column_name").isin(column_names(df, "numeric")), "numeric")
        .when(distinct_count <= max_categories, "low_cardinality")
        .otherwise("high_cardinality")
    )
    is_yes_no = (distinct_count == 2) & (col("yes_no_count") == 2)
    return _profile_distinct_values(df, columns).select(
        "column_name",
        "distinct_count",
        role.alias("column_role"),
        is_yes_no.alias("is_yes_no"),
    )


def summarize_unpivoted(
    unpivoted_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, population ``deviation``, min and max of `unpivot_numeric` output.

    Supports batch and streaming input. A constant column gets its value as the mean and a standard
    deviation of exactly 0, avoiding floating-point error that scaling would amplify.
    """
    is_constant = F.min("value") == F.max("value")
    return unpivoted_df.groupBy(*group_by, "column_no").agg(
        F.count("value").alias("value_count"),
        (F.count("*") - F.count("value")).alias("missing_count"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("deviation"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `summarize_unpivoted` statistics for numeric columns, keyed by ``column_name``."""
    return restore_column_names(
        summarize_unpivoted(unpivot_numeric(df, columns)), columns
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample ``std``, min, exact quartiles and max of numeric columns."""
    count = col("value_count")
    std = (col("deviation") * sqrt(try_divide(count, count - 1))).alias("std")
    return (
        compute_column_moments(df, columns)
        .join(compute_quartiles(df, columns), "column_name")
        .select(
            "column_name",
            count,
            "mean",
            std,
            "minimum",
            "q1",
            "median",
            "q3",
            "maximum",
        )
    )


def compute_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``q1``, ``median`` and ``q3`` of numeric columns."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return create_local_dataframe(
        df.sparkSession,
        [(name, *values) for name, values in quartiles.items()],
        "column_name string, q1 double, median double, q3 double",
    )


def _null_if_non_finite(column: str, data_type: str) -> Column:
    return finite(column) if data_type in ("float", "double") else as_column(column)


def _aggregate_columns(
    df: DataFrame,
    numeric_aggs: Mapping[str, Aggregate] | None = None,
    **common_aggs: Aggregate,
) -> DataFrame:
    """Aggregate each column's non-missing values in a single pass, without grouping."""
    values = {
        name: _null_if_non_finite(name, data_type) for name, data_type in df.dtypes
    }
    numeric_values = {
        name: values[name].cast("double") for name in column_names(df, "numeric")
    }
    agg_exprs = {
        alias: map(aggregate, values.values())
        for alias, aggregate in common_aggs.items()
    }
    for alias, aggregate in (numeric_aggs or {}).items():
        agg_exprs[alias] = [
            aggregate(numeric_values[name]) if name in numeric_values else lit(None)
            for name in values
        ]
    wide_df = df.agg(
        F.count("*").alias("row_count"),
        literal_array(df.columns, "string").alias("column_name"),
        literal_array(dict(df.dtypes).values(), "string").alias("data_type"),
        *(array(*exprs).alias(alias) for alias, exprs in agg_exprs.items()),
    )
    return wide_df.select(
        "row_count", inline(arrays_zip("column_name", "data_type", *agg_exprs))
    )


def _profile_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct values, unpivoting each data type separately to avoid lossy casts."""
    dtypes = dict(df.dtypes)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[dtypes[name]].append(name)

    padded_df = append_null_row(df)
    profiles = []
    for data_type, names in columns_by_type.items():
        is_yes_no = col("value").isin(YES, NO) if data_type == "string" else lit(False)
        counts = (
            unpivot_array(padded_df, array(*map(quoted, names)), "value")
            .withColumn("value", _null_if_non_finite("value", data_type))
            .distinct()
            .groupBy("column_no")
            .agg(
                F.count("value").alias("distinct_count"),
                count_if(is_yes_no).alias("yes_no_count"),
            )
        )
        profiles.append(restore_column_names(counts, names))
    return reduce(DataFrame.unionByName, profiles)
