"""Numeric expressions that return null for undefined results, never an error or NaN."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tabloom.functions.columns import ColumnLike, as_column, literal_array

_EULER_GAMMA = 0.5772156649015329
_DIGAMMA_TABLE_SIZE = 64


def finite(value: ColumnLike) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    x = as_column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(x) < math.inf, x)


def ratio(
    numerator: ColumnLike, denominator: ColumnLike, offset: float = 0.0
) -> Column:
    """Return ``numerator / (denominator + offset)``, or null if the result is not finite."""
    return finite(
        try_divide(as_column(numerator), as_column(denominator) + float(offset))
    )


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two counts, treating 0/0 as 0."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``least`` and ``greatest``, preserves nulls."""
    x = as_column(value)
    return when(x < low, low).when(x > high, high).otherwise(x)


def log_amount(value: ColumnLike) -> Column:
    """Compute ``ln(1 + max(value, 0))`` to reduce skew, treating negative amounts as 0."""
    x = as_column(value)
    return when(x < 0, 0.0).otherwise(log1p(x))


def sigmoid(logit: ColumnLike) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-as_column(logit)))


def softplus(value: ColumnLike) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    x = as_column(value)
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))


def digamma(count: ColumnLike) -> Column:
    """Compute digamma of a positive integer, by lookup if small, else by asymptotic series."""
    table = [-_EULER_GAMMA]
    for k in range(1, _DIGAMMA_TABLE_SIZE):
        table.append(table[-1] + 1 / k)
    x = as_column(count).cast("double")
    x_squared = x * x
    series = (
        log(x) - 1 / (2 * x) - 1 / (12 * x_squared) + 1 / (120 * x_squared * x_squared)
    )
    lookup_value = element_at(literal_array(table, "double"), x.cast("int"))
    return when(x <= _DIGAMMA_TABLE_SIZE, lookup_value).otherwise(series)


def sum_columns(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0)
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def count_below(
    sorted_values: Sequence[float], value: ColumnLike, element_type: str
) -> Column:
    """Count the ascending `sorted_values` less than `value`, using binary search; 0 for null."""
    sorted_array = literal_array(sorted_values, element_type)
    strides = [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def search_step(acc: Column, stride: Column) -> Column:
        is_below = get(sorted_array, acc + stride - 1) < as_column(value)
        return when(is_below, acc + stride).otherwise(acc)

    return aggregate(literal_array(strides, "int"), lit(0), search_step)
