"""Row-level derived features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nanvl, try_add

from tabloom.functions.columns import as_column
from tabloom.functions.numeric import sum_columns, clip, finite, log_amount, ratio
from tabloom.functions.text import flag
from tabloom.operators.cleaning import map_columns
from tabloom.operators.columns import column_names


def presence_flag(df: DataFrame, column: str, output: str) -> DataFrame:
    """Replace a column with a flag that is 1 where it is not null."""
    return df.withColumn(output, flag(as_column(column).isNotNull())).drop(column)


def add_positive_flag(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add a flag that is 1 where the column is positive, else 0 (including null and NaN)."""
    return df.withColumn(output, flag(nanvl(as_column(column), lit(None)) > 0))


def add_ratio_feature(
    df: DataFrame, numerator: str, denominator: str, output: str, offset: float = 1.0
) -> DataFrame:
    """Add ``numerator / (denominator + offset)``. Non-finite results become null."""
    return df.withColumn(output, ratio(numerator, denominator, offset))


def add_product_feature(df: DataFrame, left: str, right: str, output: str) -> DataFrame:
    """Add the product of two columns. Non-finite results become null."""
    return df.withColumn(
        output, finite(as_column(left).cast("double") * as_column(right))
    )


def add_share_feature(
    df: DataFrame, part: str, rest: str, output: str, offset: float = 1e-6
) -> DataFrame:
    """Add ``part / (part + rest + offset)``. The offset makes it 0 when both inputs are 0."""
    total = as_column(part).cast("double") + as_column(rest)
    return df.withColumn(output, ratio(part, total, offset))


def add_sum_feature(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Add the sum of the columns. The result is null if any input is null or the sum overflows."""
    return df.withColumn(output, reduce(try_add, map(as_column, columns)))


def add_row_total(df: DataFrame, substring: str, output: str) -> DataFrame:
    """Add the sum of all numeric columns whose name contains `substring`, treating nulls as 0."""
    matching_columns = column_names(df, "numeric", substring)
    terms = [coalesce(as_column(name), lit(0)) for name in matching_columns]
    return df.withColumn(output, sum_columns(terms))


def log1p_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Log-transform skewed columns with ``ln(1 + max(value, 0))``."""
    return map_columns(df, columns, log_amount)


def clip_columns(
    df: DataFrame, columns: Sequence[str], low: float, high: float
) -> DataFrame:
    """Clip the columns to ``[low, high]``, preserving nulls."""
    return map_columns(df, columns, lambda value: clip(value, low, high))
