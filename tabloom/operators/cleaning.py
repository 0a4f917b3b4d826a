"""Row-level cleaning and stateless encodings. Each is one projection, which Catalyst collapses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, raise_error, replace, when

from tabloom.functions.columns import as_column
from tabloom.functions.numeric import finite
from tabloom.functions.text import NO, YES, flag, ordinal_code, strip


def map_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transform` to each of the given columns, preserving its name and position."""
    return df.withColumns({name: transform(as_column(name)) for name in columns})


def clean_text(df: DataFrame, columns: Sequence[str], remove: str = ",") -> DataFrame:
    """Trim leading and trailing whitespace first, then delete every occurrence of `remove`."""
    return map_columns(df, columns, lambda column: replace(strip(column), lit(remove)))


def replace_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace exact matches, such as a misspelt category, leaving other values unchanged."""
    value = as_column(column)
    cases = [when(value == old, new) for old, new in replacements.items()]
    return df.withColumn(column, coalesce(*cases, value))


def sentinels_to_null(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str]
) -> DataFrame:
    """Replace sentinel strings that represent missing values with null."""
    sentinels = [lit(token) for token in tokens]
    return map_columns(
        df, columns, lambda column: when(~column.isin(sentinels), column)
    )


def nonfinite_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinite values with null."""
    return map_columns(df, columns, finite)


def fill_constant(df: DataFrame, columns: Sequence[str], value: Any) -> DataFrame:
    """Fill nulls in the given columns with a constant."""
    constant = lit(value)
    return map_columns(df, columns, lambda column: coalesce(column, constant))


def encode_ordinal(
    df: DataFrame, levels: Mapping[str, Sequence[str]], start: int = 1
) -> DataFrame:
    """Ordinal-encode each column by its ordered levels; nulls and unknowns get ``start - 1``."""
    return df.withColumns(
        {name: ordinal_code(name, levels[name], start) for name in levels}
    )


def encode_yes_no(
    df: DataFrame,
    columns: Sequence[str],
    other: Literal["zero", "null", "error"] = "zero",
    yes: Sequence[str] = (YES,),
    no: Sequence[str] = (NO,),
) -> DataFrame:
    """Encode Yes/No strings as 1/0. Matching is case- and whitespace-sensitive.

    `other` controls how all other values, including nulls, are handled: 'zero' maps them to 0,
    'null' maps them to null, and 'error' maps nulls to 0 but fails the job on any other string.
    """

    def encode(name: str) -> Column:
        column = as_column(name)
        if other == "zero":
            return flag(column.isin(*yes))
        encoded = when(column.isin(*yes), 1).when(column.isin(*no), 0)
        if other == "null":
            return encoded
        message = concat(lit(f"{name} is neither Yes nor No: "), column)
        return encoded.when(column.isNull(), 0).otherwise(raise_error(message))

    if other not in ("zero", "null", "error"):
        raise ValueError(f"other must be 'zero', 'null' or 'error', not {other!r}.")
    return df.withColumns({name: encode(name) for name in columns})


def invalid_text_reason(columns: Sequence[str], allowed: Sequence[str]) -> Column:
    """Build an error message naming the first column with a value not in `allowed`, else null."""
    return coalesce(
        *(
            when(~as_column(name).isin(*allowed), f"invalid text in {name}")
            for name in columns
        )
    )
