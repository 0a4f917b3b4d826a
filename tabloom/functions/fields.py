"""Strict parsing of CSV fields: null tokens, integers and decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Strings treated as missing values in CSV files, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept padding, "1d" and "Infinity", so validate the format first.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"


def null_if_token(field: Column) -> Column:
    """Return null if the field exactly matches a null token, otherwise the field unchanged."""
    return when(~field.isin(*NULL_TOKENS), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as `data_type`, returning null if parsing fails."""
    if isinstance(data_type, IntegralType):
        field = when(field.rlike(_INTEGER), field)
    elif isinstance(data_type, FractionalType):
        field = when(field.rlike(_DECIMAL), field)
    return field.try_cast(data_type)


def infer_field_type(field: Column) -> Column:
    """Infer the narrowest matching type: 'null', 'integer' (64-bit), 'decimal' or 'text'."""
    return (
        when(null_if_token(field).isNull(), "null")
        .when(field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull(), "integer")
        .when(field.rlike(_DECIMAL), "decimal")
        .otherwise("text")
    )
