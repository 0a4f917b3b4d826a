"""Operators for selecting, casting, aligning and unpivoting columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, lit, posexplode_outer
from pyspark.sql.types import NumericType, StringType

from tabloom.errors import InputError
from tabloom.functions.columns import ColumnLike, as_column, literal_array, quoted
from tabloom.functions.numeric import finite

ColumnKind = Literal["numeric", "string"]
_TYPES_BY_KIND = {"numeric": NumericType, "string": StringType, None: object}


def column_names(
    df: DataFrame, kind: ColumnKind | None = None, contains: str = ""
) -> list[str]:
    """Return column names filtered by data type and name substring, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind]) and contains in field.name
    ]


def select_columns(
    df: DataFrame, kind: ColumnKind | None = None, contains: str = ""
) -> DataFrame:
    """Select the columns matched by `column_names`."""
    return df.select(*map(quoted, column_names(df, kind, contains)))


def select_features(
    df: DataFrame, id_column: str, label: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ID column, then all other columns except the label and those in `drop`."""
    feature_columns = [
        name for name in df.columns if name not in {id_column, label, *drop}
    ]
    return df.select(*map(quoted, [id_column, *feature_columns]))


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select exactly `columns`, or raise `InputError` listing those missing from `source`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}.")
    return df.select(*map(quoted, columns))


def align_columns(
    df: DataFrame, columns: Sequence[str], fill_value: Any = 0
) -> DataFrame:
    """Select `columns` in order, filling missing columns with `fill_value` and dropping extras."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            quoted(name) if name in existing_columns else lit(fill_value).alias(name)
            for name in columns
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column in `types` to its target data type."""
    return df.withColumns(
        {name: as_column(name).cast(dtype) for name, dtype in types.items()}
    )


def drop_unlabelled(df: DataFrame, label: str) -> DataFrame:
    """Drop rows whose label is null or NaN."""
    # dropna also covers NaN, but only the isNotNull predicate is pushed down to the scan.
    return df.dropna(subset=[quoted(label)]).filter(as_column(label).isNotNull())


def unpivot_array(
    df: DataFrame, values: Column, value_name: str, keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Explode an array into one row per element, with `keep`, ``column_no`` and `value_name`.

    Grouping the result by ``column_no`` profiles any number of columns in one scan, with
    generated code of constant size.
    """
    # For a plain posexplode, Catalyst adds a non-empty filter that evaluates the array twice more.
    return df.select(
        *map(as_column, keep), posexplode_outer(values).alias("column_no", value_name)
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str] | Column, keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Unpivot numeric columns or a numeric array into ``value``; non-finite values become null."""
    values = columns if isinstance(columns, Column) else array(*map(quoted, columns))
    return unpivot_array(df, values, "value", keep).withColumn("value", finite("value"))


def unpivot_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Unpivot columns into ``level_text``, casting non-string columns to string."""
    string_columns = set(column_names(df, "string"))
    values = [
        quoted(name) if name in string_columns else as_column(name).cast("string")
        for name in columns
    ]
    return unpivot_array(df, array(*values), "level_text", keep)


def restore_column_names(
    df: DataFrame, columns: Sequence[str], output_column: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the column name. Cheapest when applied after aggregation."""
    name_expr = get(literal_array(columns, "string"), "column_no")
    return df.withColumn("column_no", name_expr).withColumnRenamed(
        "column_no", output_column
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that profiles ignoring nulls list every column on empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
