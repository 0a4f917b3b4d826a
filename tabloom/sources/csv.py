"""Read CSV files with an inferred or explicit schema, and read and write predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from tabloom.errors import InputError
from tabloom.functions.columns import as_column, literal_array, quoted
from tabloom.functions.fields import infer_field_type, null_if_token, parse_field
from tabloom.functions.metrics import count_where
from tabloom.operators.columns import require_columns, unpivot_strings, append_null_row
from tabloom.sources.storage import Location

# Quotes inside a quoted field are doubled, and no whitespace is trimmed.
CSV_DIALECT = {
    "escape": '"',
    # Unless this is also set, the parser treats NUL characters as escapes and drops them.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or folder with a header row, treating the standard null tokens as null.

    Without a schema, types are inferred from all rows. With one, columns are selected by name,
    and a value that cannot be cast fails the job. To quarantine invalid lines instead, see
    `tabloom.sources.deliveries`.
    """
    if not Location(spark, path).exists():
        raise InputError(f"There is no CSV input at {path}.")
    raw_df = spark.read.options(header=True, enforceSchema=False, **CSV_DIALECT).csv(
        path
    )
    if schema is None:
        inferred_types = infer_types(raw_df).orderBy("column_no").collect()
        schema = StructType(
            [
                StructField(row.column_name, DataType.fromDDL(row.inferred_type))
                for row in inferred_types
            ]
        )
    return require_columns(raw_df, schema.names, path).select(
        *map(_cast_or_raise, schema)
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Count each raw string column's values by type and infer the narrowest compatible type.

    Nulls do not widen an integer column, but a single non-numeric value makes it a string column.
    """
    count_exprs = [
        count_where(col("kind") == field_type, "fields").alias(f"{field_type}_count")
        for field_type in ("null", "integer", "decimal", "text")
    ]
    type_counts = (
        unpivot_strings(
            append_null_row(raw_df.withColumn("_row", lit(True))),
            raw_df.columns,
            ["_row"],
        )
        .groupBy("column_no", infer_field_type(col("level_text")).alias("kind"))
        .agg(count("_row").alias("fields"))
        .groupBy("column_no")
        .agg(*count_exprs)
    )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when((col("integer_count") > 0) & (col("decimal_count") == 0), "bigint")
        .otherwise("double")
    )
    return type_counts.select(
        (col("column_no") + 1).alias("column_no"),
        get(literal_array(raw_df.columns, "string"), type_counts["column_no"]).alias(
            "column_name"
        ),
        *type_counts.columns[1:],
        inferred_type.alias("inferred_type"),
    )


def write_predictions(
    df: DataFrame,
    folder: Location,
    headers: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write two-column CSV files. `headers` maps the id and then the class column to its header.

    Every task writes its own file, and `partition_by` creates one folder per partition value.
    """
    predictions = df.select(*map(quoted, [*headers, *partition_by])).toDF(
        *headers.values(), *partition_by
    )
    predictions.write.options(header=True, **CSV_DIALECT).partitionBy(
        *partition_by
    ).csv(folder.path)


def read_predictions(
    folder: Location, headers: Mapping[str, str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of `write_predictions`. Ids are preserved verbatim, even 'NA' or ''."""
    id_header, class_header = headers.values()
    schema = StructType().add(id_header, "string").add(class_header, "integer")
    for name in partition_by:
        schema = schema.add(name, "string")
    reader = folder.spark.read.options(header=True, multiLine=True, **CSV_DIALECT)
    predictions = (
        reader.csv(folder.path, schema).toDF(*headers, *partition_by).fillna("")
    )
    return predictions.select(*map(quoted, [*partition_by, *headers]))


def _cast_or_raise(field: StructField) -> Column:
    raw_value = null_if_token(as_column(field.name))
    value = parse_field(raw_value, field.dataType)
    if isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write a column containing nulls as 1.0, 2.0 and so on.
        double_value = parse_field(raw_value, DoubleType())
        value = coalesce(
            value, when(double_value % 1 == 0, double_value.try_cast(field.dataType))
        )
    error_prefix = lit(f"{field.name} is not of type {field.dataType.simpleString()}: ")
    cast_error = when(
        raw_value.isNotNull(), raise_error(concat(error_prefix, raw_value))
    )
    return coalesce(value, cast_error).alias(field.name)
