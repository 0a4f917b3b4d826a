"""Arrow-based helpers for applying Python functions to texts, rows and small groups in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tabloom.functions.columns import ColumnLike
from tabloom.llm.documents import text_or_empty
from tabloom.shipping import ship_package

Record = dict[str, Any]
RowFunction = Callable[[Iterator[Record]], Iterable[Sequence[Any]]]

# Maximum number of rows per batch materialised as Python objects at a time.
_SLICE_ROWS = 256


def utf8(text: ColumnLike = "text") -> Column:
    """Cast text to bytes, treating null as empty.

    Unlike strings, bytes can be passed to Python even if they are malformed UTF-8.
    """
    return text_or_empty(text).cast("binary")


def row_udf(function: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `function` to the values of each row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*values) for values in _iter_row_values(columns)], arrow_type
        )

    ship_package(SparkSession.active())
    return arrow_udf(apply, spark_type)


def map_rows(
    df: DataFrame, function: RowFunction, schema: str, buffered: int = _SLICE_ROWS
) -> DataFrame:
    """Stream the rows of each partition through `function`, which yields tuples of `schema`.

    Results are emitted in batches of up to `buffered` rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(batch.schema.names, values, strict=True))
            for batch in batches
            for values in _iter_row_values(batch.columns)
        )
        for results in batched(function(rows), buffered):
            yield pa.record_batch(
                list(map(list, zip(*results, strict=True))), schema=arrow_schema
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: RowFunction,
    schema: str,
    order: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Like `map_rows`, but per group, sorted by `order`. Many small groups share one Arrow batch."""

    def apply(rows: Iterator[Record]) -> Iterator[Sequence[Any]]:
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from function(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), apply, schema
    )


def map_buckets(
    df: DataFrame, bucket: Column, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `function` to each `bucket` as one Arrow table. The caller must keep buckets small."""
    ship_package(df.sparkSession)
    return df.groupBy(bucket).applyInArrow(lambda table: function(table), schema)


def _iter_row_values(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _SLICE_ROWS):
        slices = (column.slice(start, _SLICE_ROWS).to_pylist() for column in columns)
        yield from zip(*slices, strict=True)
