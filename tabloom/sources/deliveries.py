"""Ingest CSV deliveries, validating each line so a malformed record cannot fail or corrupt a load.

Deliveries are processed as a DataFrame with one row per line, read from either a folder of CSV
files or a Parquet landing table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline_outer,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType

from tabloom.errors import InputError
from tabloom.functions.columns import as_column, quoted
from tabloom.functions.fields import NULL_TOKENS, parse_field
from tabloom.operators.cleaning import map_columns, sentinels_to_null
from tabloom.operators.joins import join_lookup
from tabloom.sources.csv import CSV_DIALECT
from tabloom.sources.storage import Location, Store, get_scratch_location
from tabloom.sources.tables import Table

LINE_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "exported_at": "timestamp",
    "line_text": "string",
}
_CORRUPT_RECORD_COL = "_malformed"
_MAX_FILES_IN_ERROR = 5
# Spark's from_csv ends a line at this character, and fails the job beyond this many fields.
_PARSER_LINE_END = chr(0xFFFF)
_PARSER_MAX_FIELDS = 20_480
# monotonically_increasing_id stores a row's offset within its partition in the lowest 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


@dataclass(frozen=True)
class Delivery:
    """A CSV feed definition: its source name, target table and validation rules."""

    name: str
    table: Table
    id_column: str
    label: str
    classes: Sequence[int]
    label_required: bool
    label_written_as: str = "int"

    @property
    def lines_table(self) -> Table:
        """The landing table of raw lines, ``<name>_lines``."""
        return Table(f"{self.name}_lines", LINE_TYPES)

    @property
    def header_line(self) -> str:
        """The header that every file must start with."""
        return ",".join(self.table.header)

    def files(self, spark: SparkSession, folder: str) -> Location:
        """Return the folder of CSV files, which is read if there is no landing table."""
        return Location(spark, folder) / self.name


def has_landing_table(spark: SparkSession, folder: str, delivery: Delivery) -> bool:
    """Return whether the landing table exists. Raise if neither it nor the CSV folder does."""
    landing_location = delivery.lines_table.parquet(spark, folder)
    csv_location = delivery.files(spark, folder)
    if landing_location.exists():
        return True
    if not csv_location.exists():
        raise InputError(
            f"There are no deliveries at {landing_location.path} or {csv_location.path}."
        )
    return False


def read_lines(spark: SparkSession, folder: str, delivery: Delivery) -> DataFrame:
    """Read all raw lines, validating that every file starts with the expected header."""
    if has_landing_table(spark, folder, delivery):
        lines = delivery.lines_table.read(spark, folder)
        validate_headers(lines, delivery)
        return lines
    lines = text_to_line_records(spark.read.text(delivery.files(spark, folder).path))
    return validate_and_mark_headers(
        lines, delivery, get_scratch_location(spark, "first-lines").write_table
    )


def text_to_line_records(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source, batch or streaming, to the landing table schema.

    Large files are split across tasks, so lines are not numbered: ``line_id`` is only the file
    block's start offset until `validate_and_mark_headers` has run. The file's modification time
    is used as its export time.
    """
    return text_df.select(
        col("_metadata.file_block_start").alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        lit(None).cast("int").alias("line_no"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("value").alias("line_text"),
    )


def validate_and_mark_headers(
    lines: DataFrame, delivery: Delivery, store: Store
) -> DataFrame:
    """Validate each file's header in `text_to_line_records` output, which must be in read order.

    Only the header gets a ``line_no`` of 1, and ``line_id`` is updated to increase within a file.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    lines = lines.withColumn("line_id", col("line_id") + row_offset)
    first_lines = store(
        lines.groupBy("file_name").agg(
            F.min("line_id").alias("first_id"),
            min_by("line_text", "line_id").alias("line_text"),
        )
    )
    validate_headers(first_lines.withColumn("line_no", lit(1)), delivery)
    joined_df = join_lookup(lines, first_lines.drop("line_text"), "file_name")
    line_no = when(col("line_id") == col("first_id"), 1)
    return joined_df.withColumn("line_no", line_no).select(*lines.columns)


def validate_headers(lines: DataFrame, delivery: Delivery) -> None:
    """Raise `InputError` if a line whose ``line_no`` is 1 is not the expected header."""
    matches_header = replace("line_text", lit('"')).eqNullSafe(delivery.header_line)
    invalid_headers = lines.filter((col("line_no") == 1) & ~matches_header)
    invalid_files = (
        invalid_headers.select("file_name").distinct().take(_MAX_FILES_IN_ERROR)
    )
    if invalid_files:
        file_names = ", ".join(sorted(row.file_name for row in invalid_files))
        raise InputError(
            f"Wrong or missing header in {file_names}. Expected: {delivery.header_line}"
        )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter(~col("line_no").eqNullSafe(1) & (col("line_text") != ""))


def split_fields(lines: DataFrame, delivery: Delivery) -> DataFrame:
    """Split each line into fields, adding one raw string column per table column.

    ``has_all_fields`` is false for a line with too few or too many fields.
    """
    schema = ", ".join(
        f"{quoted(name)} string"
        for name in [*delivery.table.columns, _CORRUPT_RECORD_COL]
    )
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}
    # Use a generator to parse each line once; a projection would be inlined into every filter.
    fields = inline_outer(array(from_csv(_sanitize_line(), schema, options)))
    fields_df = lines.select("*", fields).withColumn(
        "has_all_fields", col(_CORRUPT_RECORD_COL).isNull()
    )
    restore_line_end = partial(replace, search=lit("\n"), replace=lit(_PARSER_LINE_END))
    return map_columns(
        fields_df.drop(_CORRUPT_RECORD_COL), delivery.table.columns, restore_line_end
    )


def parse_lines(lines: DataFrame, delivery: Delivery) -> DataFrame:
    """Parse lines into typed columns. Invalid lines keep their raw text and get a ``reason``."""
    table = delivery.table
    source_types = {**table.types, delivery.label: delivery.label_written_as}
    numeric_exprs = {
        name: parse_field(as_column(name), DataType.fromDDL(data_type))
        for name, data_type in source_types.items()
        if data_type != "string"
    }
    fields_df = sentinels_to_null(
        split_fields(lines, delivery), table.columns, NULL_TOKENS
    )
    fields_df = fields_df.withColumns(
        {f"_{name}": value for name, value in numeric_exprs.items()}
    )
    values = {
        name: as_column(f"_{name}" if name in numeric_exprs else name)
        for name in table.columns
    }

    reason = when(~col("has_all_fields"), f"not {len(table.columns)} fields")
    for name in numeric_exprs:
        is_unparseable = as_column(name).isNotNull() & values[name].isNull()
        reason = reason.when(is_unparseable, f"unreadable number in {name}")
    label = values[delivery.label]
    is_valid_label = label.isin(*delivery.classes)
    reason = (
        reason.when(
            values[delivery.id_column].isNull(), f"missing {delivery.id_column}"
        )
        .when(
            label.isNull() & lit(delivery.label_required), f"missing {delivery.label}"
        )
        .when(~is_valid_label, f"impossible {delivery.label}")
    )
    values[delivery.label] = when(is_valid_label, label).cast(
        table.types[delivery.label]
    )
    parsed_df = fields_df.select(
        *LINE_TYPES,
        *(value.alias(name) for name, value in values.items()),
        reason.alias("reason"),
    )
    return parsed_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_lines`, with their file name, export time and line id."""
    valid_df = parsed_df.filter(col("reason").isNull() & ~col("line_no").eqNullSafe(1))
    return valid_df.drop("line_no", "line_text", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_lines` as raw lines with their rejection reason."""
    return (
        filter_data_lines(parsed_df)
        .filter(col("reason").isNotNull())
        .select(*LINE_TYPES, "reason")
    )


def _sanitize_line() -> Column:
    """Return ``line_text`` in a form that ``from_csv`` can parse safely.

    The parser's line terminator is replaced with a line feed, which cannot occur within a line.
    A line over the parser's field limit becomes a placeholder that also has the wrong field count.
    """
    line = col("line_text")
    delimiter_count = length(regexp_replace(line, '"[^"]*+"|[^,"]++', ""))
    exceeds_field_limit = (octet_length(line) >= _PARSER_MAX_FIELDS) & (
        delimiter_count >= _PARSER_MAX_FIELDS
    )
    return when(exceeds_field_limit, "-").otherwise(
        replace(line, lit(_PARSER_LINE_END), lit("\n"))
    )
