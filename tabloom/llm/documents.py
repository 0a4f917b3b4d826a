"""Helpers for hashing document text and for deduplicating and filtering documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    unhex,
)

from tabloom.functions.columns import ColumnLike, as_column, quoted
from tabloom.operators.joins import JoinType, join_lookup


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def text_digest(text: ColumnLike = "text") -> Column:
    """Return a 16-byte digest to shuffle in place of the full text."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with null ids.

    Uniqueness is checked first, so a DataFrame with unique ids is returned without being shuffled.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    packed_df = docs_with_id.select(
        "doc_id", struct("text").alias("order"), struct("*").alias("row")
    )
    deduplicated_df = packed_df.groupBy("doc_id").agg(
        max_by("row", "order").alias("row")
    )
    return deduplicated_df.select("row.*").union(docs.filter(col("doc_id").isNull()))


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in `ids`.

    Documents are only shuffled if `ids` is too large to broadcast.
    """
    return _filter_by_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in `ids`. This is the complement of `keep_ids`."""
    return _filter_by_ids(docs, ids, "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: JoinType) -> DataFrame:
    df = join_lookup(docs, ids.select("doc_id"), "doc_id", how)
    return df if df.columns == docs.columns else df.select(*map(quoted, docs.columns))
