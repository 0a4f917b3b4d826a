"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

import uuid
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tabloom.functions.columns import as_column, quoted
from tabloom.operators.sizing import estimate_size_bytes

MAX_BROADCAST_BYTES = 10 * 2**20
# Keys above this fraction of the rows are salted; adaptive query execution handles milder skew.
# The frequent-items sketch finds them in one pass and holds 1 / HOT_KEY_SHARE keys.
HOT_KEY_SHARE = 0.005

# The random suffix avoids collisions with input column names.
_SALT = f"_salt_{uuid.uuid4().hex}"

JoinType = Literal["left", "inner", "left_semi", "left_anti"]


def join_lookup(
    df: DataFrame, other: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Join `df` to the lookup table `other`, which must be unique on `key`.

    A small `other` is broadcast. If only `df` is small, `other` is filtered with a semi join and
    then broadcast, so a streaming micro-batch never triggers a shuffle of a large table. Two large
    tables use a shuffle join with the hot keys of `df` salted.
    """
    if estimate_size_bytes(other) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(other), key, how)
    if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES:
        filtered_lookup = other.join(
            broadcast(df.select(quoted(key))), key, "left_semi"
        )
        return df.join(broadcast(filtered_lookup), key, how)
    return _salted_join(df, other, key, how)


def exclude_sample(df: DataFrame, sample: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of `df` whose id is not in `sample`."""
    return join_lookup(
        df, sample.select(quoted(id_column)).distinct(), id_column, "left_anti"
    )


def prepare_lookup_table(other: DataFrame, key: str, output_path: str) -> DataFrame:
    """Prepare `other` so that repeated joins on `key` do not shuffle it.

    A small table is marked for broadcast. A large one is bucketed, sorted and written once to
    `output_path`, which should be a new location.
    """
    if estimate_size_bytes(other) <= MAX_BROADCAST_BYTES:
        return broadcast(other)
    spark = other.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        other.repartition(num_buckets, quoted(key))
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", path=output_path)
    bucketed_df = spark.table(table_name).select("*")
    # Safe to drop: the plan retains the bucketing, and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df.hint("merge")


def _salted_join(df: DataFrame, other: DataFrame, key: str, how: JoinType) -> DataFrame:
    """Join with hot and null keys salted, replicating only those keys' rows in `other`."""
    keys_df = df.select(as_column(key).alias("key")).filter(col("key").isNotNull())
    (hot_keys,) = keys_df.freqItems(["key"], HOT_KEY_SHARE).first()
    is_hot = as_column(key).isin(hot_keys) | as_column(key).isNull()
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by partition id splits even duplicate rows and, unlike a random salt, is retry-safe.
    salted_df = df.withColumn(
        _SALT, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = other.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)
