"""Tests for large-input join and ranking code paths, with a third of the rows on one hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from tabloom.errors import SizeLimitError
from tabloom.operators import joins, ranking, sizing
from tests.comparison import assert_same_table, get_physical_plan, values


@pytest.fixture
def as_if_large(configure, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_partition_share(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count())
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    fact_df = spark.range(0, 24_000, 1, 8).selectExpr(key_expr, "'copy' AS payload")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(fact_df, lookup_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_table(
        joined_df.toArrow(), fact_df.join(lookup_df, "key", how).toArrow()
    )
    assert largest_partition_share(joined_df) < 0.3


def test_join_with_small_table_does_not_shuffle_large_table(spark):
    small_df = spark.range(-2, 3)
    large_df = spark.range(10**7).withColumn("twice", 2 * col("id"))
    assert "hashpartitioning" not in get_physical_plan(
        joins.join_lookup(large_df, small_df, "id")
    )
    joined_df = joins.join_lookup(small_df, large_df, "id")
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert values(joined_df) == [None, None, 0, 2, 4]


def test_exclude_sample_returns_unsampled_rows(table):
    unsampled_df = joins.exclude_sample(
        table("id int", [1, 2, 2, 3]), table("id int", [1, 1, 9]), "id"
    )
    assert sorted(values(unsampled_df)) == [2, 2, 3]


@pytest.mark.parametrize("partitions", [1, 5])
def test_rank_within_groups_matches_window_row_number(spark, as_if_large, partitions):
    df = spark.range(0, 5000, 1, partitions).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 0 ELSE id % 7 END AS g",
        "nullif(id % 11, 0) AS tied",
        "id",
    )
    order_by = [desc("tied"), col("id")]
    expected_rank = (
        row_number().over(Window.partitionBy("g").orderBy(*order_by)).cast("bigint")
    )
    ranked_df = ranking.rank_within_groups(df, "g", order_by)
    assert_same_table(
        ranked_df.toArrow(), df.withColumn("place", expected_rank).toArrow()
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("g", col("id") % 2)
    top_df = ranking.top_k(df, [desc("id")], 2, per=["g"])
    assert sorted(values(top_df, "id")) == [96, 97, 98, 99]
    assert "Partial" in get_physical_plan(top_df)
    assert values(ranking.preview(df, "id", 2), "id") == [0, 1]


def test_latest_per_key_keeps_entire_row_including_nulls(table):
    rows = [
        ("k", None, 9, "old"),
        ("k", 5, 1, "tied"),
        ("k", 5, 2, None),
        ("j", None, None, "one"),
    ]
    df = table("key string, at int, line int, value string", rows)
    assert set(ranking.latest_per_key(df, ["key"], ["at", "line"]).collect()) == set(
        rows[2:]
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(sizing.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(SizeLimitError, match="more than 3 ids"):
        sizing.collect_bounded(spark.range(4), 3, "ids")


def test_large_inputs_are_not_repartitioned(spark):
    assert "Exchange" not in get_physical_plan(sizing.spread(spark.range(10**12)))
