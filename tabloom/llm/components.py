"""Distributed connected components for graphs of arbitrary size and topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tabloom.sources.storage import Store

_EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum id, the ``root``.

    Root nodes get no row of their own. In each iteration, a node keeps only the edge to its minimum
    neighbour and redirects it to that neighbour's minimum, while its other edges are rewired to the
    minimum neighbours of their endpoints. This halves path lengths per iteration. High-degree nodes
    only go through a partial aggregation and joins of materialised tables, where Spark splits
    skewed partitions.
    """
    edges = store(
        _canonical_edges(input_edges, *map(col, input_edges.columns), moved=lit(True))
    )
    # There are far fewer edges than documents, and the edge count never exceeds its initial value.
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, edges.count() // _EDGES_PER_TASK)
    while not edges.filter("moved").isEmpty():
        min_neighbours = store(
            edges.groupBy("node").agg(F.min("root")).coalesce(n_partitions)
        )
        joined_df = edges.join(min_neighbours.toDF("node", "below_node"), "node").join(
            min_neighbours.toDF("root", "below_root"), "root", "left"
        )
        is_min_edge = col("root") == col("below_node")
        src = when(is_min_edge, col("node")).otherwise(col("below_node"))
        dst = coalesce("below_root", "root")
        moved = ~is_min_edge | col("below_root").isNotNull()
        edges = store(
            _canonical_edges(joined_df, src, dst, moved).coalesce(n_partitions)
        )
    return edges.select("node", "root")


def _canonical_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    oriented_df = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return oriented_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
