"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.support.staging import stored
from shelfwise.operators.skew import skewed_join


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of the two-column ``edge_list``.

    The root is the smallest node in its component.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    while True:
        edges = stored(edges.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = skewed_join(edges, _get_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skewed_join(edges, _get_min_neighbours(edges, "node"), "node")
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(src_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "node").alias("has_root")
    )
    return degrees.filter(F.col("has_root") & (F.col("edges") > 1)).isEmpty()
