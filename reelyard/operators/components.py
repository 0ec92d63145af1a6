"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step redirects edges to the minimum node of a neighbourhood, so path lengths halve rather than shrink by one,
and the edge count never grows. No step collects a node's adjacency list in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.functions.sql import aliased_columns, quote_identifier
from reelyard.operators.joins import skew_aware_join
from reelyard.workspace import materialize_to_parquet


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each connected ``node`` to its component's ``root`` (minimum node). Roots have no row of their own."""
    endpoints = f"{quote_identifier(src_column)}, {quote_identifier(dst_column)}"
    oriented = df.select(
        *aliased_columns(node=f"greatest({endpoints})", root=f"least({endpoints})")
    )
    edges = materialize_to_parquet(oriented.filter("node != root").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    min_neighbours = directed_edges.groupBy("centre").agg(
        *aliased_columns(root="least(centre, min(neighbour))")
    )
    return skew_aware_join(directed_edges, min_neighbours, ["centre"])


def _large_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    directed_edges = _with_min_neighbour(
        edges.selectExpr("node AS centre", "root AS neighbour")
    )
    return directed_edges.selectExpr(
        "if(neighbour = root, centre, neighbour) AS node", "root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("centre")
        .agg(*aliased_columns(degree="count(*)", least="min(neighbour)"))
    )
    return node_stats.filter("least < centre AND degree > 1").isEmpty()
