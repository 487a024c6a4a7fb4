"""Distributed connected components over a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import checkpoint_and_clean_shuffle
from tallyhouse.operators.joins import LookupChain


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to that parent is
    redirected to the grandparent, and other edges to the parents of their endpoints. Path lengths
    halve each time, until every component is a star graph. Joins on a star's centre are salted.
    """
    edges_df = _canonicalize_edges(edges_df, src_col, dst_col)
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        grandparents_df = parents_df.toDF("root", "grandparent")
        lookups = LookupChain.of(edges_df, "node", "root").inner(parents_df, "node")
        joined_df = checkpoint_and_clean_shuffle(
            lookups.left(grandparents_df, "root").rows, "hooked-edges"
        )

        is_parent_edge = F.col("root") == F.col("parent")
        if joined_df.filter(~is_parent_edge | F.isnotnull("grandparent")).isEmpty():
            return edges_df
        redirected_df = joined_df.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("grandparent", "root").alias("root"),
        )
        edges_df = _canonicalize_edges(redirected_df, "node", "root")


def _canonicalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping duplicates and self-loops."""
    non_loop_df = edges_df.filter(F.col(src_col) != F.col(dst_col))
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return checkpoint_and_clean_shuffle(
        non_loop_df.select(*endpoints).distinct(), "edges"
    )
