"""Compute connected components by iterative local contraction.

Each iteration ranks nodes by a reseeded hash. Every node picks the lowest-ranked of itself and its
neighbours as its representative, and nodes with the same representative are merged. Components
shrink by a constant factor in expectation, so even long chains take O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources.folders import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``left``-``right`` edges to its ``component``'s representative node.

    Nodes are integers and duplicate edges are allowed. Neighbours are only reduced to a minimum,
    so no task collects a high-degree node's edges. Iterations are materialized to survive executor loss.
    """
    edges_df = materialize(edges_df.select("left", "right"))
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialize(_choose_representatives(edges_df, len(mappings)))
        mappings.append(mapping_df)
        contracted_df = relabel(
            relabel(edges_df, "left", mapping_df), "right", mapping_df
        )
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges_df = materialize(
            contracted_df.filter(F.col("left") != F.col("right"))
            .select(*endpoints)
            .distinct()
        )
    labels_df = mappings.pop()
    while mappings:
        labels_df = materialize(relabel(mappings.pop(), "component", labels_df))
    return labels_df


def relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("label")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("label", node_col)).select(
        *df.columns
    )


def _choose_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    candidate = F.when(hash_node("left") < hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("left", "right")).alias("node"), candidate.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )
