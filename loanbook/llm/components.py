"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) alternate until every component is a star. Each step
    is a min aggregation with map-side combine and a join to one row per node, so no task has to
    collect all neighbours of a high-degree node.
    """
    node = F.greatest(*pairs.columns).alias("node")
    root = F.least(*pairs.columns).alias("root")
    edges = checkpoint(pairs.select(node, root).where("node > root").distinct())
    while True:
        node_stats = (
            edges.union(edges.select("root", "node"))
            .groupBy("node")
            .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
        )
        if not node_stats.where("least < node AND degree > 1").count():
            return edges
        min_neighbours = node_stats.selectExpr("node AS root", "least")
        large_star = lookup_join(edges, min_neighbours, "root").selectExpr(
            "node", "least(root, least) AS root"
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("least"))
        edges = checkpoint(
            lookup_join(large_star, min_roots, "node")
            .selectExpr("if(root = least, node, root) AS node", "least AS root")
            .distinct()
        )
