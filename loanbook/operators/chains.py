"""Find the root nodes of a forest represented as child-to-parent edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint


def find_roots(edges_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the `root` and `depth` of every node that has a parent.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered, so a chain of 1,000 edges takes ten iterations.

    Raises:
        ValueError: If the edges contain a cycle.
    """
    paths_df = edges_df.where(f"{parent_col} IS NOT NULL").selectExpr(
        node_col, f"{parent_col} AS root", "1 AS depth", "false AS arrived"
    )
    unresolved_count = None
    while unresolved_count != 0:
        ancestors_df = paths_df.selectExpr(
            f"{node_col} AS root",
            "root AS next_root",
            "depth AS next_depth",
            "arrived AS next_arrived",
        )
        paths_df = checkpoint(
            lookup_join(paths_df, ancestors_df, "root").selectExpr(
                node_col,
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths_df.where("NOT arrived").count()
        if unresolved_count == previous_count:
            raise ValueError(
                f"{unresolved_count} nodes never reach a root: the links contain a cycle"
            )
    return paths_df.drop("arrived")
