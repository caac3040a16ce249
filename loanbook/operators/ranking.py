"""Top-N rows and values per group.

Filtering on `row_number` lets each task keep only its local top N before the shuffle, so a large
group is never shuffled in full to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group, numbered in `place`. `order_by` must break all ties."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def get_top_n_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int, weight: str = "1"
) -> DataFrame:
    """Return the values of the `n` highest-valued rows in each group, including ties.

    The result has one row per group and value, with its row count (`holders`) and shared `rank`.
    Values are aggregated before ranking, so ties collapse into one row. Each input row counts as
    `weight` holders, so top-N results for small groups can be rolled up into larger groups.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.expr(f"sum({weight}) AS holders")
    )
    order_by = [F.desc(value_col)]
    running_count = F.sum("holders").over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return (
        get_top_n_rows(counts_df, group_cols, order_by, n)
        .withColumn("rank", running_count - F.col("holders") + 1)
        .where(F.col("rank") <= n)
        .selectExpr(*group_cols, value_col, "holders", "int(rank) AS rank")
    )
