"""Breakdowns of portfolio volume and risk by dimension attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import COMMERCIAL
from loanbook.functions.dates import to_date_key
from loanbook.functions.money import ratio
from loanbook.mart.star import MartSource, open_mart
from loanbook.measures.evaluation import Filters, evaluate
from loanbook.operators.levels import GROUPING_MASK_COL, Levels

_PROFILE_ATTRIBUTES = (
    "segment",
    "officer_role",
    "officer_status",
    "client_type",
    "gender",
    "join_year",
    "class_label",
)


def portfolio_breakdown(
    spark: SparkSession,
    source: MartSource,
    attributes: Sequence[str] = _PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Compute loans, borrowers, outstanding and PAR 30 per snapshot, by one attribute at a time."""
    levels = Levels.of(
        ["snapshot_id", *attributes], (["snapshot_id", name] for name in attributes)
    )
    volume_measures = ["active_loans", "borrowers", "outstanding"]
    aggregated = evaluate(
        open_mart(spark, source), [*volume_measures, "par30_ratio"], levels
    )
    labels = levels.label(
        dict(zip(attributes, attributes)), ("attribute", "attribute_value")
    )
    return aggregated.withColumns(labels).select(
        "snapshot_id",
        *labels,
        *volume_measures,
        _share_of_outstanding("snapshot_id", GROUPING_MASK_COL).alias(
            "portfolio_share"
        ),
        "par30_ratio",
    )


def portfolio_cube(
    spark: SparkSession,
    source: MartSource,
    attributes: Sequence[str] = ("branch_code", "segment", "gender"),
) -> DataFrame:
    """Compute a cube over `attributes` (by default branch, segment and gender) for each snapshot.

    Distinct counts, ratios and concentration are non-additive and are recomputed at each level.
    `total_mask` distinguishes a subtotal from a group whose value is null.
    """
    measures = ["active_loans", "borrowers", "officer_count", "outstanding"]
    measures += ["par30_ratio", "top10_concentration"]
    levels = Levels.cube(*attributes, within=["snapshot_id"])
    cube = evaluate(open_mart(spark, source), measures, levels)
    return cube.select("snapshot_id", GROUPING_MASK_COL, *attributes, *measures)


def arrears_profile(spark: SparkSession, source: MartSource) -> DataFrame:
    """Break down each branch's outstanding principal by the five ordered arrears classes."""
    branch_keys = ["snapshot_id", "branch_code"]
    class_cols = ["class_order", "class_label", "is_par30", "is_par90", "is_par120"]
    class_totals = evaluate(
        open_mart(spark, source),
        ["active_loans", "outstanding"],
        by=[*branch_keys, *class_cols],
    )
    return class_totals.withColumn("share", _share_of_outstanding(*branch_keys))


def prior_year_comparison(
    spark: SparkSession,
    source: MartSource,
    snapshot_id: int | None = None,
    where: Filters | None = None,
) -> DataFrame:
    """Rank branch and product pairs by year-over-year change in outstanding principal.

    Defaults to the latest snapshot and the loans of commercial officers.
    """
    mart = open_mart(spark, source)
    filters = {
        **({"officer_role": COMMERCIAL} if where is None else where),
        "snapshot_id": snapshot_id or to_date_key(mart.settings.latest_snapshot),
    }
    measures = [
        "outstanding",
        "outstanding_prior_year",
        "outstanding_change",
        "outstanding_growth",
    ]
    measures += ["par30_ratio", "par30_ratio_prior_year"]
    aggregated = evaluate(
        mart, measures, ["snapshot_id", "branch_code", "product_code"], filters
    )
    rank_window = Window.partitionBy("snapshot_id").orderBy(
        F.desc("outstanding_change")
    )
    return aggregated.withColumn("change_rank", F.rank().over(rank_window)).drop(
        "snapshot_id"
    )


def _share_of_outstanding(*partition_cols: str) -> Column:
    return ratio(
        "outstanding", F.sum("outstanding").over(Window.partitionBy(*partition_cols))
    )
