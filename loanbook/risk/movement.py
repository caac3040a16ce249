"""Year-over-year portfolio changes between annual snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.arrears import at_risk
from loanbook.functions.dates import to_date_key
from loanbook.functions.money import ratio, total_or_zero
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import Mart, MartSource, open_mart
from loanbook.operators.frames import create_local_df
from loanbook.settings import Settings

ABSENT_CLASS = 0


def get_prior_year_snapshot_ids(settings: Settings) -> dict[int, int]:
    """Map each snapshot id to its prior-year snapshot id, omitting snapshots without one."""
    return {
        to_date_key(snapshot_date): to_date_key(prior_date)
        for snapshot_date in settings.snapshot_dates
        if (prior_date := settings.snapshot_of_year(snapshot_date.year - 1))
    }


def align_with_prior_year(
    df: DataFrame,
    settings: Settings,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `opening_<col>` and `closing_<col>` for each key in a snapshot or its prior year.

    `df` must have one row per snapshot and key. Each row is mapped to both its own snapshot and
    the next year's, which is equivalent to a full outer self-join but scans the input only once.
    """
    mappings = [
        (to_date_key(day), to_date_key(day), "closing")
        for day in settings.snapshot_dates
    ]
    mappings += [
        (prior, current, "opening")
        for current, prior in get_prior_year_snapshot_ids(settings).items()
    ]
    mapping_df = create_local_df(
        df.sparkSession, mappings, "snapshot_id int, reported_at int, side string"
    )
    agg_exprs = (
        F.expr(f"max(if(side = '{side}', {name}, NULL)) AS {side}_{name}")
        for side in ("opening", "closing")
        for name in value_cols
    )
    joined = df.join(F.broadcast(mapping_df), "snapshot_id")
    return joined.groupBy(F.col("reported_at").alias("snapshot_id"), *key_cols).agg(
        *agg_exprs
    )


def arrears_migration(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute annual roll rates between arrears classes. Class 0 represents entries and exits."""
    from_class_window = Window.partitionBy("snapshot_id", "from_class")
    return (
        _get_yearly_loan_positions(open_mart(spark, source))
        .groupBy(
            "snapshot_id",
            F.expr(f"coalesce(opening_class_id, {ABSENT_CLASS}) AS from_class"),
            F.expr(f"coalesce(closing_class_id, {ABSENT_CLASS}) AS to_class"),
        )
        .agg(
            F.expr("count(*) AS loan_count"),
            total_or_zero("opening_outstanding").alias("opening_outstanding"),
            total_or_zero("closing_outstanding").alias("closing_outstanding"),
        )
        .withColumn(
            "roll_rate",
            ratio("loan_count", F.sum("loan_count").over(from_class_window)),
        )
    )


def outstanding_bridge(spark: SparkSession, source: MartSource) -> DataFrame:
    """Split each branch's annual outstanding and PAR 30 change by new, continuing and exited loans.

    The components reconcile exactly: opening + entered + continuing_change - departed = closing.
    """
    is_outstanding_measure = F.col("measure") == "outstanding"
    opening, closing = (
        F.when(
            is_outstanding_measure | at_risk(class_id=f"{side}_class_id"),
            F.col(f"{side}_outstanding"),
        ).otherwise(0)
        for side in ("opening", "closing")
    )
    is_new = F.isnull("opening_class_id")
    has_exited = F.isnull("closing_class_id")
    return (
        _get_yearly_loan_positions(open_mart(spark, source))
        .selectExpr("*", "explode(array('outstanding', 'par30_amount')) AS measure")
        .groupBy("snapshot_id", "branch_code", "measure")
        .agg(
            total_or_zero(opening).alias("opening"),
            total_or_zero(closing, is_new).alias("entered"),
            total_or_zero(closing - opening, ~is_new & ~has_exited).alias(
                "continuing_change"
            ),
            total_or_zero(opening, has_exited).alias("departed"),
            total_or_zero(closing).alias("closing"),
        )
    )


def par_mix_and_rate(
    spark: SparkSession,
    source: MartSource,
    attributes: Sequence[str] = ("branch_code", "segment", "client_type"),
) -> DataFrame:
    """Decompose the year-over-year change in PAR 30 into mix and rate effects.

    `mix_effect` is the change in a group's share of the portfolio times its mean PAR 30, and
    `rate_effect` is the change in its PAR 30 times its mean share. A group present in only one of
    the two snapshots has only a mix effect. For each attribute, the effects sum to the change in
    the portfolio's PAR 30.
    """
    mart = open_mart(spark, source)
    group_cols = ["attribute", "attribute_value"]
    portfolio_total = F.sum("outstanding").over(
        Window.partitionBy("snapshot_id", "attribute")
    )
    shares = (
        mart.star(
            FACT_LOAN_SNAPSHOT, "snapshot_id", "class_id", "outstanding", *attributes
        )
        .withColumns({name: F.col(name).cast("string") for name in attributes})
        .unpivot(
            ["snapshot_id", "class_id", "outstanding"], list(attributes), *group_cols
        )
        .groupBy("snapshot_id", *group_cols)
        .agg(
            total_or_zero("outstanding").alias("outstanding"),
            total_or_zero("outstanding", at_risk()).alias("late"),
        )
        .withColumns(
            {
                "share": ratio("outstanding", portfolio_total),
                "par30_ratio": ratio("late", "outstanding"),
                "contribution": ratio("late", portfolio_total),
            }
        )
    )
    value_cols = ["share", "par30_ratio", "contribution"]
    aligned = align_with_prior_year(shares, mart.settings, group_cols, value_cols)
    rate_effect = (
        "coalesce((closing_par30_ratio - opening_par30_ratio)"
        " * (opening_share + closing_share) / 2, 0)"
    )
    contribution_change = (
        "coalesce(closing_contribution, 0) - coalesce(opening_contribution, 0)"
    )
    return aligned.where(
        F.col("snapshot_id").isin(list(get_prior_year_snapshot_ids(mart.settings)))
    ).selectExpr(
        "snapshot_id",
        *group_cols,
        *(
            "opening_share",
            "closing_share",
            "opening_par30_ratio",
            "closing_par30_ratio",
        ),
        f"{contribution_change} - {rate_effect} AS mix_effect",
        f"{rate_effect} AS rate_effect",
    )


def _get_yearly_loan_positions(mart: Mart) -> DataFrame:
    """Return each loan's opening and closing class and balance for years with both snapshots."""
    key_cols = ["loan_id", "branch_code"]
    value_cols = ["class_id", "outstanding"]
    loans = mart.star(FACT_LOAN_SNAPSHOT, "snapshot_id", *key_cols, *value_cols)
    aligned = align_with_prior_year(loans, mart.settings, key_cols, value_cols)
    return aligned.where(
        F.col("snapshot_id").isin(list(get_prior_year_snapshot_ids(mart.settings)))
    )
