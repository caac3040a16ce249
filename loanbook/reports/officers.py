"""Pseudonymized loan officer rankings and scorecards.

Loans are aggregated per officer before ranking, so ranking size is bounded by the officer count.
Recovery officers inherit delinquent loans and are never compared with commercial officers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import COMMERCIAL
from loanbook.functions.money import difference, ratio
from loanbook.mart.schema import DIM_OFFICER
from loanbook.mart.star import Mart, MartSource, open_mart
from loanbook.measures.catalog import PRODUCTION_MEASURES, ytd_months
from loanbook.measures.evaluation import evaluate
from loanbook.operators.frames import union_by_name
from loanbook.operators.ranking import get_top_n_rows

_PORTFOLIO_MEASURES = ["active_loans", "outstanding", "par30_ratio"]
_PSEUDONYM_COLS = ["officer_label", "officer_role"]


def top_officers(spark: SparkSession, source: MartSource, n: int = 10) -> DataFrame:
    """Return the top `n` officers by outstanding per snapshot, both overall and commercial-only."""
    mart = open_mart(spark, source)
    portfolios = evaluate(mart, _PORTFOLIO_MEASURES, by=["snapshot_id", "officer_code"])
    candidates = (
        _with_pseudonym(mart, portfolios, "inner")
        .selectExpr("*", "explode(array('all', 'commercial')) AS scope")
        .where((F.col("scope") == "all") | _is_commercial())
    )
    ranked = get_top_n_rows(
        candidates, ["snapshot_id", "scope"], _order_by_outstanding_desc(), n
    )
    return ranked.select(
        "snapshot_id", "scope", "place", *_PSEUDONYM_COLS, *_PORTFOLIO_MEASURES
    )


def top_officers_per_branch(
    spark: SparkSession, source: MartSource, n: int = 5
) -> DataFrame:
    """Return each branch's top `n` commercial officers by outstanding, with their peers' PAR 30.

    The branch comes from the loan, so an officer may appear in several branches.
    """
    mart = open_mart(spark, source)
    keys = ["snapshot_id", "branch_code"]
    portfolios = evaluate(
        mart, [*_PORTFOLIO_MEASURES, "par30_amount"], by=[*keys, "officer_code"]
    )

    def sum_peers(amount_col: str) -> Column:
        window = Window.partitionBy(*keys)
        non_null_peers = F.count(amount_col).over(window) - F.col(
            amount_col
        ).isNotNull().cast("int")
        return F.when(
            non_null_peers > 0, difference(F.sum(amount_col).over(window), amount_col)
        )

    with_peer_ratio = (
        _with_pseudonym(mart, portfolios, "inner")
        .where(_is_commercial())
        .withColumn(
            "peer_par30_ratio",
            ratio(sum_peers("par30_amount"), sum_peers("outstanding")),
        )
    )
    ranked = get_top_n_rows(with_peer_ratio, keys, _order_by_outstanding_desc(), n)
    return ranked.select(
        *keys, "place", "officer_label", *_PORTFOLIO_MEASURES, "peer_par30_ratio"
    )


def officer_scorecard(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute each officer's stock, production and January-to-September repayment rate per year.

    Loans without an officer form one group with a null label.
    """
    mart = open_mart(spark, source).for_all_facts()
    snapshot_measures = [*_PORTFOLIO_MEASURES, "disbursed_loans", "disbursed_amount"]
    portfolios = evaluate(mart, snapshot_measures, by=["snapshot_year", "officer_code"])
    ytd_filters = {
        "year": {snapshot_date.year for snapshot_date in mart.settings.snapshot_dates},
        "month": ytd_months(mart.settings),
    }
    repayment_rates = evaluate(
        mart, ["repayment_rate_ytd"], ["year", "officer_code"], ytd_filters
    )
    measures = [*snapshot_measures, "repayment_rate_ytd"]
    scorecard = (
        union_by_name(
            [portfolios.withColumnRenamed("snapshot_year", "year"), repayment_rates]
        )
        .groupBy("year", "officer_code")
        .agg(*(F.expr(f"max({name}) AS {name}") for name in measures))
    )
    return _with_pseudonym(mart, scorecard, "left").select(
        "year", *_PSEUDONYM_COLS, *measures
    )


def officer_vintage(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compare officers by the share of each period's production that was later written off.

    Each period is ranked separately, because older loans have had more time to default.
    """
    mart = open_mart(spark, source)
    window = Window.partitionBy("snapshot_id")
    production = evaluate(
        mart, PRODUCTION_MEASURES, by=["snapshot_id", "officer_code"]
    ).withColumn(
        "period_loss_ratio",
        ratio(
            F.sum("lost_production").over(window),
            F.sum("disbursed_amount").over(window),
        ),
    )
    rank_window = Window.partitionBy("snapshot_id", "officer_role").orderBy(
        F.expr("coalesce(production_loss_ratio, 0)").desc()
    )
    return _with_pseudonym(mart, production, "inner").select(
        "snapshot_id",
        *_PSEUDONYM_COLS,
        *PRODUCTION_MEASURES,
        "period_loss_ratio",
        F.when(_is_commercial(), F.rank().over(rank_window)).alias("loss_rank"),
    )


def _with_pseudonym(mart: Mart, df: DataFrame, how: str) -> DataFrame:
    pseudonyms = mart[DIM_OFFICER].select("officer_code", *_PSEUDONYM_COLS)
    return df.join(pseudonyms, "officer_code", how)


def _is_commercial() -> Column:
    return F.col("officer_role") == COMMERCIAL


def _order_by_outstanding_desc() -> list[Column]:
    return [F.desc("outstanding"), F.asc("officer_code")]
