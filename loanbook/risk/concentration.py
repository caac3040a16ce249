"""Concentration risk: largest loans, borrower exposures and concentration indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.arrears import at_risk
from loanbook.functions.money import ratio, total, total_or_zero
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import Mart, MartSource, open_mart
from loanbook.operators.levels import add_overall_group
from loanbook.operators.lookup import join_null_safe, lookup_join
from loanbook.operators.numbering import add_running_sums
from loanbook.operators.ranking import get_top_n_values
from loanbook.reports.slices import SLICE_COLS, add_slice_labels, build_slice_levels
from loanbook.scratch import checkpoint


def top_loans(spark: SparkSession, source: MartSource, n: int = 10) -> DataFrame:
    """Return the `n` largest loans overall, per branch and per product, including ties.

    The top balances are computed first and then joined back to the loans, so that any number of
    tied loans stays distributed across the cluster.
    """
    columns = (
        "snapshot_id",
        "branch_code",
        "product_code",
        "loan_id",
        "outstanding",
        "dpd",
    )
    snapshot = checkpoint(open_mart(spark, source).star(FACT_LOAN_SNAPSHOT, *columns))
    levels = build_slice_levels(["snapshot_id"])
    keys = ["snapshot_id", *SLICE_COLS]
    loans = add_slice_labels(levels.spread(snapshot), levels)
    totals = loans.groupBy(*keys).agg(total("outstanding").alias("slice_total"))
    top_n = join_null_safe(
        get_top_n_values(loans, keys, "outstanding", n), totals, keys, "inner"
    )
    return join_null_safe(loans, top_n, [*keys, "outstanding"], "inner").select(
        *keys,
        "loan_id",
        F.col("rank").alias("loan_rank"),
        "outstanding",
        "dpd",
        ratio("outstanding", "slice_total").alias("share"),
    )


def _get_borrower_loans(mart: Mart, *columns: str) -> DataFrame:
    """Return the loan snapshot with `member_code`, excluding loans whose borrower is unknown."""
    loans = mart.star(FACT_LOAN_SNAPSHOT, "snapshot_id", "member_code", *columns)
    return loans.where("member_code IS NOT NULL")


def borrower_exposure(spark: SparkSession, source: MartSource) -> DataFrame:
    """Aggregate each borrower's exposure across loans and branches.

    `tainted_amount` is the balance of the healthy loans of a borrower with another loan in PAR 30.
    """
    is_par30 = at_risk()
    tainted_amount = F.when(
        F.max(is_par30), total_or_zero("outstanding", ~is_par30)
    ).otherwise(0)
    columns = ("loan_id", "branch_code", "outstanding", "dpd", "class_id")
    return (
        _get_borrower_loans(open_mart(spark, source), *columns)
        .groupBy("snapshot_id", "member_code")
        .agg(
            F.expr("count(*) AS active_loans"),
            F.expr("count(DISTINCT branch_code) AS branch_count"),
            total("outstanding").alias("outstanding"),
            F.expr("max(dpd) AS worst_dpd"),
            total_or_zero("outstanding", is_par30).alias("par30_amount"),
            tainted_amount.alias("tainted_amount"),
            F.expr("min_by(loan_id, struct(-outstanding, loan_id)) AS largest_loan_id"),
        )
    )


def borrower_concentration(spark: SparkSession, source: MartSource) -> DataFrame:
    """Measure the concentration of positive borrower exposures, per branch and overall.

    Returns the Herfindahl index, the Gini coefficient and the minimum number of borrowers that
    account for half of the exposure. The Gini uses ranks instead of pairwise differences: each
    exposure is weighted by the number of smaller exposures minus the number of larger ones.
    """
    keys = ["snapshot_id", "branch_code"]
    loans = _get_borrower_loans(open_mart(spark, source), "branch_code", "outstanding")
    exposures = (
        add_overall_group(loans, "branch_code")
        .groupBy(*keys, "member_code")
        .agg(total("outstanding").alias("own"))
        .where("own > 0")
    )
    ranked = add_running_sums(
        exposures,
        keys,
        [F.desc("own"), "member_code"],
        {"place": F.lit(1), "held": F.col("own")},
    )
    totals = ranked.groupBy(*keys).agg(
        F.expr("count(*) AS borrowers"), total("own").alias("exposure")
    )
    gini_weight = "(borrowers - place) - (place - 1)"
    return (
        lookup_join(ranked, totals, *keys)
        .groupBy(*keys, "borrowers", "exposure")
        .agg(
            F.sum(F.pow(ratio("own", "exposure"), 2)).alias("hhi"),
            ratio(f"sum(own * ({gini_weight}))", "exposure * borrowers").alias("gini"),
            F.expr("min(if(2 * held >= exposure, place, NULL)) AS borrowers_for_half"),
        )
    )
