"""Borrower-level analyses: reach, retention and refinancing.

Loans can be heavily skewed by member, so no step collects a member's loans in a single task or
joins them pairwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import month_end, month_end_before, year_month
from loanbook.functions.money import ratio
from loanbook.ledger.scope import disbursed_loans, stock_loans, with_live_months
from loanbook.mart.attribution import with_attribution
from loanbook.operators.chains import find_roots
from loanbook.operators.levels import ALL, add_overall_group
from loanbook.operators.lookup import lookup_join
from loanbook.operators.numbering import add_running_sums
from loanbook.scratch import checkpoint
from loanbook.settings import SETTLED, WRITTEN_OFF
from loanbook.sources.book import BookSource, LoanBook, open_book


def approx_borrower_reach(
    spark: SparkSession, source: BookSource, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct borrowers with an active loan, per branch by month, by year and overall.

    Distinct counts are non-additive, but HyperLogLog sketches can be merged. One sketch is built
    per branch and month-end, then merged for all rollups. 14 bits give an error of about 0.8%.
    """
    book = open_book(spark, source)
    active_loans = with_live_months(stock_loans(book), book.settings.history_months)
    monthly_sketches = (
        _filter_known_borrowers(book, active_loans)
        .selectExpr(
            "branch_code",
            "xxhash64(member_code) AS borrower",
            "explode(sequence(first_month, last_month)) AS month",
        )
        .groupBy("branch_code", "month")
        .agg(
            F.hll_sketch_agg("borrower", sketch_bits).alias("sketch"),
            F.expr("count(*) AS loans"),
        )
    )
    month_end_date = month_end("month")
    periods = F.array(
        year_month(month_end_date), F.year(month_end_date).cast("string"), F.lit(ALL)
    )
    return (
        add_overall_group(monthly_sketches, "branch_code")
        .withColumn("period", F.explode(periods))
        .groupBy("period", "branch_code")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("borrowers"),
            F.sum("loans").alias("loan_months"),
        )
    )


def borrower_retention(
    spark: SparkSession,
    source: BookSource,
    renewal_days: int = 90,
    settled_by: date | None = None,
) -> DataFrame:
    """Compute borrower retention and write-off counts per start year and loan cycle.

    A settled loan counts as renewed if the member's next loan starts before settlement or within
    `renewal_days` after it. To allow time to observe a renewal, the rate only includes loans
    settled on or before `settled_by`, which defaults to a quarter before the cutoff.
    """
    book = open_book(spark, source)
    settled_by = settled_by or month_end_before(book.settings.cutoff, 3)
    loan_cycles = add_running_sums(
        _get_member_loans(book),
        ["member_code"],
        ["start_date", "loan_id"],
        {"loan_cycle": F.lit(1)},
    )
    next_loans = loan_cycles.selectExpr(
        "member_code", "loan_cycle - 1 AS loan_cycle", "start_date AS next_start"
    )
    is_settled = (F.col("status") == SETTLED) & (F.col("settled_date") <= settled_by)
    is_renewed = is_settled & (F.datediff("next_start", "settled_date") <= renewal_days)
    return (
        loan_cycles.join(next_loans, ["member_code", "loan_cycle"], "left")
        .groupBy(
            F.expr("year(start_date) AS start_year"),
            F.expr("int(loan_cycle) AS loan_cycle"),
        )
        .agg(
            F.expr("count(*) AS loan_count"),
            F.count_if(F.col("status") == WRITTEN_OFF).alias("written_off_loans"),
            F.count_if(is_settled).alias("settled_loans"),
            F.count_if(is_renewed).alias("renewed_loans"),
        )
        .withColumn("retention_rate", ratio("renewed_loans", "settled_loans"))
    )


def refinancing_chains(spark: SparkSession, source: BookSource) -> DataFrame:
    """Trace each loan through its rollovers, which can hide arrears, back to the root loan.

    A loan's parent is an earlier loan of the same member that was settled on its start date. If
    several loans qualify, the one with the smallest id is used.
    """
    loans = checkpoint(_get_member_loans(open_book(spark, source)).drop("status"))
    parents = (
        loans.where("start_date < settled_date")
        .groupBy("member_code", F.col("settled_date").alias("start_date"))
        .agg(F.min("loan_id").alias("parent_loan_id"))
    )
    edges = checkpoint(
        lookup_join(loans, parents, "member_code", "start_date").select(
            "loan_id", "parent_loan_id", "start_date"
        )
    )
    roots = find_roots(edges, "loan_id", "parent_loan_id")
    loans_with_root = edges.join(roots, "loan_id", "left").withColumn(
        "root_loan_id", F.coalesce("root", "loan_id")
    )
    chain_stats = loans_with_root.groupBy("root_loan_id").agg(
        F.expr("min(start_date) AS root_start"), F.expr("count(*) AS chain_loans")
    )
    return lookup_join(loans_with_root, chain_stats, "root_loan_id").selectExpr(
        "loan_id",
        "parent_loan_id",
        "root_loan_id",
        "coalesce(depth, 0) AS depth",
        "datediff(start_date, root_start) AS chain_days",
        "chain_loans",
    )


def _filter_known_borrowers(book: LoanBook, loans: DataFrame) -> DataFrame:
    return with_attribution(book, loans, checked=["member_code"]).where(
        "member_code IS NOT NULL"
    )


def _get_member_loans(book: LoanBook) -> DataFrame:
    loans = disbursed_loans(book).where("start_date IS NOT NULL")
    return _filter_known_borrowers(book, loans).select(
        "member_code", "loan_id", "start_date", "settled_date", "status"
    )
