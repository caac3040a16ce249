"""Maturity ladder and early settlement analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import day_band_label, first_match
from loanbook.functions.money import from_units, ratio, total, total_or_zero
from loanbook.ledger.entries import (
    installment_totals,
    ledger_entries,
    paid_by_conditions,
    with_maturity,
)
from loanbook.ledger.scope import (
    all_loans,
    filter_by_status,
    filter_live_on_any_date,
    explode_live_dates,
    stock_loans,
)
from loanbook.settings import SETTLED
from loanbook.sources.book import BookSource, open_book


def maturity_ladder(
    spark: SparkSession,
    source: BookSource,
    day_limits: Sequence[int] = (30, 90, 180, 365, 730),
) -> DataFrame:
    """Group each branch's outstanding principal by days until due, for liquidity planning.

    Two extra bands make the ladder reconcile exactly with the loan snapshot: "overdue" holds
    past-due amounts, and "unmatched" holds overpayments and amounts with no scheduled due date.
    """
    book = open_book(spark, source)
    dates = book.settings.snapshot_dates
    paid_conditions = paid_by_conditions(dates)
    balance_exprs = [f"coalesce(due_units, 0) - {name}" for name in paid_conditions]
    open_installments = (
        installment_totals(ledger_entries(book, dates[-1]), paid_conditions)
        .where(" OR ".join(f"{balance} != 0" for balance in balance_exprs))
        .join(filter_live_on_any_date(stock_loans(book), dates), "loan_id")
    )
    band = first_match(
        [
            ("balance < 0 OR due_units IS NULL OR due_date IS NULL", "unmatched"),
            ("due_date < snapshot_date", "overdue"),
        ],
        day_band_label("datediff(due_date, snapshot_date)", day_limits),
    )
    branch_window = Window.partitionBy("snapshot_id", "branch_code")
    return (
        explode_live_dates(open_installments, dates)
        .withColumn("balance", F.expr(f"array({', '.join(balance_exprs)})[date_index]"))
        .where("balance != 0")
        .groupBy("snapshot_id", "branch_code", band.alias("maturity_band"))
        .agg(
            F.expr("count(*) AS installments"),
            total(from_units("balance")).alias("outstanding"),
        )
        .withColumn(
            "share", ratio("outstanding", F.sum("outstanding").over(branch_window))
        )
    )


def early_settlements(
    spark: SparkSession, source: BookSource, margin_days: int = 30
) -> DataFrame:
    """Summarize loans settled over `margin_days` before or after maturity, per year and branch.

    Early settlement costs the lender interest, and is often a rollover into a new loan. Includes
    loans that have a schedule and were settled by the cutoff. Excludes loans settled before their
    start date, which `loan_ledger_anomalies` reports.
    """
    book = open_book(spark, source)
    settled_loans = filter_by_status(all_loans(book), [SETTLED]).where(
        "(settled_date < start_date) IS NOT TRUE"
    )
    days_early = F.datediff("maturity", "settled_date")
    is_early = days_early > margin_days
    return (
        with_maturity(
            book, settled_loans.where(F.col("settled_date") <= book.settings.cutoff)
        )
        .where("maturity IS NOT NULL")
        .groupBy(F.year("settled_date").alias("settled_year"), "branch_code")
        .agg(
            F.expr("count(*) AS settled_loans"),
            F.count_if(is_early).alias("early_loans"),
            F.count_if(days_early < -margin_days).alias("late_loans"),
            total_or_zero("principal", is_early).alias("early_principal"),
            F.avg(F.when(is_early, days_early)).alias("avg_days_early"),
        )
        .withColumn("early_rate", ratio("early_loans", "settled_loans"))
    )
