"""Measure the effect of payment allocation on portfolio at risk (PAR)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.arrears import days_past_due
from loanbook.functions.money import from_units, total, total_or_zero, amount_to_units
from loanbook.ledger.entries import (
    installment_totals,
    ledger_entries,
    paid_by_conditions,
    collapse_future_installments,
)
from loanbook.ledger.positions import unpaid_since
from loanbook.ledger.scope import (
    filter_live_on_any_date,
    explode_live_dates,
    stock_loans,
)
from loanbook.sources.book import BookSource, open_book


def par_by_allocation(spark: SparkSession, source: BookSource) -> DataFrame:
    """Compare each branch's reported PAR 30 with PAR 30 under oldest-first payment allocation.

    The mart applies a payment only to the due date it is tagged with, so one mistyped date can
    leave a fully paid-up loan in arrears indefinitely. `cleared_loans` counts the loans that are in
    PAR 30 for this reason alone. Oldest-first allocation pays each installment in full before the
    next, and an installment is unpaid if its remaining shortfall exceeds the tolerance.
    """
    book = open_book(spark, source)
    settings = book.settings
    dates = book.settings.snapshot_dates
    paid_conditions = paid_by_conditions(dates)
    entries = collapse_future_installments(ledger_entries(book, dates[-1]), dates[-1])
    loan_installments = filter_live_on_any_date(stock_loans(book), dates).join(
        installment_totals(entries, paid_conditions), "loan_id", "left"
    )
    loan_window = "PARTITION BY loan_id, snapshot_id"
    due_sql = "if(due_date IS NULL, 0, greatest(due_units, 0))"
    shortfall_sql = f"sum({due_sql}) OVER ({loan_window} ORDER BY due_date) - sum(paid_units) OVER ({loan_window})"

    def is_at_risk(oldest_unpaid_date: str) -> Column:
        return (
            days_past_due("snapshot_date", oldest_unpaid_date)
            > settings.arrears_thresholds[0]
        )

    return (
        explode_live_dates(loan_installments, dates)
        .withColumn(
            "paid_units", F.expr(f"array({', '.join(paid_conditions)})[date_index]")
        )
        .selectExpr(
            "*",
            f"least({due_sql}, {shortfall_sql}) > {amount_to_units(settings.tolerance)} AS uncovered",
        )
        .groupBy("loan_id", "snapshot_id", "snapshot_date", "branch_code")
        .agg(
            from_units("coalesce(sum(coalesce(due_units, 0) - paid_units), 0)").alias(
                "balance"
            ),
            is_at_risk(f"min({unpaid_since('paid_units', settings)})").alias(
                "as_tagged"
            ),
            is_at_risk("min(if(uncovered, due_date, NULL))").alias("oldest_first"),
        )
        .groupBy("snapshot_id", "branch_code")
        .agg(
            total("balance").alias("outstanding"),
            total_or_zero("balance", "as_tagged").alias("par30_amount"),
            total_or_zero("balance", "oldest_first").alias("par30_amount_oldest_first"),
            F.expr("count_if(as_tagged AND NOT oldest_first) AS cleared_loans"),
        )
    )
