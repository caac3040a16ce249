"""Union schedule rows and payments into ledger entries, and aggregate them by installment or loan.

These are by far the largest tables, and they are skewed: one pooled loan may hold a third of their
rows. They are therefore never joined at row level. A single aggregation matches payments to
installments, and map-side partial aggregation reduces hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import from_units, to_units
from loanbook.operators.frames import create_local_df, union_by_name
from loanbook.sources.book import LoanBook
from loanbook.sources.schemas import source_ddl


def ledger_entries(book: LoanBook, paid_until: date | None = None) -> DataFrame:
    """Return the union of schedule rows (with `due_units`) and payments (with `paid_units`).

    If `paid_until` is set, payments with a later or null date are filtered out at the scan.
    """
    payments = book["repayments"]
    if paid_until:
        payments = payments.where(paid_by_condition(paid_until))
    schedule = book["loan_schedule"].withColumns(
        {"is_scheduled": F.lit(True), "due_units": to_units("principal_due")}
    )
    payments = payments.withColumns(
        {"is_scheduled": F.lit(False), "paid_units": to_units("principal_paid")}
    )
    return union_by_name([schedule, payments])


def without_due_dates(book: LoanBook) -> LoanBook:
    """Null out due dates so the ledger aggregates by loan, when a job does not need arrears."""
    null_date = F.lit(None).cast("date")
    tables = ("loan_schedule", "repayments")
    return book.with_tables(
        **{t: book.raw(t).withColumn("due_date", null_date) for t in tables}
    )


def without_payments(book: LoanBook) -> LoanBook:
    """Return the book with an empty repayments table, for jobs that only need amounts due."""
    return book.with_tables(
        repayments=create_local_df(book.spark, [], source_ddl("repayments"))
    )


def paid_by_condition(as_of: date) -> str:
    """Return the SQL predicate for payments made on or before `as_of`."""
    return f"paid_date <= DATE '{as_of}'"


def paid_by_conditions(dates: Sequence[date]) -> dict[str, str]:
    """Return `paid_by_condition` for each date, keyed by column name (`paid_0`, `paid_1`, ...)."""
    return {f"paid_{index}": paid_by_condition(day) for index, day in enumerate(dates)}


def collapse_future_installments(entries: DataFrame, as_of: date) -> DataFrame:
    """Null out due dates after `as_of`. They cannot be overdue, so one row per loan is enough."""
    return entries.withColumn(
        "due_date", F.expr(f"if(due_date <= DATE '{as_of}', due_date, NULL)")
    )


def installment_totals(entries: DataFrame, payments: Mapping[str, str]) -> DataFrame:
    """Aggregate entries to one row per loan and due date.

    `is_scheduled` indicates whether the due date is in the schedule, and `due_units` is null unless
    the schedule also has an amount. `payments` maps output column names to SQL predicates. Each
    column sums the units paid by the matching payments, or is 0 if none match.
    """
    paid_exprs = (
        f"coalesce(sum(if({condition}, paid_units, NULL)), 0) AS {name}"
        for name, condition in payments.items()
    )
    agg_exprs = [
        "max(is_scheduled) AS is_scheduled",
        "sum(due_units) AS due_units",
        *paid_exprs,
    ]
    return entries.groupBy("loan_id", "due_date").agg(*map(F.expr, agg_exprs))


def with_loan_totals(loans: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `scheduled`, `paid`, `has_schedule` and `has_payments` to each loan."""
    totals = entries.groupBy("loan_id").agg(
        F.expr("sum(due_units) AS scheduled"),
        F.expr("sum(paid_units) AS paid"),
        F.expr("max(is_scheduled) AS has_schedule"),
        F.expr("max(NOT is_scheduled) AS has_payments"),
    )
    return (
        loans.join(totals, "loan_id", "left")
        .fillna(
            {"scheduled": 0, "paid": 0, "has_schedule": False, "has_payments": False}
        )
        .withColumns({"scheduled": from_units("scheduled"), "paid": from_units("paid")})
    )


def with_maturity(book: LoanBook, loans: DataFrame) -> DataFrame:
    """Add each loan's `maturity`: its last due date, or null if it has none."""
    maturities = (
        book["loan_schedule"]
        .groupBy("loan_id")
        .agg(F.max("due_date").alias("maturity"))
    )
    return loans.join(maturities, "loan_id", "left")
