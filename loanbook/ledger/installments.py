"""Principal due and paid per installment, as of the cutoff or other given dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import date_key
from loanbook.functions.money import from_units
from loanbook.ledger.entries import (
    installment_totals,
    ledger_entries,
    paid_by_condition,
    paid_by_conditions,
    collapse_future_installments,
)
from loanbook.ledger.scope import filter_by_status, filter_live_on_any_date
from loanbook.operators.lookup import prefilter_by_keys
from loanbook.settings import Settings
from loanbook.sources.book import LoanBook


def due_in_window(settings: Settings) -> str:
    """Return the SQL predicate for due dates covered by the installment fact table."""
    return f"due_date BETWEEN DATE '{settings.installments_from}' AND DATE '{settings.cutoff}'"


def ledger_totals(book: LoanBook, loans: DataFrame | None = None) -> DataFrame:
    """Aggregate the ledger in one pass for both the loan snapshot and installment fact tables.

    Computes `installment_totals` as of each snapshot date and the cutoff. Installments outside the
    window that have a zero balance at every snapshot are dropped, since neither table needs them.
    Out-of-window installments of loans that appear in no snapshot are not needed either: pass the
    full `loans` table to filter most of them out before the aggregation.
    """
    settings = book.settings
    end_date = max(settings.latest_snapshot, settings.cutoff)
    conditions = paid_by_conditions(settings.snapshot_dates)
    entries = collapse_future_installments(ledger_entries(book, end_date), end_date)
    if loans is not None:
        live = filter_live_on_any_date(
            filter_by_status(loans, settings.stock_statuses), settings.snapshot_dates
        )
        entries = prefilter_by_keys(
            entries, live, "loan_id", unless=due_in_window(settings)
        )
    totals = installment_totals(
        entries,
        {**conditions, "principal_collected": paid_by_condition(settings.cutoff)},
    )
    unsettled_conditions = (f"coalesce(due_units, 0) != {name}" for name in conditions)
    return totals.where(" OR ".join([due_in_window(settings), *unsettled_conditions]))


def installments(
    book: LoanBook,
    loans: DataFrame,
    also_collected: Mapping[str, str] | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per loan and scheduled due date in the window, with the columns of `loans`.

    `principal_collected` sums the payments for that due date made by the cutoff, whether early or
    late, and is not capped at `principal_due`. Each item in `also_collected` adds a similar column
    for the payments that match an additional SQL predicate. If there are no such items, pass the
    result of `ledger_totals` as `totals` to avoid scanning the ledger.
    """
    conditions = {"principal_collected": "true", **(also_collected or {})}
    if totals is None:
        totals = installment_totals(
            ledger_entries(book, book.settings.cutoff), conditions
        )
    return (
        totals.where(f"is_scheduled AND {due_in_window(book.settings)}")
        .join(loans, "loan_id")
        .withColumns(
            {
                "due_date_id": date_key("due_date"),
                "principal_due": from_units("due_units"),
                **{name: from_units(name) for name in conditions},
            }
        )
        .drop("is_scheduled", "due_units")
    )


def installment_progress(book: LoanBook, dates: Sequence[date]) -> DataFrame:
    """Return each scheduled installment with `due_units` and the total paid as of each date.

    The arrays `units_paid_by` and `last_paid_by` (the latest payment date, or null before the first
    payment) have one element per date.
    """
    paid_exprs = (
        f"coalesce(sum(if({paid_by_condition(day)}, paid_units, NULL)), 0)"
        for day in dates
    )
    last_paid_exprs = (
        f"max(if({paid_by_condition(day)} AND paid_units > 0, paid_date, NULL))"
        for day in dates
    )
    return (
        ledger_entries(book, max(dates))
        .where("due_date IS NOT NULL")
        .groupBy("loan_id", "due_date")
        .agg(
            F.expr("max(is_scheduled) AS is_scheduled"),
            F.expr("sum(due_units) AS due_units"),
            F.expr(f"array({', '.join(paid_exprs)}) AS units_paid_by"),
            F.expr(f"array({', '.join(last_paid_exprs)}) AS last_paid_by"),
        )
        .where("is_scheduled")
        .drop("is_scheduled")
    )
