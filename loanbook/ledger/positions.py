"""Outstanding principal and days past due per loan for a small number of dates.

The ledger is scanned and shuffled once, with one aggregate column per date. Rows are exploded by
date only at the end, after aggregating to one row per loan. For long monthly series,
`loanbook.ledger.history` is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.arrears import arrears_class, days_past_due
from loanbook.functions.money import from_units, amount_to_units
from loanbook.ledger.entries import (
    installment_totals,
    ledger_entries,
    paid_by_condition,
    collapse_future_installments,
)
from loanbook.ledger.scope import filter_live_on_any_date, explode_live_dates
from loanbook.settings import Settings
from loanbook.sources.book import LoanBook


def loan_positions(
    book: LoanBook,
    loans: DataFrame,
    dates: Sequence[date],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row per loan and date on which it is live.

    Keeps the columns of `loans` and adds `snapshot_id`, `snapshot_date`, `outstanding`, `dpd` (days
    past due) and `class_id`. Pass `ledger_totals` for these dates to avoid scanning the ledger.
    """
    return (
        live_balances(
            book, loans, dates, [paid_by_condition(day) for day in dates], totals
        )
        .withColumns(position_columns("date_index", book.settings))
        .drop("date_index", "balance_units", "oldest_unpaid")
    )


def live_balances(
    book: LoanBook,
    loans: DataFrame,
    dates: Sequence[date],
    payment_filters: Sequence[str],
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the `explode_live_dates` rows with the arrays `balance_units` and `oldest_unpaid`.

    The arrays have one element per payment filter: a SQL predicate that selects the payments to
    include, none of which may be later than the last date. Both arrays are null for a loan whose
    installments all have a zero balance under every filter.
    """
    end_date = max(dates)
    conditions = {
        f"paid_{index}": condition for index, condition in enumerate(payment_filters)
    }
    if totals is None:
        entries = collapse_future_installments(ledger_entries(book, end_date), end_date)
        totals = installment_totals(entries, conditions)
    balance_exprs = [f"coalesce(due_units, 0) - {name}" for name in conditions]
    sums = ", ".join(f"sum({balance})" for balance in balance_exprs)
    min_dates = ", ".join(
        f"min({unpaid_since(name, book.settings)})" for name in conditions
    )
    balances = (
        totals.where(" OR ".join(f"{balance} != 0" for balance in balance_exprs))
        .groupBy("loan_id")
        .agg(
            F.expr(f"array({sums}) AS balance_units"),
            F.expr(f"array({min_dates}) AS oldest_unpaid"),
        )
    )
    return explode_live_dates(
        filter_live_on_any_date(loans, dates).join(balances, "loan_id", "left"), dates
    )


def positions_as_of_dates(
    book: LoanBook, loan_dates: DataFrame, end_date: date
) -> DataFrame:
    """Compute `outstanding` and `dpd` for each distinct `loan_id` and `day`.

    No `day` may be later than `end_date`. The ledger is pre-aggregated by due date and payment
    date, so the number of dates bounds the join input per loan, even for pooled loans.
    """
    daily_totals = (
        collapse_future_installments(ledger_entries(book, end_date), end_date)
        .groupBy("loan_id", "due_date", "paid_date")
        .agg(
            F.sum("due_units").alias("due_units"),
            F.sum("paid_units").alias("paid_units"),
        )
    )
    return (
        loan_dates.select("loan_id", "day")
        .distinct()
        .join(daily_totals, "loan_id", "left")
        .groupBy("loan_id", "day", "due_date")
        .agg(
            F.expr("sum(due_units) AS due_units"),
            F.expr(
                "coalesce(sum(if(paid_date <= day, paid_units, NULL)), 0) AS paid_units"
            ),
        )
        .groupBy("loan_id", "day")
        .agg(
            from_units("sum(coalesce(due_units, 0) - paid_units)").alias("outstanding"),
            days_past_due(
                "day", f"min({unpaid_since('paid_units', book.settings)})"
            ).alias("dpd"),
        )
    )


def position_columns(
    filter_index: str, settings: Settings, suffix: str = ""
) -> dict[str, Column]:
    """Build `outstanding`, `dpd` and `class_id` at `snapshot_date` for a `live_balances` filter."""
    dpd = days_past_due("snapshot_date", f"oldest_unpaid[{filter_index}]")
    return {
        f"outstanding{suffix}": from_units(
            f"coalesce(balance_units[{filter_index}], 0)"
        ),
        f"dpd{suffix}": dpd,
        f"class_id{suffix}": arrears_class(dpd, settings.arrears_thresholds),
    }


def is_unpaid(paid_units: str, settings: Settings) -> str:
    """Return the SQL predicate for an installment underpaid by more than the tolerance.

    It is never true for null `due_units`, so a reversal on an unscheduled date causes no arrears.
    """
    return f"due_units - {paid_units} > {amount_to_units(settings.tolerance)}"


def unpaid_since(paid_units: str, settings: Settings) -> str:
    """Return a SQL expression for an installment's due date if it is unpaid, otherwise null."""
    return f"if({is_unpaid(paid_units, settings)}, due_date, NULL)"
