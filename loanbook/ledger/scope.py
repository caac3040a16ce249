"""Filters that select in-scope loans by status and date.

The source stores only a loan's current status, so a loan written off today is also excluded from
all historical snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import extract_branch_code
from loanbook.functions.columns import first_match
from loanbook.functions.dates import to_date_key, month_number
from loanbook.settings import Settings
from loanbook.sources.book import LoanBook


def all_loans(book: LoanBook) -> DataFrame:
    """Return all loans with `branch_code` added."""
    return book["loans"].withColumn("branch_code", extract_branch_code())


def filter_by_status(loans: DataFrame, statuses: Sequence[str]) -> DataFrame:
    return loans.where(F.col("status").isin(list(statuses)))


def stock_loans(book: LoanBook) -> DataFrame:
    """Return the loans eligible for the live portfolio (open or settled)."""
    return filter_by_status(all_loans(book), book.settings.stock_statuses)


def disbursed_loans(book: LoanBook) -> DataFrame:
    """Return the loans in scope for production and collections, including written-off loans."""
    return filter_by_status(all_loans(book), book.settings.flow_statuses)


def filter_live_on_any_date(loans: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the loans that are live on at least one of the dates."""
    return loans.where(" OR ".join(_is_live(f"DATE '{day}'") for day in dates))


def explode_live_dates(loans: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode loans by live date, adding `snapshot_date`, `snapshot_id` and `date_index`."""
    snapshots = ", ".join(
        f"struct({index}, DATE '{day}', {to_date_key(day)})"
        for index, day in enumerate(dates)
    )
    return loans.selectExpr(
        "*", f"inline(array({snapshots})) AS (date_index, snapshot_date, snapshot_id)"
    ).where(_is_live("snapshot_date"))


def with_live_months(loans: DataFrame, months: range) -> DataFrame:
    """Keep loans live at any month-end in the range and add `first_month` and `last_month`."""
    if not months:
        raise ValueError("the range holds no month-end")
    bounds = {
        "first_month": F.greatest(month_number("start_date"), F.lit(months[0])),
        "last_month": F.least(month_number("settled_date") - 1, F.lit(months[-1])),
    }
    return loans.withColumns(bounds).where(
        "start_date IS NOT NULL AND first_month <= last_month"
    )


def filter_to_production_periods(loans: DataFrame, settings: Settings) -> DataFrame:
    """Keep loans that started in a production period and add the period-end `snapshot_id`."""
    periods = {
        f"start_date BETWEEN DATE '{start}' AND DATE '{end}'": to_date_key(end)
        for start, end in settings.production_periods
    }
    return loans.where(" OR ".join(periods)).withColumn(
        "snapshot_id", first_match(periods.items())
    )


def _is_live(date_expr: str) -> str:
    """Return the SQL predicate for a live loan: start date inclusive, settled date exclusive."""
    return f"(start_date <= {date_expr} AND (settled_date IS NULL OR settled_date > {date_expr}))"
