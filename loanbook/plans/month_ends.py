"""Month-end loan snapshots, which add monthly detail between the annual reporting dates."""

from __future__ import annotations

from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.dates import to_date_key, last_day_of, to_month_number
from loanbook.functions.money import MONEY
from loanbook.ledger.history import monthly_positions
from loanbook.ledger.scope import stock_loans
from loanbook.scratch import new_scratch_path
from loanbook.sources.book import BookSource, open_book
from loanbook.store import Field, Table, TableStore

MONTH_END_SNAPSHOTS = Table(
    "month_end_snapshots",
    (
        Field("snapshot_id", "int"),
        Field("loan_id"),
        Field("branch_code"),
        Field("outstanding", MONEY),
        Field("dpd", "int"),
        Field("class_id", "int"),
    ),
    grain=("snapshot_id", "loan_id"),
    partition_by="snapshot_id",
)


def month_end_snapshots(
    spark: SparkSession,
    source: BookSource,
    location: str | PathLike | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write each active loan's month-end balance and days past due, and return the stored table.

    Covers the months from `first` to `last`, by default from January of the first reporting year to
    the latest reporting date. Only the partitions in that range are overwritten.
    """
    book = open_book(spark, source)
    default_months = book.settings.history_months
    first_month = to_month_number(first) if first else default_months.start
    months = range(
        first_month, to_month_number(last) + 1 if last else default_months.stop
    )
    store = TableStore(spark, location or new_scratch_path(spark, "month-ends"))
    snapshot_ids = [to_date_key(last_day_of(month)) for month in months]
    positions = monthly_positions(book, stock_loans(book), months)
    store.replace(MONTH_END_SNAPSHOTS, positions, snapshot_ids)
    store.publish()
    return store.read(MONTH_END_SNAPSHOTS)
