"""Extract the source tables to a landing area so that loads need not query the live system."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.money import MONEY, total
from loanbook.operators.frames import union_by_name
from loanbook.plans.control_totals import digests, verify_digests_match
from loanbook.scratch import new_scratch_path
from loanbook.session import run_concurrently
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.book import BookSource, LoanBook, open_book
from loanbook.sources.schemas import EVENT_DATE_COLS, SOURCE_SCHEMAS
from loanbook.store import Field, Table, TableStore

LANDED_TABLES = {
    name: Table(name, tuple(Field(*column) for column in columns.items()), grain=())
    for name, columns in SOURCE_SCHEMAS.items()
}

_AMOUNT_COLS = {
    "loans": "principal",
    "loan_schedule": "principal_due",
    "repayments": "principal_paid",
}


def source_extract(
    spark: SparkSession, source: BookSource, location: str | PathLike | None = None
) -> DataFrame:
    """Extract the eleven source tables and return landed row counts and amounts per table and year.

    Rows are cast to the declared schema, but are not deduplicated and their codes are not
    normalized. Names of people and places are excluded. The extract atomically replaces the
    previous one, and only after a second read of the source gives the same counts and checksums.

    Raises:
        ReconciliationError: if the second read differs, e.g. due to concurrent source writes.
    """
    book = open_book(spark, source)
    store = TableStore(spark, location or new_scratch_path(spark, "extract"))
    source_dfs = {table: book.raw(name) for name, table in LANDED_TABLES.items()}
    run_concurrently(
        spark, lambda table: store.replace(table, source_dfs[table]), source_dfs
    )
    landed_dfs = {table: store.read(table) for table in source_dfs}
    verify_digests_match(digests(source_dfs), digests(landed_dfs))
    store.publish()
    return (
        union_by_name(
            df.selectExpr(
                f"'{table.name}' AS table_name",
                f"year({EVENT_DATE_COLS.get(table.name, 'date(NULL)')}) AS year",
                f"CAST({_AMOUNT_COLS.get(table.name, 'NULL')} AS {MONEY}) AS amount",
            )
            for table, df in landed_dfs.items()
        )
        .groupBy("table_name", "year")
        .agg(F.expr("count(*) AS row_count"), total("amount").alias("amount"))
    )


def read_extract(
    spark: SparkSession, location: str | PathLike, settings: Settings = DEFAULT_SETTINGS
) -> LoanBook:
    """Open the loan book that `source_extract` last wrote to `location`."""
    store = TableStore(spark, location)
    return LoanBook(spark, lambda name: store.read(LANDED_TABLES[name]), settings)
