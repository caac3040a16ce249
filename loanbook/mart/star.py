"""Star schema access for reports: query facts together with any of their dimension attributes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import to_date_key
from loanbook.ledger.entries import without_due_dates, without_payments
from loanbook.ledger.installments import ledger_totals
from loanbook.ledger.scope import all_loans
from loanbook.mart import dimensions, schema
from loanbook.mart.attribution import VERSION_CODES, with_attribution
from loanbook.mart.facts import FACT_BUILDERS
from loanbook.mart.rules import (
    STORED_RULES,
    stale_snapshots,
    stored_settings,
    warn_if_stale,
)
from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint
from loanbook.session import run_concurrently
from loanbook.settings import Settings
from loanbook.sources.book import BookSource, LoanBook, open_book
from loanbook.store import Table, TableStore

_STAR_VIEW_COLUMNS = (
    "snapshot_id",
    "loan_id",
    "snapshot_label",
    "year_month",
    "branch_code",
    "branch_name",
    "product_name",
    "segment",
    "officer_label",
    "officer_role",
    "officer_status",
    "officer_branch_code",
    "client_type",
    "gender",
    "join_year",
    "class_label",
    "outstanding",
    "dpd",
)


class Mart(ABC):
    """The ten mart tables, accessed as `mart[FACT_LOAN_SNAPSHOT]` or `mart["fact_loan_snapshot"]`.

    Attributes:
        by_code: Whether facts reference officers and clients by natural key, as before storage.
        missing_ids: The surrogate keys that have not been assigned yet.
    """

    missing_ids: frozenset[str] = frozenset()

    def __init__(self, spark: SparkSession, settings: Settings, by_code: bool) -> None:
        self.spark = spark
        self.settings = settings
        self.by_code = by_code

    def __getitem__(self, table: Table | str) -> DataFrame:
        return self._table(
            schema.MART_TABLES[table] if isinstance(table, str) else table
        )

    def links(self, table: Table) -> dict[Table, tuple[str, str]]:
        """Map each dimension `table` references to its (foreign key, dimension key) columns."""
        return schema.links(table, self.by_code)

    def attributes(self, fact: Table) -> set[str]:
        """Return the columns that a fact can be filtered or grouped by."""
        tables = (fact, *self.links(fact))
        return {name for table in tables for name in table.columns} - self.missing_ids

    def star(
        self, fact: Table, *columns: str, snapshot_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Select columns from a fact and its dimensions, returning one row per fact row.

        Only the dimensions needed are joined. A null or unknown key gives null attributes. With
        `snapshot_ids`, other snapshots are neither read nor computed.
        """
        links = self.links(fact)
        foreign_keys = {fk for fk, _ in links.values()}
        columns_by_dimension = {
            dimension: dim_columns
            for dimension in links
            if (
                dim_columns := [
                    name
                    for name in dimension.columns
                    if name in set(columns) - foreign_keys
                ]
            )
        }
        join_keys = [links[dimension][0] for dimension in columns_by_dimension]
        df = self._fact(fact, columns, join_keys, snapshot_ids)
        if snapshot_ids is not None:
            df = df.where(F.col("snapshot_id").isin(list(snapshot_ids)))
        for dimension, dim_columns in columns_by_dimension.items():
            fk, key = links[dimension]
            df = lookup_join(
                df, self[dimension].selectExpr(f"{key} AS {fk}", *dim_columns), fk
            )
        return df.selectExpr(*columns)

    def with_tables(self, **tables: DataFrame) -> Mart:
        """Return a view of this mart with the given tables overridden."""
        return _OverlayMart(self, tables)

    def for_all_facts(self) -> Mart:
        """Return a mart that computes shared inputs once, for reports that read every fact."""
        return self

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view for use in `spark.sql`."""
        for name in schema.MART_TABLES:
            self[name].createOrReplaceTempView(prefix + name)

    @abstractmethod
    def _table(self, table: Table) -> DataFrame:
        """Return the full table."""

    def _fact(
        self,
        fact: Table,
        columns: Collection[str],
        join_keys: Collection[str],
        snapshot_ids: Collection[int] | None,
    ) -> DataFrame:
        """Return at least the fact data needed to select `columns` and join on `join_keys`."""
        return self._table(fact)


class DraftMart(Mart):
    """A mart evaluated lazily from the sources, without rejecting any rows.

    Clients and installments have no surrogate keys, since assigning them requires a shuffle.
    """

    missing_ids = frozenset(
        {schema.DIM_CLIENT.surrogate, schema.FACT_INSTALLMENT.surrogate}
    )

    def __init__(self, book: LoanBook) -> None:
        super().__init__(book.spark, book.settings, by_code=True)
        self._book = book

    def for_all_facts(self) -> Mart:
        book = self._book
        shared_dfs = [with_attribution(book, all_loans(book)), ledger_totals(book)]
        loans, totals = run_concurrently(self.spark, checkpoint, shared_dfs)
        facts = {
            fact.name: build(book, loans, totals)
            for fact, build in FACT_BUILDERS.items()
        }
        return self.with_tables(**facts)

    def _table(self, table: Table) -> DataFrame:
        spark = self.spark
        book = self._book
        settings = self.settings
        match table:
            case schema.DIM_CALENDAR:
                return dimensions.dim_calendar(
                    spark, settings.calendar_start, settings.calendar_end
                )
            case schema.DIM_SNAPSHOT:
                return dimensions.dim_snapshot(spark, settings.snapshot_dates)
            case schema.DIM_ARREARS_CLASS:
                return dimensions.dim_arrears_class(spark, settings.arrears_thresholds)
            case schema.DIM_BRANCH:
                return dimensions.dim_branch(spark, book)
            case schema.DIM_PRODUCT:
                return dimensions.dim_product(spark, book)
            case schema.DIM_OFFICER:
                return dimensions.dim_officer(spark, book)
            case schema.DIM_CLIENT:
                return dimensions.client_profiles(book)
            case _:
                return FACT_BUILDERS[table](
                    book, with_attribution(book, all_loans(book))
                )

    def _fact(
        self,
        fact: Table,
        columns: Collection[str],
        join_keys: Collection[str],
        snapshot_ids: Collection[int] | None,
    ) -> DataFrame:
        book = self._book
        loans = all_loans(self._book)
        required_columns = {*columns, *join_keys}
        if not required_columns.isdisjoint(VERSION_CODES):
            # Codes used only as join keys need no validation: an unknown code matches nothing.
            loans = with_attribution(book, loans, checked=columns)
        if (
            fact == schema.FACT_INSTALLMENT
            and "principal_collected" not in required_columns
        ):
            book = without_payments(book)
        if fact == schema.FACT_LOAN_SNAPSHOT:
            if required_columns.isdisjoint({"dpd", "class_id"}):
                book = without_due_dates(book)
            all_dates = self.settings.snapshot_dates
            requested_ids = snapshot_ids or ()
            if dates := tuple(
                day for day in all_dates if to_date_key(day) in requested_ids
            ):
                book = book.with_settings(snapshot_dates=dates)
        return FACT_BUILDERS[fact](book, loans)


class StoredMart(Mart):
    """A mart backed by a table store, using the settings it was loaded with.

    `settings` only overrides options that do not affect stored rows, such as the decimal separator.
    """

    def __init__(self, store: TableStore, settings: Settings | None = None) -> None:
        stored = stored_settings(store)
        load_settings = {name: getattr(stored, name) for name in STORED_RULES}
        super().__init__(
            store.spark, replace(settings or stored, **load_settings), by_code=False
        )
        self.store = store

    @property
    def stale_snapshots(self) -> list[date]:
        """The dates whose balances lack merged payments, until `load_snapshots` restates them."""
        return stale_snapshots(self.store)

    def _table(self, table: Table) -> DataFrame:
        return self.store.read(table)


class _OverlayMart(Mart):
    def __init__(self, base: Mart, tables: Mapping[str, DataFrame]) -> None:
        super().__init__(base.spark, base.settings, base.by_code)
        self._base = base
        self._tables = tables
        self.missing_ids = base.missing_ids.difference(
            *(df.columns for df in tables.values())
        )

    def _table(self, table: Table) -> DataFrame:
        return (
            self._tables[table.name]
            if table.name in self._tables
            else self._base[table]
        )


MartSource = Mart | BookSource


def read_mart(
    spark: SparkSession, location: str | PathLike, settings: Settings | None = None
) -> StoredMart:
    """Read the latest published mart at `location`, isolated from concurrent refreshes."""
    mart = StoredMart(TableStore(spark, location), settings)
    warn_if_stale(mart.store)
    return mart


def open_mart(spark: SparkSession, source: MartSource) -> Mart:
    """Return `source` if it is already a mart; otherwise build a draft mart from it."""
    return source if isinstance(source, Mart) else DraftMart(open_book(spark, source))


def loan_star_view(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the loan snapshot denormalized with attributes from all seven dimensions.

    `branch_name` refers to the loan's branch, which may differ from the officer's.
    """
    wide_df = open_mart(spark, source).star(
        schema.FACT_LOAN_SNAPSHOT, *_STAR_VIEW_COLUMNS
    )
    return wide_df.withColumnRenamed("year_month", "start_year_month")
