"""Steps shared by all loads: build, validate, quarantine, assign surrogate keys and write."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.ledger.scope import all_loans
from loanbook.mart import rules, schema, validation
from loanbook.mart.attribution import with_application
from loanbook.mart.dimensions import dim_arrears_class, dim_snapshot
from loanbook.mart.facts import (
    FACT_BUILDERS,
    ledger_totals_with_keys,
    select_installments,
)
from loanbook.mart.star import DraftMart
from loanbook.operators.frames import union_by_name
from loanbook.operators.lookup import lookup_join
from loanbook.operators.numbering import checkpoint_with_ids, add_surrogate_keys
from loanbook.scratch import checkpoint
from loanbook.session import run_concurrently
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.book import BookSource, LoanBook, open_book
from loanbook.store import Table, TableStore

logger = logging.getLogger(__name__)

# Called with a step ("dimensions", "facts" or a table's name) and "started" or "finished".
ProgressCallback = Callable[[str, str], None]


class OnViolation(StrEnum):
    """How a load handles rows that violate a constraint.

    It can quarantine them, fail and leave the mart unchanged, or store them anyway.
    """

    QUARANTINE = "quarantine"
    FAIL = "fail"
    KEEP = "keep"


class RowsRefusedError(RuntimeError):
    """Raised when a strict load finds constraint violations. The mart is left unchanged.

    Attributes:
        rows: The rejected rows, with the schema of the quarantine table.
    """

    def __init__(self, rows: DataFrame) -> None:
        counts = sorted(rows.groupBy("table_name", "reason").count().collect())
        summary = ", ".join(
            f"{count} in {table} ({reason})" for table, reason, count in counts
        )
        super().__init__(f"refused rows: {summary}")
        self.rows = rows


def log_progress(step: str, state: str) -> None:
    logger.info("load of %s %s", step, state)


def seed(store: TableStore, settings: Settings) -> None:
    """Truncate every table and write the two dimensions derived solely from the settings."""
    store.notes.clear()
    for table in (*schema.MART_TABLES.values(), schema.QUARANTINE):
        store.clear(table)
    thresholds = settings.arrears_thresholds
    store.replace(
        schema.DIM_ARREARS_CLASS, dim_arrears_class(store.spark, thresholds).coalesce(1)
    )
    store.replace(schema.DIM_SNAPSHOT, _build_snapshot_dimension(store, settings))
    rules.record_settings(store, settings)


def open_book_with_stored_settings(store: TableStore, source: BookSource) -> LoanBook:
    """Open the loan book for a partial load, using the settings stored with the mart.

    Raises:
        ValueError: if `source` has explicit settings that conflict with the stored ones.
    """
    book = open_book(store.spark, source)
    if book.settings is not DEFAULT_SETTINGS:
        fixed_rules = (
            name for name in rules.STORED_RULES if name not in rules.ROLL_FORWARD_RULES
        )
        rules.require_matching_settings(store, book.settings, fixed_rules)
    return LoanBook(book.spark, book.raw, rules.stored_settings(store))


def _build_snapshot_dimension(store: TableStore, settings: Settings) -> DataFrame:
    return dim_snapshot(store.spark, settings.snapshot_dates).coalesce(1)


@dataclass(frozen=True)
class Loader:
    """Loads a loan book into a store. Changes become visible when the caller publishes them."""

    book: LoanBook
    store: TableStore
    on_violation: OnViolation = OnViolation.QUARANTINE
    progress: ProgressCallback = log_progress

    def prepare(self) -> None:
        """Create the mart if it is missing, and verify that its seed data matches the settings."""
        if not rules.has_settings(self.store):
            seed(self.store, self.book.settings)
        rules.require_matching_settings(
            self.store, self.book.settings, rules.SEED_RULES
        )

    @property
    def has_dimensions(self) -> bool:
        return self.store.notes.get("dimensions_loaded", False)

    def register_dates(self) -> None:
        """Update the mart with the book's snapshot dates, cutoff and extended calendar."""
        settings = self.book.settings
        if settings.calendar_end != rules.stored_settings(self.store).calendar_end:
            self.store.replace(
                schema.DIM_CALENDAR, DraftMart(self.book)[schema.DIM_CALENDAR]
            )
        self.store.replace(
            schema.DIM_SNAPSHOT, _build_snapshot_dimension(self.store, settings)
        )
        rules.record_settings(self.store, settings)

    def load_dimensions(self) -> None:
        """Rebuild the five loaded dimensions. Ids are reassigned, so facts are truncated first."""
        for table in (*schema.FACTS, *schema.LOADED_DIMENSIONS, schema.QUARANTINE):
            self.store.clear(table)
        rules.record_stale_snapshots(self.store, [])
        self.update_dimensions()

    def update_dimensions(self) -> None:
        """Refresh the five loaded dimensions from the book. Retained rows keep their ids."""
        with self._reporting("dimensions"):
            draft = DraftMart(self.book)

            def validate(dimension: Table) -> DataFrame:
                return checkpoint(
                    validation.validate_dimension(dimension, draft[dimension])
                )

            self._load(schema.LOADED_DIMENSIONS, validate)
            self.store.notes["dimensions_loaded"] = True
            rules.record_settings(self.store, self.book.settings)

    def load_facts(
        self,
        facts: Sequence[Table] = schema.FACTS,
        snapshot_ids: Sequence[int] | None = None,
    ) -> None:
        """Rebuild the fact tables, or only the given snapshots, using the stored dimensions."""
        if not self.has_dimensions:
            raise ValueError(f"the mart at {self.store.location} has no dimensions yet")
        book, store = self.book, self.store
        rules.require_matching_settings(store, book.settings, rules.DIMENSION_RULES)
        with self._reporting("facts"):
            loans_df, totals_df = self._keyed_loans(), None
            if len(facts) > 1:
                loans_df = checkpoint(loans_df)
            parent_dfs = {
                table: store.read(table) for table in validation.ENFORCED_DIMENSIONS
            }
            if schema.FACT_INSTALLMENT in facts:
                totals_df = self._numbered_totals(loans_df, parent_dfs)

            def validate(fact: Table) -> DataFrame:
                if fact == schema.FACT_INSTALLMENT:
                    return select_installments(totals_df).select(
                        *fact.columns, "reason"
                    )
                df = FACT_BUILDERS[fact](book, loans_df, totals_df)
                return checkpoint(
                    self._waive(validation.validate_fact(fact, df, parent_dfs))
                )

            self._load(facts, validate, snapshot_ids)
        if schema.FACT_LOAN_SNAPSHOT in facts:
            still_stale = set(rules.stale_snapshots(store)) - set(
                book.settings.snapshot_dates
            )
            rules.record_stale_snapshots(store, still_stale)
        if set(facts) == set(schema.FACTS):
            rules.record_settings(store, book.settings)

    def admit(
        self,
        validated_dfs: Mapping[Table, DataFrame],
        snapshot_ids: Sequence[int] | None = None,
    ) -> dict[Table, DataFrame]:
        """Apply the `on_violation` policy to validated rows and return the rows to store.

        Rejected rows overwrite previously quarantined rows for the same tables and snapshots.
        """
        validated_dfs = {table: self._waive(df) for table, df in validated_dfs.items()}
        rejected_df = union_by_name(
            validation.refused(table, df) for table, df in validated_dfs.items()
        )
        if self.on_violation == OnViolation.FAIL and not rejected_df.isEmpty():
            raise RowsRefusedError(rejected_df)
        table_names = [table.name for table in validated_dfs]
        if snapshot_ids is not None:
            quarantine_df = self.store.read(schema.QUARANTINE, table_names)
            rejected_df = union_by_name(
                [
                    rejected_df,
                    quarantine_df.where(~F.col("date_id").isin(list(snapshot_ids))),
                ]
            )
        self.store.replace(schema.QUARANTINE, rejected_df, table_names)
        return {
            table: validation.filter_valid_rows(df)
            for table, df in validated_dfs.items()
        }

    def _load(
        self,
        tables: Sequence[Table],
        validate: Callable[[Table], DataFrame],
        snapshot_ids: Sequence[int] | None = None,
    ) -> None:
        """Load the tables, validating all of them before writing any."""
        validated_dfs = run_concurrently(self.book.spark, validate, tables)
        accepted_dfs = self.admit(dict(zip(tables, validated_dfs)), snapshot_ids)

        def write(table: Table) -> None:
            with self._reporting(table.name):
                df = accepted_dfs[table]
                if table.surrogate and table not in schema.FACTS:
                    df = self._with_ids(table, df.drop(table.surrogate))
                # Assigning installment ids has already partitioned the rows evenly by loan.
                rebalance = table != schema.FACT_INSTALLMENT
                self.store.replace(table, df, snapshot_ids, rebalance)

        run_concurrently(self.book.spark, write, tables)

    def _waive(self, validated_df: DataFrame) -> DataFrame:
        if self.on_violation != OnViolation.KEEP:
            return validated_df
        return validated_df.withColumn("reason", F.lit(None).cast("string"))

    def _with_ids(self, dimension: Table, df: DataFrame) -> DataFrame:
        """Add surrogate keys, reusing stored ids and continuing the sequence for new rows."""
        (key_col,), id_col = dimension.grain, dimension.surrogate
        if not self.store.partitions(dimension):
            return add_surrogate_keys(df, [key_col], id_col)
        stored_df = self.store.read(dimension).select(key_col, id_col)
        (max_id,) = stored_df.selectExpr(f"coalesce(max({id_col}), 0)").first()
        new_df = add_surrogate_keys(
            df.join(stored_df, key_col, "left_anti"), [key_col], id_col, after=max_id
        )
        return union_by_name([df.join(stored_df, key_col), new_df])

    def _keyed_loans(self) -> DataFrame:
        """Return all loans with stored officer and client ids, looked up once for all facts."""
        loans_df = with_application(self.book, all_loans(self.book)).drop(
            "application_ref"
        )
        for dimension in (schema.DIM_OFFICER, schema.DIM_CLIENT):
            (key_col,) = dimension.grain
            ids_df = self.store.read(dimension).select(key_col, dimension.surrogate)
            loans_df = lookup_join(loans_df, ids_df, key_col).drop(key_col)
        return loans_df

    def _numbered_totals(
        self, loans_df: DataFrame, parent_dfs: Mapping[Table, DataFrame]
    ) -> DataFrame:
        """Return the ledger totals, with installment rows validated and assigned ids.

        The loan snapshot reuses this checkpoint. Each loan's rows are co-located in it, so they are
        pre-aggregated to one row before the snapshot's shuffle.
        """
        fact = schema.FACT_INSTALLMENT
        id_condition = "is_installment AND reason IS NULL"
        df = self._waive(
            validation.validate_fact(
                fact, ledger_totals_with_keys(self.book, loans_df), parent_dfs
            )
        )
        return checkpoint_with_ids(df, fact.grain, fact.surrogate, id_condition)

    @contextmanager
    def _reporting(self, step: str) -> Iterator[None]:
        self.progress(step, "started")
        yield
        self.progress(step, "finished")
