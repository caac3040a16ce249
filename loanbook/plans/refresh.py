"""Full loads of the mart.

Each load publishes once, at the end, so a failed or interrupted load is invisible to readers and
safe to retry. Rerunning a load adds no duplicate rows. Without a `location`, a load is a trial run
that writes to a new directory under `spark.checkpoint.dir`. A source without explicit settings uses
the mart's stored settings, if any.
"""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from loanbook.mart import rules, schema, validation
from loanbook.mart.star import DraftMart, StoredMart
from loanbook.operators.frames import union_by_name
from loanbook.plans import control_totals
from loanbook.plans.loader import (
    Loader,
    OnViolation,
    ProgressCallback,
    log_progress,
    seed,
    open_book_with_stored_settings,
)
from loanbook.reports.pages import headline_measures
from loanbook.scratch import new_scratch_path
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.book import BookSource, open_book
from loanbook.store import TableStore

Location = str | PathLike | None


def create_mart(
    spark: SparkSession, location: str | PathLike, settings: Settings = DEFAULT_SETTINGS
) -> StoredMart:
    """Create or reset the mart's ten tables, seeding only arrears classes and reporting dates."""
    store = TableStore(spark, location)
    seed(store, settings)
    store.publish()
    return StoredMart(store, settings)


def load_dimensions(
    spark: SparkSession,
    source: BookSource,
    location: Location = None,
    on_violation: OnViolation = OnViolation.QUARANTINE,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Truncate the mart, load its five dimensions, and return stored and rejected row counts."""
    loader = _prepare_loader(spark, source, location, on_violation, progress)
    loader.load_dimensions()
    loader.store.publish()
    return control_totals.compute_table_totals(loader.store).drop("amount")


def load_facts(
    spark: SparkSession,
    source: BookSource,
    location: Location = None,
    on_violation: OnViolation = OnViolation.QUARANTINE,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Rebuild the three fact tables against the stored dimensions and return their yearly totals.

    Existing dimensions and their surrogate keys are unchanged. If the dimensions have never been
    loaded, they are loaded first.
    """
    loader = _prepare_loader(spark, source, location, on_violation, progress)
    if not loader.has_dimensions:
        loader.load_dimensions()
    loader.load_facts()
    loader.store.publish()
    return control_totals.compute_yearly_totals(loader.store)


def refresh_mart(
    spark: SparkSession,
    source: BookSource,
    location: Location = None,
    on_violation: OnViolation = OnViolation.QUARANTINE,
    progress: ProgressCallback = log_progress,
) -> StoredMart:
    """Create the mart if needed, then load dimensions and facts and publish them together.

    Raises:
        RowsRefusedError: with `OnViolation.FAIL`, if any row violates a constraint.
    """
    loader = _prepare_loader(spark, source, location, on_violation, progress)
    loader.load_dimensions()
    loader.load_facts()
    loader.store.publish()
    return StoredMart(loader.store, loader.book.settings)


def mart_full_refresh(
    spark: SparkSession,
    source: BookSource,
    location: Location = None,
    on_violation: OnViolation = OnViolation.QUARANTINE,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Rebuild the whole mart from the sources and return each table's control totals."""
    mart = refresh_mart(spark, source, location, on_violation, progress)
    return control_totals.compute_table_totals(mart.store)


def report_refresh(
    spark: SparkSession, source: BookSource, location: Location = None
) -> DataFrame:
    """Refresh the mart, register its tables as SQL views, and compute the headline measures."""
    mart = refresh_mart(spark, source, location)
    mart.create_views()
    return headline_measures(spark, mart)


def mart_rejects(
    spark: SparkSession, source: BookSource, location: Location = None
) -> DataFrame:
    """Return the rows that a refresh would reject, with reasons, without loading the mart.

    The full records are also written to a quarantine table at `location`, which must not contain a
    mart.
    """
    store = TableStore(spark, location or new_scratch_path(spark, "rejects"))
    if store.has(schema.DIM_SNAPSHOT):
        raise ValueError(
            f"{store.location} holds a mart, whose quarantine its loads maintain"
        )
    draft = DraftMart(open_book(spark, source))
    validated = {
        table: validation.validate_dimension(table, draft[table])
        for table in schema.LOADED_DIMENSIONS
    }
    parents = {
        table: validation.filter_valid_rows(validated[table])
        for table in validation.ENFORCED_DIMENSIONS
    }
    validated |= {
        fact: validation.validate_fact(fact, draft[fact], parents)
        for fact in schema.FACTS
    }
    rejected = union_by_name(
        validation.refused(table, df) for table, df in validated.items()
    )
    store.replace(schema.QUARANTINE, rejected)
    store.publish()
    return store.read(schema.QUARANTINE).drop("record")


def _prepare_loader(
    spark: SparkSession,
    source: BookSource,
    location: Location,
    on_violation: OnViolation,
    progress: ProgressCallback,
) -> Loader:
    store = TableStore(spark, location or new_scratch_path(spark, "mart"))
    book = open_book(spark, source)
    if book.settings is DEFAULT_SETTINGS and rules.has_settings(store):
        book = open_book_with_stored_settings(store, book)
    loader = Loader(book, store, OnViolation(on_violation), progress)
    loader.prepare()
    return loader
