"""Roll a stored mart forward to a new reporting date."""

from __future__ import annotations

from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.columns import first_match
from loanbook.functions.money import total_or_zero
from loanbook.mart import schema
from loanbook.mart.star import StoredMart, read_mart
from loanbook.operators.frames import union_by_name
from loanbook.plans.control_totals import REPORTED_AMOUNTS
from loanbook.plans.loader import Loader, OnViolation, open_book_with_stored_settings
from loanbook.sources.book import BookSource
from loanbook.store import Table, TableStore


def roll_forward(
    spark: SparkSession,
    source: BookSource,
    location: str | PathLike,
    as_of_date: date,
    on_violation: OnViolation = OnViolation.QUARANTINE,
) -> DataFrame:
    """Advance the latest snapshot and cutoff to `as_of_date` and return a summary of fact changes.

    All other settings keep their stored values. The calendar is extended to the end of that year,
    and the dimensions are updated from the source, preserving officer and client surrogate keys.
    All facts are rebuilt, so late-arriving entries also restate earlier dates. Rerunning with the
    same date is idempotent.

    Raises:
        ValueError: if `as_of_date` is before the latest snapshot or the cutoff, or if `source` is a
            book whose settings conflict with the stored ones.
    """
    before = read_mart(spark, location)
    store = TableStore(spark, location)
    book = open_book_with_stored_settings(store, source)
    if as_of_date < (
        latest_date := max(book.settings.latest_snapshot, book.settings.cutoff)
    ):
        raise ValueError(f"the mart has already reached {latest_date}")
    book = book.with_settings(
        cutoff=as_of_date, **book.settings.changes_for_snapshots([as_of_date])
    )
    loader = Loader(book, store, OnViolation(on_violation))
    loader.register_dates()
    loader.update_dimensions()
    loader.load_facts()
    store.publish()
    return summarize_fact_changes(before, StoredMart(store))


def summarize_fact_changes(before: StoredMart, after: StoredMart) -> DataFrame:
    """Diff two marts and return row counts and amounts per fact table, year and `action`.

    The action is inserted, removed, restated or unchanged. Officers and clients are compared by
    natural key, and installment surrogate keys are ignored.
    """
    return (
        union_by_name(_diff_fact(fact, before, after) for fact in schema.FACTS)
        .groupBy("table_name", "year", "action")
        .agg(
            F.expr("count(*) AS row_count"),
            total_or_zero("amount_before").alias("amount_before"),
            total_or_zero("amount").alias("amount"),
        )
    )


def _diff_fact(fact: Table, before: StoredMart, after: StoredMart) -> DataFrame:
    natural_keys = {
        dim.surrogate: dim.grain[0] for dim in (schema.DIM_OFFICER, schema.DIM_CLIENT)
    }
    columns = [
        natural_keys.get(name, name) for name in fact.columns if name != fact.surrogate
    ]
    old_df, new_df = (
        mart.star(fact, *columns).select(*fact.grain, F.struct(*columns).alias(name))
        for name, mart in (("old", before), ("new", after))
    )
    action = first_match(
        [
            ("old IS NULL", "inserted"),
            ("new IS NULL", "removed"),
            ("old != new", "restated"),
        ],
        "unchanged",
    )
    return old_df.join(new_df, list(fact.grain), "full").select(
        F.lit(fact.name).alias("table_name"),
        F.expr(
            f"int(coalesce(new, old).{schema.FACT_DATE_KEYS[fact]} div 10000) AS year"
        ),
        action.alias("action"),
        F.col("old")[REPORTED_AMOUNTS[fact]].alias("amount_before"),
        F.col("new")[REPORTED_AMOUNTS[fact]].alias("amount"),
    )
