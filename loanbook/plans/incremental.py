"""Idempotent incremental loads that update part of a stored mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import date_key, to_date_key
from loanbook.functions.money import from_units, to_units
from loanbook.ledger.entries import paid_by_condition
from loanbook.ledger.installments import due_in_window
from loanbook.mart import rules
from loanbook.mart.dimensions import client_profiles
from loanbook.mart.schema import (
    DIM_CLIENT,
    FACT_DISBURSEMENT,
    FACT_INSTALLMENT,
    FACT_LOAN_SNAPSHOT,
)
from loanbook.mart.validation import validate_dimension
from loanbook.operators.frames import cached, union_by_name
from loanbook.operators.numbering import add_surrogate_keys
from loanbook.plans.control_totals import compute_class_totals
from loanbook.plans.loader import Loader, OnViolation, open_book_with_stored_settings
from loanbook.scratch import checkpoint
from loanbook.settings import Settings
from loanbook.sources.book import BookSource, open_book
from loanbook.sources.schemas import normalize_codes, enforce_schema
from loanbook.store import Table, TableStore


def load_snapshots(
    spark: SparkSession,
    source: BookSource,
    location: str | PathLike,
    dates: Sequence[date],
    on_violation: OnViolation = OnViolation.QUARANTINE,
) -> DataFrame:
    """Add snapshot dates to a stored mart, or restate existing ones.

    The mart's stored rules apply, and its calendar is extended if needed. Other loan snapshot dates
    are neither read nor rewritten, and the cutoff is unchanged; use `roll_forward` to advance both.
    A new date shifts the production periods, so it also rebuilds the disbursement fact.
    Returns the stored loan counts and balances per snapshot, branch and arrears class.

    Raises:
        ValueError: if a date precedes the calendar, or the book's rules conflict with the mart's.
    """
    store = TableStore(spark, location)
    book = open_book_with_stored_settings(store, source)
    existing_dates = book.settings.snapshot_dates
    policy = OnViolation(on_violation)
    book = book.with_settings(**book.settings.changes_for_snapshots(dates))
    if book.settings.snapshot_dates != existing_dates:
        all_dates_loader = Loader(book, store, policy)
        all_dates_loader.register_dates()
        all_dates_loader.load_facts([FACT_DISBURSEMENT])
    snapshot_loader = Loader(
        book.with_settings(snapshot_dates=tuple(sorted({*dates}))), store, policy
    )
    snapshot_loader.load_facts(
        [FACT_LOAN_SNAPSHOT], [to_date_key(day) for day in dates]
    )
    store.publish()
    return compute_class_totals(store)


def upsert_clients(
    spark: SparkSession,
    source: BookSource,
    location: str | PathLike,
    on_violation: OnViolation = OnViolation.QUARANTINE,
) -> DataFrame:
    """Upsert the stored client dimension, preserving the surrogate keys that the facts reference.

    New clients get the next ids in sequence. Clients deleted from the source are retained, as facts
    may reference them. Returns every stored client with its `previous_id` and `action`: "inserted",
    "updated" or "unchanged".
    """
    book = open_book(spark, source)
    store = TableStore(spark, location)
    loader = Loader(book, store, OnViolation(on_violation))
    validated_df = validate_dimension(DIM_CLIENT, client_profiles(book))
    source_df = loader.admit({DIM_CLIENT: validated_df})[DIM_CLIENT]
    attribute_cols = [name for name in source_df.columns if name != "member_code"]
    profile_expr = f"struct({', '.join(attribute_cols)})"
    diff_df = checkpoint(
        store.read(DIM_CLIENT)
        .selectExpr("member_code", "client_id AS previous_id", f"{profile_expr} AS old")
        .join(
            source_df.selectExpr("member_code", f"{profile_expr} AS new"),
            "member_code",
            "full",
        )
        .selectExpr(
            "member_code",
            "previous_id",
            "coalesce(new, old) AS profile",
            """CASE WHEN previous_id IS NULL THEN 'inserted'
                    WHEN new != old THEN 'updated'
                    ELSE 'unchanged' END AS action""",
        )
    )
    max_id, num_changes = diff_df.selectExpr(
        "coalesce(max(previous_id), 0)", "count_if(action != 'unchanged')"
    ).first()
    existing_df = diff_df.where("previous_id IS NOT NULL").selectExpr(
        "*", "previous_id AS client_id"
    )
    new_df = diff_df.where("previous_id IS NULL")
    merged_df = union_by_name(
        [
            existing_df,
            add_surrogate_keys(new_df, DIM_CLIENT.grain, "client_id", after=max_id),
        ]
    )
    clients_df = merged_df.select(
        "member_code", "client_id", "previous_id", "profile.*", "action"
    )
    if num_changes:
        store.replace(DIM_CLIENT, clients_df)
    store.publish()
    return clients_df


def merge_payments(
    spark: SparkSession,
    payments_df: DataFrame,
    location: str | PathLike,
    batch_id: str,
    settings: Settings | None = None,
    table: Table = FACT_INSTALLMENT,
) -> bool:
    """Merge a batch of new payments into the stored installments without rereading earlier ones.

    Payments have no id and identical rows may both be valid, so only `batch_id` can identify a
    replayed batch. It is published together with the merged rows. Returns False without making
    changes if the batch was already merged. A batch must not contain payments already read by the
    last full fact load. As in a full load, payments after the mart's cutoff and payments that match
    no installment are ignored.

    The loan snapshot is not updated. Affected dates are recorded in the mart's `stale_snapshots`,
    and readers are warned until `load_snapshots` restates them.

    Raises:
        ValueError: if the given `settings` conflict with the mart's. The batch id is not recorded.
    """
    store = TableStore(spark, location)
    stored_settings = rules.stored_settings(store)
    rules.require_matching_settings(
        store, settings or stored_settings, rules.FACT_RULES
    )
    merged_batches = store.notes.setdefault("payment_batches", [])
    if batch_id in merged_batches:
        return False

    payments_df = normalize_codes(
        "repayments", enforce_schema("repayments", payments_df)
    )
    _add_collections(store, table, payments_df, stored_settings)
    (min_date,) = (
        payments_df.where("principal_paid != 0").agg(F.min("paid_date")).first()
    )
    affected_dates = [
        day for day in stored_settings.snapshot_dates if min_date and min_date <= day
    ]
    rules.record_stale_snapshots(
        store, [*rules.stale_snapshots(store), *affected_dates]
    )
    merged_batches.append(batch_id)
    store.publish()
    rules.warn_if_stale(store)
    return True


def _add_collections(
    store: TableStore, table: Table, payments_df: DataFrame, settings: Settings
) -> None:
    """Raise `principal_collected`, rewriting only the due months that are paid into."""
    collections_df = (
        payments_df.where(
            f"{paid_by_condition(settings.cutoff)} AND {due_in_window(settings)}"
        )
        .groupBy("loan_id", date_key("due_date").alias("due_date_id"))
        .agg(from_units(F.sum(to_units("principal_paid"))).alias("arrived"))
    )

    def apply_payments(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        total_collected = F.expr("principal_collected + coalesce(arrived, 0)")
        joined_df = stored_df.join(updates_df, ["loan_id", "due_date_id"], "left")
        return joined_df.withColumn("principal_collected", total_collected)

    with cached(collections_df):
        store.merge(table, collections_df, apply_payments)
