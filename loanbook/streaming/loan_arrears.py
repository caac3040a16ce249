"""Track each live loan's balance and arrears class at a reporting date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.arrears import arrears_class, days_past_due
from loanbook.functions.money import MONEY, from_units, to_units
from loanbook.ledger.entries import paid_by_condition, collapse_future_installments
from loanbook.ledger.positions import unpaid_since
from loanbook.ledger.scope import filter_live_on_any_date, stock_loans
from loanbook.operators.frames import cached, union_by_name
from loanbook.settings import Settings
from loanbook.sources.book import LoanBook
from loanbook.store import Field, Table, TableStore
from loanbook.streaming.runner import (
    INITIAL_BATCH_ID,
    Location,
    keep_current,
    open_table_store,
)
from loanbook.streaming.upserts import BATCH_ID, KEY_BUCKET, read_current_rows, upsert

# A position stores one total per due date rather than individual payments. That is enough to
# recompute days past due, even when a reversal reopens a previously paid installment.
LOAN_POSITIONS = Table(
    "loan_positions",
    (
        Field("loan_id"),
        Field("outstanding", MONEY),
        Field("dpd", "int"),
        Field("class_id", "int"),
        Field("last_paid_date", "date"),
        Field(
            "installments",
            "array<struct<due_date date, due_units bigint, paid_units bigint>>",
        ),
        KEY_BUCKET,
        BATCH_ID,
    ),
    grain=("loan_id",),
    partition_by=BATCH_ID.name,
    cluster_by=(KEY_BUCKET.name,),
)


def track_loan_arrears(
    payments: DataFrame,
    book: LoanBook,
    location: Location,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the loan positions at `as_of` as payments and reversals arrive.

    On the first run, loans live at `as_of` (default: the latest snapshot) are loaded from `book`
    with nothing paid; all payments must come through the stream. Each micro-batch is scanned once,
    reads only the buckets of the affected loans, and upserts only those loans.
    """
    settings = book.settings
    as_of = as_of or settings.latest_snapshot

    def init_tables(store: TableStore) -> None:
        live_loans_df = filter_live_on_any_date(stock_loans(book), [as_of]).selectExpr(
            "loan_id",
            "true AS is_live",
            "0L AS paid_units",
            "date(NULL) AS last_paid_date",
        )
        schedule_df = book["loan_schedule"].withColumn(
            "due_units", to_units("principal_due")
        )
        installments_df = (
            _aggregate_by_due_date(
                union_by_name([live_loans_df, schedule_df]),
                as_of,
                "max(is_live) AS is_live",
            )
            .withColumn("is_live", F.max("is_live").over(Window.partitionBy("loan_id")))
            .where("is_live")
        )
        upsert(
            store,
            LOAN_POSITIONS,
            _compute_positions(installments_df, as_of, settings),
            INITIAL_BATCH_ID,
        )

    def apply_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df.where(paid_by_condition(as_of)).select(
            "loan_id",
            "due_date",
            to_units("principal_paid").alias("paid_units"),
            F.expr("if(principal_paid > 0, paid_date, NULL) AS last_paid_date"),
        )
        with cached(
            _aggregate_payments_by_loan(payments_df, as_of, settings)
        ) as loan_payments_df:
            existing_df = read_current_rows(
                store, LOAN_POSITIONS, loan_payments_df.select("loan_id")
            )
            entries_df = existing_df.join(loan_payments_df, "loan_id").selectExpr(
                "loan_id",
                "greatest(last_paid_date, paid_date) AS last_paid_date",
                "inline(concat(installments, payments))",
            )
            updates_df = _compute_positions(
                _aggregate_by_due_date(entries_df, as_of), as_of, settings
            )
            upsert(store, LOAN_POSITIONS, updates_df, batch_id)

    rules = f"date {as_of}, tolerance {settings.tolerance}, classes {settings.arrears_thresholds}"
    table_store = open_table_store(payments.sparkSession, location, init_tables, rules)
    return keep_current(payments, table_store, apply_batch, every)


def read_loan_arrears(spark: SparkSession, location: Location) -> DataFrame:
    output_fields = tuple(
        field for field in LOAN_POSITIONS.fields if field.name != "installments"
    )
    return read_current_rows(
        TableStore(spark, location), replace(LOAN_POSITIONS, fields=output_fields)
    )


def _aggregate_payments_by_loan(
    payments_df: DataFrame, as_of: date, settings: Settings
) -> DataFrame:
    """Aggregate a micro-batch to one row per loan, partitioned and sorted to join with positions.

    Each row has the loan's latest `paid_date`, and its `payments` as one total per due date.
    """
    totals = _aggregate_by_due_date(
        payments_df.withColumn("due_units", F.expr("bigint(NULL)")), as_of
    )
    # Repartition first: flat totals are cheaper to shuffle than partial collect_list results.
    return (
        _compute_positions(totals.repartition("loan_id"), as_of, settings)
        .selectExpr(
            "loan_id", "last_paid_date AS paid_date", "installments AS payments"
        )
        .sortWithinPartitions("loan_id")
    )


def _aggregate_by_due_date(
    entries_df: DataFrame, as_of: date, *extra_aggs: str
) -> DataFrame:
    """Compute totals and `extra_aggs` per loan and due date. Even a pooled loan yields few rows."""
    agg_exprs = (
        "sum(due_units) AS due_units",
        "coalesce(sum(paid_units), 0) AS paid_units",
        "max(last_paid_date) AS last_paid_date",
        *extra_aggs,
    )
    collapsed_df = collapse_future_installments(entries_df, as_of)
    return collapsed_df.groupBy("loan_id", "due_date").agg(*map(F.expr, agg_exprs))


def _compute_positions(totals: DataFrame, as_of: date, settings: Settings) -> DataFrame:
    """Compute one position per loan from the output of `_aggregate_by_due_date`."""
    oldest_unpaid_sql = f"min({unpaid_since('paid_units', settings)})"
    return (
        totals.groupBy("loan_id")
        .agg(
            from_units("sum(coalesce(due_units, 0) - paid_units)").alias("outstanding"),
            days_past_due(F.lit(as_of), oldest_unpaid_sql).alias("dpd"),
            F.expr(
                "collect_list(struct(due_date, due_units, paid_units)) AS installments"
            ),
            F.expr("max(last_paid_date) AS last_paid_date"),
        )
        .withColumn("class_id", arrears_class("dpd", settings.arrears_thresholds))
    )
