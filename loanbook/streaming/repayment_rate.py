"""Track the monthly repayment rate per branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.codes import extract_branch_code
from loanbook.functions.dates import date_key
from loanbook.functions.money import MONEY, TOTAL, ratio, total, total_or_zero
from loanbook.ledger.entries import paid_by_condition, without_payments
from loanbook.ledger.installments import due_in_window, installments
from loanbook.ledger.scope import disbursed_loans
from loanbook.operators.frames import cached, union_by_name
from loanbook.sources.book import LoanBook
from loanbook.store import Field, Table, TableStore
from loanbook.streaming.runner import (
    INITIAL_BATCH_ID,
    Location,
    keep_current,
    open_table_store,
)
from loanbook.streaming.upserts import BATCH_ID, append, read_current_rows, upsert

_KEY_COLS = ("loan_id", "due_date_id")

_SCHEDULE_FIELDS = (
    Field("loan_id"),
    Field("due_date_id", "int"),
    Field("principal_due", MONEY),
)

COLLECTIONS = Table(
    "installment_collections",
    (*_SCHEDULE_FIELDS, Field("principal_collected", MONEY), BATCH_ID),
    grain=_KEY_COLS,
    partition_by=BATCH_ID.name,
)

REPAYMENT_RATES = Table(
    "repayment_rates",
    (
        Field("branch_code"),
        Field("due_month", "int"),
        Field("year_month"),
        Field("installments", "bigint"),
        Field("unpaid_installments", "bigint"),
        Field("principal_due", TOTAL),
        Field("principal_collected", TOTAL),
        Field("repayment_rate", "double"),
    ),
    grain=("branch_code", "due_month"),
)


def track_repayment_rate(
    payments: DataFrame, book: LoanBook, location: Location, every: str | None = None
) -> StreamingQuery:
    """Match incoming payments to their installments and incrementally update the monthly rates.

    On the first run, installments are loaded from `book` with nothing collected; all payments must
    come through the stream. The installments seed Spark's state store once, ahead of the payments,
    so a micro-batch never reads stored installments: it upserts the ones that changed and applies
    the deltas to the rates.
    """
    spark = payments.sparkSession
    settings = book.settings

    def unpaid_flag_sql(collected_sql: str) -> str:
        return f"if(principal_due - ({collected_sql}) > {settings.tolerance}, 1, 0)"

    def init_tables(store: TableStore) -> None:
        installments_df = installments(without_payments(book), disbursed_loans(book))
        store.clear(COLLECTIONS)
        append(store, COLLECTIONS, installments_df, INITIAL_BATCH_ID)
        initial_df = store.read(COLLECTIONS).selectExpr(
            "*", "1 AS installments", f"{unpaid_flag_sql('0')} AS unpaid"
        )
        store.clear(REPAYMENT_RATES)
        _update_repayment_rates(store, initial_df)

    def apply_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df.groupBy(*_KEY_COLS)
            .agg(*_installment_agg_exprs(), total("arrived").alias("arrived"))
            .where("is_scheduled AND arrived != 0")
        )
        is_unpaid = unpaid_flag_sql("principal_collected")
        was_unpaid = unpaid_flag_sql("principal_collected - arrived")
        delta_exprs = [
            "arrived AS principal_collected",
            f"{is_unpaid} - {was_unpaid} AS unpaid",
        ]
        with cached(updates_df):
            upsert(store, COLLECTIONS, updates_df, batch_id)
            _update_repayment_rates(
                store, updates_df.selectExpr(*_KEY_COLS, *delta_exprs)
            )

    rules = f"{due_in_window(settings)}, tolerance {settings.tolerance}"
    table_store = open_table_store(spark, location, init_tables, rules)
    schedule_df = _stream_initial_installments(table_store)
    incoming_df = payments.where(
        f"{paid_by_condition(settings.cutoff)} AND {due_in_window(settings)}"
    ).select(
        "loan_id",
        date_key("due_date").alias("due_date_id"),
        F.expr("principal_paid AS arrived"),
    )
    entry_dfs = [
        schedule_df.selectExpr("*", "true AS is_scheduled"),
        incoming_df.withColumnRenamed("arrived", "principal_collected"),
    ]
    # Installments without payments are kept in state but not emitted downstream.
    running_totals_df = (
        union_by_name(entry_dfs)
        .groupBy(*_KEY_COLS)
        .agg(
            *_installment_agg_exprs(),
            total("principal_collected").isNotNull().alias("has_payments"),
        )
        .where("is_scheduled AND has_payments")
        .drop("has_payments")
    )
    # Each micro-batch includes both new totals and its payments, so previous totals can be derived.
    return keep_current(
        union_by_name([running_totals_df, incoming_df]), table_store, apply_batch, every
    )


def read_repayment_rates(spark: SparkSession, location: Location) -> DataFrame:
    return TableStore(spark, location).read(REPAYMENT_RATES).drop("due_month")


def read_collections(spark: SparkSession, location: Location) -> DataFrame:
    """Return the principal due and collected per installment."""
    return read_current_rows(TableStore(spark, location), COLLECTIONS)


def _stream_initial_installments(store: TableStore) -> DataFrame:
    """Stream the initial batch. Unlike a directory path, a glob works after the batch is deleted."""
    ddl = ", ".join(f"{field.name} {field.type}" for field in _SCHEDULE_FIELDS)
    path_glob = f"{store.folder(COLLECTIONS, INITIAL_BATCH_ID)}/*.parquet"
    return store.spark.readStream.schema(ddl).parquet(path_glob)


def _installment_agg_exprs() -> list[Column]:
    return [
        F.max("is_scheduled").alias("is_scheduled"),
        F.max("principal_due").alias("principal_due"),
        total_or_zero("principal_collected").alias("principal_collected"),
    ]


def _update_repayment_rates(store: TableStore, deltas_df: DataFrame) -> None:
    """Add per-installment deltas to the totals per branch and month, and recompute the rates."""
    keyed_deltas_df = deltas_df.withColumns(
        {
            "branch_code": extract_branch_code(),
            "due_month": F.expr("due_date_id div 100"),
            "unpaid_installments": F.col("unpaid"),
        }
    )
    rates_df = (
        union_by_name([store.read(REPAYMENT_RATES), keyed_deltas_df])
        .groupBy(*REPAYMENT_RATES.grain)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("installments", "unpaid_installments")
            ),
            *(
                total(name).alias(name)
                for name in ("principal_due", "principal_collected")
            ),
        )
        .withColumn(
            "year_month",
            F.expr("printf('%04d-%02d', due_month div 100, due_month % 100)"),
        )
        .withColumn("repayment_rate", ratio("principal_collected", "principal_due"))
    )
    store.replace(REPAYMENT_RATES, rates_df)
