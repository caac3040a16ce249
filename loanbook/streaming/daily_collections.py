"""Track cash collected per day and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.codes import extract_branch_code
from loanbook.functions.money import TOTAL, total_or_zero
from loanbook.operators.frames import cached, union_by_name
from loanbook.sources.schemas import SOURCE_SCHEMAS
from loanbook.store import Field, Table, TableStore
from loanbook.streaming.runner import Location, keep_current, open_table_store
from loanbook.streaming.upserts import BATCH_ID

DAILY_COLLECTIONS = Table(
    "daily_collections",
    (
        Field("paid_date", "date"),
        Field("branch_code"),
        Field("payments", "bigint"),
        Field("reversals", "bigint"),
        Field("late_postings", "bigint"),
        Field("principal_paid", TOTAL),
    ),
    grain=("paid_date", "branch_code"),
    partition_by="paid_year",
    partition_sql="year(paid_date)",
)

UNDATED_PAYMENTS = Table(
    "undated_payments",
    (
        *(Field(name, dtype) for name, dtype in SOURCE_SCHEMAS["repayments"].items()),
        BATCH_ID,
    ),
    grain=(),
    partition_by="batch_range",
    partition_sql="batch_id div 100",
)


def track_daily_collections(
    payments: DataFrame, location: Location, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily totals, attributing late postings to their payment date.

    Payments with a null `paid_date` are quarantined in a separate table.
    """
    table_store = open_table_store(payments.sparkSession, location, _init_tables)
    return keep_current(payments, table_store, _apply_batch, every)


def read_daily_collections(spark: SparkSession, location: Location) -> DataFrame:
    return TableStore(spark, location).read(DAILY_COLLECTIONS)


def _init_tables(store: TableStore) -> None:
    store.clear(DAILY_COLLECTIONS)
    store.clear(UNDATED_PAYMENTS)


def _apply_batch(store: TableStore, payments: DataFrame, batch_id: int) -> None:
    undated_df = payments.where("paid_date IS NULL").withColumn(
        BATCH_ID.name, F.lit(batch_id)
    )
    store.merge(
        UNDATED_PAYMENTS,
        undated_df,
        lambda stored, arrived: union_by_name([stored, arrived]),
    )
    totals_df = (
        payments.where("paid_date IS NOT NULL")
        .groupBy("paid_date", extract_branch_code().alias("branch_code"))
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("count_if(principal_paid < 0) AS reversals"),
            F.expr("count_if(date(posted_at) > paid_date) AS late_postings"),
            total_or_zero("principal_paid").alias("principal_paid"),
        )
    )
    with cached(totals_df):
        store.merge(DAILY_COLLECTIONS, totals_df, _merge_totals)


def _merge_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    grain = DAILY_COLLECTIONS.grain
    sum_exprs = (
        F.sum(name).alias(name) for name in stored.columns if name not in grain
    )
    return union_by_name([stored, arrived]).groupBy(*grain).agg(*sum_exprs)
