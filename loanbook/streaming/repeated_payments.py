"""Alerts for duplicate payment entries, since the mart counts every duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.money import TOTAL
from loanbook.operators.frames import estimate_num_partitions
from loanbook.sources.schemas import SOURCE_SCHEMAS
from loanbook.store import Field, Table, TableStore
from loanbook.streaming.runner import Location, keep_current, open_table_store
from loanbook.streaming.upserts import (
    BATCH_ID,
    NUM_BUCKETS,
    KEY_BUCKET,
    append,
    read_current_rows,
    read_batch_buckets,
    upsert,
)

_PAYMENT_SCHEMA = SOURCE_SCHEMAS["repayments"]

# All entries seen so far, bucketed by posting date so that duplicates share a bucket. Entries
# mostly arrive in posting order, so a lookup of a few dates skips most Parquet pages.
SEEN_PAYMENTS = Table(
    "seen_payments",
    (
        *(Field(name, dtype) for name, dtype in _PAYMENT_SCHEMA.items()),
        KEY_BUCKET,
        BATCH_ID,
    ),
    grain=tuple(_PAYMENT_SCHEMA),
    partition_by=BATCH_ID.name,
    cluster_by=(KEY_BUCKET.name,),
)

REPEATED_PAYMENTS = Table(
    "repeated_payments",
    (
        *(Field(name, dtype) for name, dtype in _PAYMENT_SCHEMA.items()),
        Field("copies", "bigint"),
        Field("excess_amount", TOTAL),
        BATCH_ID,
    ),
    grain=tuple(_PAYMENT_SCHEMA),
    partition_by=BATCH_ID.name,
)


def track_repeated_payments(
    payments_df: DataFrame, location: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains a table of exact duplicate payment entries.

    Entries with a null loan ID or posting time cannot be distinguished and are ignored. Duplicates
    count no matter how far apart they arrive, so the full history is retained. It is stored in a
    table because Spark's streaming state would grow as large as the ledger. Each micro-batch is
    compared with the buckets for its posting dates, and writes only new or changed alerts.

    Raises:
        ValueError: if `location` contains alerts but not the payment history they came from.
    """
    valid_df = payments_df.where("loan_id IS NOT NULL AND posted_at IS NOT NULL")
    store = open_table_store(payments_df.sparkSession, location, _init_tables)
    if not store.has(SEEN_PAYMENTS):
        raise ValueError(
            f"{store.location} lacks its earlier entries; start at a new location"
        )
    return keep_current(valid_df, store, _apply_batch, trigger_interval)


def read_repeated_payments(spark: SparkSession, location: Location) -> DataFrame:
    return read_current_rows(TableStore(spark, location), REPEATED_PAYMENTS)


def _init_tables(store: TableStore) -> None:
    store.clear(SEEN_PAYMENTS)
    store.clear(REPEATED_PAYMENTS)


def _apply_batch(store: TableStore, entries: DataFrame, batch_id: int) -> None:
    bucket = F.expr(f"pmod(unix_date(date(posted_at)), {NUM_BUCKETS})")
    append(store, SEEN_PAYMENTS, entries.withColumn(KEY_BUCKET.name, bucket), batch_id)
    candidates_df = read_batch_buckets(store, SEEN_PAYMENTS, batch_id)
    # Nearly all entries are unique, so partial aggregation before the shuffle would waste memory.
    alerts_df = (
        candidates_df.repartition(
            estimate_num_partitions(candidates_df), *_PAYMENT_SCHEMA
        )
        .groupBy(*_PAYMENT_SCHEMA)
        .agg(F.expr("count(*) AS copies"), F.max(BATCH_ID.name).alias("last_batch"))
        .where(f"copies > 1 AND last_batch = {batch_id}")
        .selectExpr("*", "principal_paid * (copies - 1) AS excess_amount")
    )
    upsert(store, REPEATED_PAYMENTS, alerts_df, batch_id)
