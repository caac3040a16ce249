"""Merge-on-read upserts for tables whose updates are spread across the whole key space.

Rewriting such a table for every micro-batch would cost as much as a full rebuild. Instead, each
batch writes its changed rows to a new partition, and reads take the latest row per key. The table
must be partitioned by a `batch_id` field. Append-only tables use the same layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.frames import union_by_name
from loanbook.store import Field, Table, TableStore

BATCH_ID = Field("batch_id", "bigint")

# Hash bucket of the key. Tables that support key lookups include this field and are sorted by it.
KEY_BUCKET = Field("key_bucket", "int")
NUM_BUCKETS = 1024

# Once a table has this many batch partitions, the most recent ones are compacted into one.
MAX_BATCHES = 24


def upsert(store: TableStore, table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write `rows`, which must be unique per key, superseding earlier rows with the same keys."""
    updates_df = _add_metadata_columns(table, rows, batch_id)
    if len(store.partitions(table)) < MAX_BATCHES:
        store.replace(table, updates_df, [batch_id])
    else:
        batch_ids = _select_batches_to_compact(store.read(table))
        compacted_df = _get_latest_records(
            table, union_by_name([store.read(table, batch_ids), updates_df])
        )
        store.replace(
            table,
            _add_metadata_columns(table, compacted_df, batch_id),
            [*batch_ids, batch_id],
        )


def append(store: TableStore, table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append `rows` as a new partition. Earlier rows are never compacted into this batch."""
    if len(store.partitions(table)) >= MAX_BATCHES:
        batch_ids = _select_batches_to_compact(store.read(table), at_least=2)
        compacted_df = store.read(table, batch_ids).withColumn(
            BATCH_ID.name, F.lit(batch_ids[-1])
        )
        store.replace(table, compacted_df, batch_ids)
    store.add_partition(table, rows, batch_id)


def read_batch_buckets(store: TableStore, table: Table, batch_id: int) -> DataFrame:
    """Read a stored batch's rows and all other rows that share a `KEY_BUCKET` with them."""
    buckets = store.read(table, [batch_id]).select(KEY_BUCKET.name).distinct().collect()
    return store.read(table).where(
        _build_bucket_predicate(sorted(bucket for (bucket,) in buckets))
    )


def read_current_rows(
    store: TableStore, table: Table, keys: DataFrame | None = None
) -> DataFrame:
    """Read the latest row per key. Filtering by `keys` requires clustering by `KEY_BUCKET`."""
    df = store.read(table)
    if keys is not None:
        buckets = sorted(
            bucket for (bucket,) in keys.select(_bucket(table)).distinct().collect()
        )
        df = df.where(_build_bucket_predicate(buckets)).join(
            keys, list(table.grain), "left_semi"
        )
    return _get_latest_records(table, df)


def _select_batches_to_compact(stored: DataFrame, at_least: int = 1) -> list[int]:
    """Return the IDs of the batches to compact.

    Leading batches with more than twice the rows of all later batches combined are skipped. A large
    batch is therefore rewritten only after half as many new rows have arrived, so compaction cost
    scales with incoming data rather than table size.
    """
    sizes = sorted(stored.groupBy(BATCH_ID.name).count().collect())
    while len(sizes) > at_least and sizes[0][1] > 2 * sum(
        row_count for _, row_count in sizes[1:]
    ):
        del sizes[0]
    return [batch_id for batch_id, _ in sizes]


def _add_metadata_columns(table: Table, rows: DataFrame, batch_id: int) -> DataFrame:
    batch_id_col = F.lit(batch_id).cast(BATCH_ID.type)
    return rows.withColumns(
        {BATCH_ID.name: batch_id_col, KEY_BUCKET.name: _bucket(table)}
    )


def _bucket(table: Table) -> Column:
    return F.pmod(F.xxhash64(*table.grain), F.lit(NUM_BUCKETS))


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a balanced OR tree of ranges. Unlike a long `IN` list, it lets Parquet skip pages."""
    if not buckets:
        return "false"
    if buckets[-1] - buckets[0] == len(buckets) - 1:
        return f"{KEY_BUCKET.name} BETWEEN {buckets[0]} AND {buckets[-1]}"
    mid = len(buckets) // 2
    return f"({_build_bucket_predicate(buckets[:mid])} OR {_build_bucket_predicate(buckets[mid:])})"


def _get_latest_records(table: Table, rows: DataFrame) -> DataFrame:
    excluded_cols = (*table.grain, BATCH_ID.name, KEY_BUCKET.name)
    value_cols = ", ".join(name for name in table.columns if name not in excluded_cols)
    latest_values = F.expr(f"max_by(struct({value_cols}), {BATCH_ID.name}) AS newest")
    return (
        rows.groupBy(*table.grain).agg(latest_values).select(*table.grain, "newest.*")
    )
