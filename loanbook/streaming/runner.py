"""Read streaming file sources and apply each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanbook.functions.columns import first_match
from loanbook.functions.money import MONEY
from loanbook.session import STATE_STORE_CONF
from loanbook.sources.schemas import SOURCE_SCHEMAS, normalize_codes, source_ddl
from loanbook.store import TableStore

Location = str | PathLike

# Batch ID under which a job stores its initial state.
INITIAL_BATCH_ID = -1

# One sentinel per data type: a value that never occurs in real data.
_NULL_SENTINELS = {
    "string": r"'\u0001absent'",
    "date": "DATE '+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
    MONEY: "-922337203685477.5807BD",
}


def read_source_stream(
    spark: SparkSession,
    table: str,
    folder: Location,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a source table from the Parquet files landing in `folder` and normalize its codes.

    A file with a missing column fails its batch before any of that batch is published. Spark would
    normally read the column as nulls, so each column gets a sentinel default to detect this case.
    """
    sentinels = {
        name: _NULL_SENTINELS[dtype] for name, dtype in SOURCE_SCHEMAS[table].items()
    }
    schema = StructType.fromDDL(source_ddl(table))
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    missing_col = first_match(
        (f"{name} = {value}", name) for name, value in sentinels.items()
    )
    message = F.format_string(
        f"{table}: %s is missing in %s", missing_col, "_metadata.file_path"
    )
    has_all_columns = F.assert_true(missing_col.isNull(), message).isNull()
    return normalize_codes(table, reader.parquet(fspath(folder)).where(has_all_columns))


def open_table_store(
    spark: SparkSession,
    location: Location,
    init_fn: Callable[[TableStore], None],
    rules: str = "",
) -> TableStore:
    """Open a job's table store at `location`, initializing it if needed.

    Args:
        init_fn: Creates the tables. Called on the first run only.
        rules: The settings the tables depend on. Resuming with different settings raises an error.
    """
    store = TableStore(spark, location)
    if store.notes.setdefault("rules", rules) != rules:
        raise ValueError(f"{store.location} was started with {store.notes['rules']}")
    if "last_batch" not in store.notes:
        init_fn(store)
        _publish(store, INITIAL_BATCH_ID)
    return store


def keep_current(
    stream_df: DataFrame,
    store: TableStore,
    apply_batch: Callable[[TableStore, DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query that maintains the tables from `open_table_store`.

    After a failure, Spark replays the unfinished batch. The batch ID is committed atomically with
    its rows, so a batch is never partially applied and a replay of a committed batch is skipped.

    Args:
        trigger_interval: A processing-time interval such as "5 minutes" to keep running, or None
            to process all available data and then stop.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes["last_batch"]:
            apply_batch(store, batch_df, batch_id)
            _publish(store, batch_id)
        else:
            # An upstream aggregation commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{store.location}/_progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless the session sets a state store."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _publish(store: TableStore, batch_id: int) -> None:
    store.notes["last_batch"] = batch_id
    store.publish()
