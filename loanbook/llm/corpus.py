"""Shared Spark helpers for corpus operators: columns, batched text UDFs and intermediate tables."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.arrays import slice_by_size
from loanbook.llm.words import PORTION_BYTES
from loanbook.scratch import new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate rows can be megabytes each, so use small row groups and check size from the first row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_hash() -> Column:
    """Hash the text. With `doc_id`, this identifies a row even if ids are null or duplicated."""
    return F.xxhash64(text()).alias("text_hash")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(hash_col: Column | None = None) -> Column:
    """Build a non-null join key from `doc_id` and the text hash. Duplicate rows share a key."""
    return F.concat_ws(":", doc_id(), text_hash() if hash_col is None else hash_col)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    portion_bytes: int = PORTION_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to `text` and any `extra_cols`, in size-limited batches."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = slice_by_size(pc.binary_length(columns[0]).to_numpy(), portion_bytes)
        return pa.concat_arrays(
            [func(*(column[batch] for column in columns)) for batch in batches]
        )

    return F.arrow_udf(apply_in_batches, return_type)(text(), *extra_cols)


def broadcast(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast a function and its model to executors, unpickling them once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(func)})

    def wrapper(*args):
        # Workers cache a broadcast value across tasks.
        cache = broadcast_var.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache.pop("pickled"))
        return cache["loaded"](*args)

    return wrapper


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in the shared scratch directory.

    A materialized result survives executor loss and no longer needs its shuffle files. These are
    cleaned up immediately, so a job needs disk space for its largest step rather than for all
    steps combined. Tables are written to a new directory that is deleted when the context exits.
    """
    scratch_dir = new_scratch_path(spark, purpose)

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        prev_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**_TABLE_OPTIONS).parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, prev_conf)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
