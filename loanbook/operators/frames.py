"""Helpers for creating, unioning, sizing and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of rows a task can aggregate in a few hundred megabytes, even if every row is distinct.
ROWS_PER_TASK = 500_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as those derived from settings.

    Passing the rows through Arrow embeds them in the query plan, so Spark knows their size and can
    read them without starting a Python worker.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count the rows and return a partition count that uses every core and keeps tasks small."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(rows.count() / ROWS_PER_TASK))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
