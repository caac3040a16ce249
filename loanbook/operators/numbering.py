"""Row numbers and running sums that avoid sorting a whole table or group in a single task.

Rows are split into ordered buckets. Each bucket is counted or summed independently and then offset
by the total of the preceding buckets, so only one value per bucket has to be combined. The number
of buckets scales with the cluster size rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.frames import create_local_df
from loanbook.operators.lookup import join_null_safe
from loanbook.scratch import checkpoint

_BUCKETS_PER_PARTITION = 8

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def add_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys starting at `after` + 1. `df` is read twice.

    Rows are numbered in order of their natural key's hash, and each bucket is a hash range. Buckets
    are therefore balanced, and the same keys get the same ids regardless of cluster size.
    """
    bucket_bits = (_get_shuffle_partitions(df) * _BUCKETS_PER_PARTITION).bit_length()
    key_hash = F.xxhash64(*natural_key)
    bucketed_df = df.withColumn("_bucket", F.shiftright(key_hash, 64 - bucket_bits))
    return _apply_bucket_offsets(
        bucketed_df, _row_number_in_bucket(key_hash, *natural_key), id_col, after
    )


def checkpoint_with_ids(
    df: DataFrame, natural_key: Sequence[str], id_col: str, only: str = "true"
) -> DataFrame:
    """Checkpoint `df` and assign consecutive ids from 1 in partition order.

    Use this for tables too large to shuffle just to assign ids: the output of a join on the first
    key column is not reshuffled. That column must not be skewed. Ids are deterministic for the same
    rows and the same number of shuffle partitions. Rows that fail the SQL condition `only` get a
    null id and leave no gap in the sequence.
    """
    sorted_df = checkpoint(
        df.repartition(_get_shuffle_partitions(df), natural_key[0])
        .sortWithinPartitions(~F.expr(only), *natural_key)
        .withColumn(id_col, F.monotonically_increasing_id())
    )
    bucketed_df = sorted_df.withColumn("_bucket", F.shiftright(id_col, _ROW_BITS))
    position = F.when(F.expr(only), F.col(id_col) % (1 << _ROW_BITS) + 1)
    return _apply_bucket_offsets(bucketed_df, position, id_col, only=only)


def add_rank_by_code(df: DataFrame, code_col: str, rank_col: str) -> DataFrame:
    """Add a 1-based rank ordered by a unique ASCII code. `df` is read twice.

    Codes are bucketed by their first two characters, so there are at most 128 ** 2 buckets.
    """
    bucketed_df = df.withColumn("_bucket", F.substring(code_col, 1, 2))
    return _apply_bucket_offsets(bucketed_df, _row_number_in_bucket(code_col), rank_col)


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each non-null amount within its group, including the current row.

    `order_by` must be unique within a group. Range partitioning spreads a large group over as many
    buckets as needed. The range boundaries are sampled, so a checkpoint keeps them stable.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    bucketed_df = checkpoint(
        partitioned_df.withColumn("_bucket", F.spark_partition_id())
    )
    keys = [*group_cols, "_bucket"]
    start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(start, -1)
    )
    # Only one group can span each bucket boundary, so this has at most one row per bucket and is
    # safe to broadcast.
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys, *(F.sum(name).over(offset_window).alias(name) for name in amounts)
        )
        .dropna(subset=list(amounts))
    )
    sum_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )
    sums = {
        name: F.zeroifnull(name) + F.sum(col).over(sum_window)
        for name, col in amounts.items()
    }
    joined_df = join_null_safe(bucketed_df, F.broadcast(offsets_df), keys, "left")
    return joined_df.withColumns(sums).drop("_bucket")


def _apply_bucket_offsets(
    bucketed_df: DataFrame,
    position: Column,
    output_col: str,
    after: int = 0,
    only: str = "true",
) -> DataFrame:
    """Offset each row's `position` in its `_bucket` by the row count of all preceding buckets."""
    sizes = dict(
        sorted(bucketed_df.groupBy("_bucket").agg(F.count_if(F.expr(only))).collect())
    )
    offsets_df = create_local_df(
        bucketed_df.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=after)),
        f"_bucket {dict(bucketed_df.dtypes)['_bucket']}, _offset bigint",
    )
    return (
        bucketed_df.withColumn(output_col, position)
        .join(F.broadcast(offsets_df), "_bucket")
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_bucket", "_offset")
    )


def _row_number_in_bucket(*order_by: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
