"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bitmap size for `prefilter_by_keys`. With ten million keys it still drops 75% of non-matches.
_BITMAP_BITS = 1 << 25


def lookup_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join `lookup_df`, which must have one row per key. Unmatched rows get nulls.

    Spark broadcasts `lookup_df` if it is small, and otherwise splits skewed partitions at run time.
    Skew handling only applies to a join fed directly by two shuffles, and a table that was just
    grouped by the key would skip its shuffle. The redundant extra join key forces one.
    """
    hash_col = f"_route_{uuid.uuid4().hex}"
    hash_expr = f"hash(string({keys[0]})) AS {hash_col}"
    return (
        df.selectExpr("*", hash_expr)
        .join(lookup_df.selectExpr("*", hash_expr), [*keys, hash_col], "left")
        .drop(hash_col)
    )


def nullify_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Null out `key` values missing from `parent_df` (one row per key). No rows are dropped."""
    parent_keys_df = parent_df.selectExpr(key, f"{key} AS _known")
    return (
        lookup_join(df, parent_keys_df, key).drop(key).withColumnRenamed("_known", key)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, unless: str
) -> DataFrame:
    """Drop most rows whose `key` is not in `keys_df`, without shuffling `df`.

    Rows with the same key are kept or dropped together, except that rows matching the SQL condition
    `unless` are always kept. Only a bounded-size bitmap of the key hashes is broadcast.
    """
    position = f"pmod(xxhash64({key}), {_BITMAP_BITS})"
    word = f"{position} div 64"
    bit = f"shiftleft(1L, int({position} % 64))"
    bitmap_df = keys_df.groupBy(F.expr(f"{word} AS _word")).agg(
        F.expr(f"bit_or({bit}) AS _bits")
    )
    return (
        df.selectExpr("*", f"if({unless}, NULL, {word}) AS _word")
        .join(F.broadcast(bitmap_df), "_word", "left")
        .where(f"_word IS NULL OR (_bits & {bit}) != 0")
        .drop("_word", "_bits")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Left or inner join on `keys` using null-safe equality, so null keys match each other."""
    renames = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in renames.items()
    )
    joined_df = left.join(right.withColumnsRenamed(renames), F.expr(condition), how)
    return joined_df.drop(*renames.values())
