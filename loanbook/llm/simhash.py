"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most `d` bits differ in at most `d` blocks. Candidate pairs are
found by joining on each combination of all but `d` blocks, then verified by Hamming distance
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are
deduplicated first, so only distinct values are joined and clustered.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import segment_ids, ranges
from loanbook.llm.components import connected_components
from loanbook.llm.words import LOWER_CASE, split_words
from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint

_SEED = 42

# Number of blocks per join key. At distance 2 that is 3 of 5 blocks, or 38 bits, so unrelated
# fingerprints rarely collide even among tens of billions.
_KEY_BLOCKS = 3

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of the `text` column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles, counting
    duplicates, after lowercasing A-Z. A text shorter than `shingle_words` forms a single shingle,
    and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return corpus.apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint`, `group` and `component_id`.

    A group is a connected component of the graph linking fingerprints at most `max_distance` bits
    apart. `group` is a representative fingerprint, and `component_id` is the group's smallest
    `doc_id`, or null if all its ids are null. Null texts and texts without words are grouped as
    duplicates, as are identical rows. Tied fingerprint bits are 0. Long texts are not truncated,
    other columns are ignored, and an empty corpus returns no rows.
    """
    fingerprint = simhash(shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint(
        docs.select(corpus.doc_id(), corpus.text_hash(), fingerprint)
    )
    distinct = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )
    members = distinct.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS group")
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        doc_fingerprints, lookup_join(members, component_ids, "group"), "fingerprint"
    ).select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest `doc_id` (nulls last).

    Ties on id are broken by text hash, and identical rows are deduplicated. All columns pass
    through unchanged.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    representatives = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    key_col = corpus.temp_column_name()
    row_num_col = corpus.temp_column_name()
    # Spark also drops duplicate rows before the shuffle, and the join reuses that shuffle.
    return (
        docs.withColumn(key_col, corpus.row_key())
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .where(F.col(row_num_col) == 1)
        .join(
            representatives.select(corpus.row_key(F.col("text_hash")).alias(key_col)),
            key_col,
        )
        .drop(key_col, row_num_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Return edges connecting every two distinct `fingerprint` values within `max_distance` bits.

    Buckets of up to `max_bucket_size` fingerprints are self-joined. Fingerprints in larger buckets,
    such as those from a big cluster of near-duplicates, are connected through midpoints instead.
    This is still exact, and scales linearly with the size of the cluster.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")
    bucket_keys = ["key", "mask"]
    keyed = fingerprints.select(
        "fingerprint",
        F.explode(_long_array_literal(_build_key_masks(max_distance))).alias("mask"),
    ).withColumn("key", F.expr("fingerprint & mask"))
    bucket_sizes = (
        keyed.groupBy(*bucket_keys).agg(F.count("*").alias("size")).where("size > 1")
    )
    candidates = checkpoint(
        lookup_join(keyed, bucket_sizes, *bucket_keys).where("size > 1")
    )

    small_buckets = candidates.where(F.col("size") <= max_bucket_size)
    verified_edges = (
        small_buckets.join(
            small_buckets.selectExpr(*bucket_keys, "fingerprint AS other"), bucket_keys
        )
        .where(
            f"fingerprint > other AND bit_count(fingerprint ^ other) <= {max_distance}"
        )
        .select("fingerprint", "other")
    )
    skewed_fingerprints = (
        candidates.where(F.col("size") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return verified_edges.union(
        _find_edges_via_midpoints(skewed_fingerprints, max_distance)
    )


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints that share a Hamming-space midpoint to one hub fingerprint near it."""
    hub_radius = max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance - hub_radius + 1)
        for bits in combinations(range(64), radius)
    ]
    midpoints = fingerprints.select(
        "fingerprint", F.explode(_long_array_literal(flip_masks)).alias("flip")
    ).withColumn("midpoint", F.expr("fingerprint ^ flip"))
    hubs = (
        midpoints.where(F.bit_count("flip") <= hub_radius)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("other"))
    )
    return (
        midpoints.join(hubs, "midpoint")
        .where("fingerprint != other")
        .select("fingerprint", "other")
    )


def _build_key_masks(max_distance: int) -> list[int]:
    num_blocks = max_distance + _KEY_BLOCKS
    block_masks = [
        (1 << 64 * (n + 1) // num_blocks) - (1 << 64 * n // num_blocks)
        for n in range(num_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(block_masks, _KEY_BLOCKS)]


def _long_array_literal(bit_patterns: list[int]) -> Column:
    signed = np.array(bit_patterns, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    text_idx = segment_ids(shingle_counts)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[1:][text_idx])
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(shingle, _SEED) for shingle in shingles), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
