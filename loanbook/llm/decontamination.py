"""Detect benchmark contamination in documents using approximate word-level matching.

Each item is indexed by its bit-sampled CGK keys (see `edit_distance`). A window of the same length
slides over each document, one word at a time. An item that shares a key with a window becomes a
candidate and is verified by exact edit distance.

Embedding a window is expensive, so windows that cannot match are pruned first. An edit changes at
most two bigrams, so a window with too few bigrams from items of its length can safely be skipped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import chain, combine_chunks, ranges, find_run_offsets, mix64
from loanbook.llm.edit_distance import CgkHash, calibrate_hash, substring_distance
from loanbook.llm.words import LOWER_CASE, split_words
from loanbook.operators.frames import union_by_name
from loanbook.operators.lookup import lookup_join

# CGK random walks diverge on long inputs, so longer items are indexed in chunks. At least one chunk
# of a match is within the edit rate, and a hit on it triggers verification of the whole item.
_MAX_WINDOW = 64

_PAIR_BITS = 20

_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

_MATCHES_SCHEMA = "array<struct<edit_distance: long, item_id: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("edit_distance", pa.int64()), ("item_id", pa.int64())])
)


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a benchmark item. Words are lowercased alphanumeric sequences.

    Attributes:
        max_edit_rate: maximum word insertions, deletions and substitutions per word of the item.
        recall: minimum probability of finding a match with that many edits, either evenly spaced
            and of one type or randomly mixed. Exact matches are always found, and matches above
            the edit limit are never reported.
        min_item_words: minimum item length. Shorter items, including null and empty ones, are
            skipped because they would match by chance.
        index_chars: characters of item text per broadcast index, at about 40 bytes per character.
            A larger benchmark requires multiple passes over the corpus.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_item_words: int = 5
    index_chars: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate <= 0.3
            and 0 < self.recall < 1
            and self.min_item_words > 1
        ):
            raise ValueError(
                "needs 0 <= max_edit_rate <= 0.3, 0 < recall < 1, min_item_words > 1"
            )

    def max_edits(self, num_words: int) -> int:
        return int(num_words * self.max_edit_rate + 1e-9)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the benchmark `matches` for each input row.

    `benchmark` has an integer `item_id` and a `text` column. `matches` lists the distinct
    (`edit_distance`, `item_id`) pairs in ascending order; items without an id are reported with a
    null `item_id`. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Duplicate rows are preserved, long texts are not truncated, other columns are ignored, and an
    empty corpus returns no rows.
    """
    result = _with_matches(
        docs.select(corpus.doc_id(), "text"), benchmark, rules, "matches"
    )
    return result.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    tmp_col = corpus.temp_column_name()
    return (
        _with_matches(docs, benchmark, rules, tmp_col)
        .where(F.size(tmp_col) == 0)
        .drop(tmp_col)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, name: str
) -> DataFrame:
    """Add a column `name` with each document's benchmark matches.

    If the benchmark fits in one index, the corpus is not shuffled. Otherwise each pass emits only
    its hits, which are joined back in a single join. The `text` column is pruned from that join
    unless the caller selects it.
    """
    items = benchmark.select(F.col("item_id").cast("long"), corpus.text()).distinct()
    num_shards = ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / rules.index_chars
    )

    def search_shard(shard_id: int) -> Column:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        match_fn = partial(
            _find_matches, index=_build_index(shard.toArrow(), rules), rules=rules
        )
        return corpus.apply_text_udf(
            corpus.broadcast(docs.sparkSession, match_fn), _MATCHES_SCHEMA
        )

    if num_shards == 1:
        return docs.withColumn(name, F.sort_array(search_shard(0)))
    join_key = corpus.temp_column_name()
    keyed = docs.withColumn(join_key, corpus.row_key())
    hits = union_by_name(
        keyed.select(join_key, F.explode(search_shard(i)).alias(name))
        for i in range(num_shards)
    )
    hits_by_key = hits.groupBy(join_key).agg(
        F.sort_array(F.collect_set(name)).alias(name)
    )
    matches = F.coalesce(name, F.array().cast(_MATCHES_SCHEMA))
    return (
        lookup_join(keyed, hits_by_key, join_key)
        .withColumn(name, matches)
        .drop(join_key)
    )


@dataclass(frozen=True)
class _KeyTable:
    """Sorted hash keys of all items and chunks of one length, with their start offsets."""

    family: CgkHash
    keys: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Concatenated word hashes of the benchmark items, with one key table per window length.

    `pair_lengths` maps a bigram hash to a bitmask of the window lengths whose items contain it.
    """

    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    tables: dict[int, _KeyTable]
    pair_lengths: np.ndarray


def _build_index(items: pa.Table, rules: MatchRules) -> _BenchmarkIndex:
    words, offsets = _hash_words(combine_chunks(items["text"]))
    starts_by_length = defaultdict(list)
    for start, size in zip(offsets.tolist(), np.diff(offsets).tolist()):
        if size >= rules.min_item_words:
            num_chunks = ceil(size / _MAX_WINDOW)
            chunk_offsets = [
                start + size * i // num_chunks for i in range(num_chunks + 1)
            ]
            for chunk_start, chunk_stop in zip(chunk_offsets, chunk_offsets[1:]):
                starts_by_length[chunk_stop - chunk_start].append(chunk_start)

    bigrams, tables = _hash_word_pairs(words), {}
    length_masks = np.zeros(1 << _PAIR_BITS, np.uint64)
    for length, chunk_starts in starts_by_length.items():
        starts = np.array(chunk_starts)
        length_masks[bigrams[starts[:, None] + np.arange(length - 1)]] |= np.uint64(
            1 << length - 1
        )
        family = calibrate_hash(
            length, rules.max_edits(length), rules.recall, rules.seed
        )
        keys = np.vstack(
            [
                family.keys(words, block, block + length)
                for block in _split_into_blocks(starts, family)
            ]
        )
        chunk_ids = np.nonzero(keys)[0]
        keys = keys[keys != 0]
        order = np.argsort(keys)
        tables[length] = _KeyTable(
            family, keys[order], starts[chunk_ids[order]].astype(np.int32)
        )
    return _BenchmarkIndex(
        items["item_id"].to_pylist(), words, offsets, tables, length_masks
    )


def _find_matches(
    texts: pa.Array, index: _BenchmarkIndex, rules: MatchRules
) -> pa.Array:
    words, offsets = _pad_texts(*_hash_words(texts), rules.max_edits(_MAX_WINDOW))
    # Map each (text, item) pair to the word offsets where a match could start.
    candidates = defaultdict(set)
    for windows, chunks in _find_candidate_pairs(words, offsets, index, rules):
        row = _find_segment_ids(offsets, windows)
        item = _find_segment_ids(index.bounds, chunks)
        starts = windows - (chunks - index.bounds[item])
        for *pair, start in zip(row.tolist(), item.tolist(), starts.tolist()):
            candidates[tuple(pair)].add(start)

    matches = [set() for _ in range(len(texts))]
    for (row, item), starts in candidates.items():
        pattern = index.words[index.bounds[item] : index.bounds[item + 1]].tolist()
        max_edits = rules.max_edits(len(pattern))
        text = words[offsets[row] : offsets[row + 1]]
        distance = _min_distance_near(
            pattern, text, np.sort(list(starts)) - offsets[row], max_edits
        )
        if distance <= max_edits:
            matches[row].add((distance, index.item_ids[item]))
    return pa.array([list(row_matches) for row_matches in matches], _MATCHES_ARROW_TYPE)


def _min_distance_near(
    pattern: list[int], text: np.ndarray, starts: np.ndarray, max_edits: int
) -> int:
    """Return the exact edit distance of the best match for `pattern` near any of `starts`."""
    # A colliding window may only partly overlap the matching chunk, and edits shift the rest.
    margin = min(len(pattern), _MAX_WINDOW) + max_edits
    regions = (
        text[max(cluster[0] - margin, 0) : cluster[-1] + len(pattern) + margin]
        for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > margin) + 1)
    )
    return min(substring_distance(pattern, region.tolist()) for region in regions)


def _find_candidate_pairs(
    words: np.ndarray, offsets: np.ndarray, index: _BenchmarkIndex, rules: MatchRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets of windows and of the indexed chunks they share a hash key with."""
    length_masks = index.pair_lengths[_hash_word_pairs(words)]
    indexed_positions = np.flatnonzero(length_masks)
    length_masks = length_masks[indexed_positions]
    for length, table in index.tables.items():
        positions = indexed_positions[length_masks & np.uint64(1 << length - 1) != 0]
        candidates = _find_candidate_windows(
            positions, length - 1 - 2 * rules.max_edits(length), length
        )
        for starts in _split_into_blocks(candidates, table.family):
            stops = np.minimum(
                starts + length, offsets[_find_segment_ids(offsets, starts) + 1]
            )
            keys = table.family.keys(words, starts, stops)
            left = np.searchsorted(table.keys, keys)
            is_hit = table.keys.take(left, mode="clip") == keys
            counts = np.searchsorted(table.keys, keys[is_hit], "right") - left[is_hit]
            windows = np.repeat(starts[np.nonzero(is_hit)[0]], counts)
            chunks = table.starts[ranges(left[is_hit], counts)]
            run_starts = find_run_offsets(windows, chunks)[:-1]
            yield windows[run_starts], chunks[run_starts]


def _find_candidate_windows(
    positions: np.ndarray, min_bigrams: int, length: int
) -> np.ndarray:
    """Return starts of `length`-word windows with at least `min_bigrams` bigrams at `positions`."""
    earliest = np.maximum(positions[min_bigrams - 1 :] + 2 - length, 0)
    latest = positions[: len(earliest)]
    earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    return ranges(earliest, latest - earliest + 1)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    words = split_words(pc.utf8_lower(cleaned), _ALPHANUMERIC)
    return words.hashes(), words.bounds


def _pad_texts(
    words: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad texts with non-matching words so a window can end on a short match at the start."""
    padding = np.tile(
        mix64(np.arange(1, pad_width + 1, dtype=np.uint64)), len(offsets) - 1
    )
    padded = np.insert(words, np.repeat(offsets[:-1], pad_width), padding)
    return padded, offsets + pad_width * np.arange(len(offsets))


def _hash_word_pairs(words: np.ndarray) -> np.ndarray:
    return (chain(words[:-1], words[1:]) >> 64 - _PAIR_BITS).view(np.int64)


def _split_into_blocks(starts: np.ndarray, family: CgkHash) -> Iterator[np.ndarray]:
    size = family.block_size
    return (starts[offset : offset + size] for offset in range(0, len(starts), size))


def _find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1
