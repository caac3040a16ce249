"""Substring deduplication across documents, using prefix-partitioned suffix trees.

Corpus suffixes are partitioned by prefix into groups that fit in task memory. Each task builds a
suffix tree for its group over the actual words, not their hashes. An internal node at least one
window deep is a right-maximal repeat, and only its leaves from the earliest document are kept.

Shuffling each suffix separately would require a window of text per suffix, 50x the corpus in total.
Instead, adjacent suffixes are shuffled as one passage, keyed by their minimizer: the prefix with
the smallest hash within their window (winnowing; Schleimer, Wilkerson and Aiken, 2003). Suffixes
that match for a full window have the same minimizer, so a deep node never spans two prefixes.

The prefix length starts at a third of a window and grows to handle skew. A skewed prefix is salted
across several trees, and the windows that none of them removes are regrouped by a longer prefix. A
full-window prefix has only one deep node, which an aggregation can resolve at any scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import (
    chain,
    combine_chunks,
    to_list_array,
    segment_ids,
    ranges,
    find_run_offsets,
    sliding_reduce,
    to_struct_array,
)
from loanbook.llm.suffix_arrays import build_suffix_array
from loanbook.llm.words import PORTION_BYTES, Words, split_words, split_text_batches
from loanbook.operators.frames import union_by_name
from loanbook.operators.lookup import join_null_safe, lookup_join
from loanbook.scratch import checkpoint

_ROW_KEY = ["doc_id", "text_hash"]

# A passage is the half-open word range [`start`, `stop`) of one row.
_POSITION_SCHEMA = "doc_id long, text_hash long, start long, stop long"

# Fraction of a group that one prefix may occupy, which keeps multi-prefix groups balanced.
_PREFIX_SHARE = 1 / 8


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, group_words: int = 400_000
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller `doc_id`.

    Returns each row's `doc_id`, `n_words`, `n_removed`, the remaining words as single-spaced
    `text`, and the merged `removed` spans as zero-based word positions (`stop` is exclusive).

    Windows are matched against the original input, so a removed passage can still cause removals.
    Duplicates within a document, or across rows with the same `doc_id`, are kept. Rows with a null
    id are excluded from matching, and null text becomes an empty string. `group_words` controls the
    tree size and never affects the result. Duplicate input rows each produce an output row. Long
    texts are not truncated, other columns are ignored, and an empty corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text())
    repeated_spans = _find_repeated_spans(
        keyed_docs.where("doc_id IS NOT NULL"), window_words, group_words
    )
    return (
        join_null_safe(keyed_docs, repeated_spans, _ROW_KEY, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_words long, n_removed long, text string,"
            " removed array<struct<start: long, stop: long>>",
        )
    )


def _find_repeated_spans(docs: DataFrame, window: int, group_words: int) -> DataFrame:
    """Return the possibly overlapping `spans` to remove, omitting rows that have none."""

    def split_passages(
        passages: DataFrame, window_thirds: int, with_text: bool = True
    ) -> DataFrame:
        prefix_words = ceil(window * window_thirds / 3)
        return passages.mapInArrow(
            partial(
                _split_by_leader,
                window=window,
                prefix=prefix_words,
                with_text=with_text,
            ),
            f"{_POSITION_SCHEMA}, prefix long" + ", text string" * with_text,
        )

    with corpus.workspace(docs.sparkSession, "repeats") as materialize:
        # Most prefixes occur in only one document. Filter them out before shuffling any text.
        positions = materialize(
            split_passages(
                docs.withColumn("start", F.lit(0)), window_thirds=1, with_text=False
            )
        )
        candidates = materialize(
            _filter_shared_prefixes(positions, group_words)
            .groupBy(*_ROW_KEY)
            .agg(
                F.collect_set(F.struct("start", "stop", "prefix", "trees")).alias(
                    "passages"
                )
            )
        )
        passages = docs.join(candidates, _ROW_KEY).mapInArrow(
            _extract_passage_text,
            f"{_POSITION_SCHEMA}, prefix long, trees long, text string",
        )
        first_pass = materialize(
            _search_trees(materialize(passages), window, group_words)
        )

        passages = materialize(
            split_passages(first_pass.where("text IS NOT NULL"), window_thirds=2)
        )
        passages = materialize(_filter_shared_prefixes(passages, group_words))
        second_pass = materialize(_search_trees(passages, window, group_words))

        windows = materialize(
            split_passages(second_pass.where("text IS NOT NULL"), window_thirds=3)
        )
        resolved_spans = [
            result.where("text IS NULL") for result in (first_pass, second_pass)
        ]
        return checkpoint(
            union_by_name([*resolved_spans, _find_duplicate_windows(windows, window)])
            .groupBy(*_ROW_KEY)
            .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        )


def _filter_shared_prefixes(passages: DataFrame, group_words: int) -> DataFrame:
    """Keep passages whose prefix is in multiple documents, adding its salt count as `trees`."""
    shared_prefixes = (
        passages.groupBy("prefix")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            F.ceil(F.sum(F.expr("stop - start")) / (group_words * _PREFIX_SHARE)).alias(
                "trees"
            ),
        )
        .where("shared")
    )
    return lookup_join(passages, shared_prefixes.drop("shared"), "prefix").where(
        "trees > 0"
    )


def _search_trees(passages: DataFrame, window: int, group_words: int) -> DataFrame:
    """Return duplicate spans with null `text`, and unresolved spans with their `text`."""
    total_words = passages.agg(F.sum(F.expr("stop - start"))).first()[0] or 0
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("trees"))
    group_id = F.pmod(F.xxhash64("prefix", salt), F.lit(total_words // group_words + 1))
    return (
        passages.select(*_ROW_KEY, "start", "trees", "text", group_id.alias("group"))
        .groupBy("group")
        .applyInArrow(
            lambda table: _search_tree(table, window),
            f"{_POSITION_SCHEMA}, text string",
        )
    )


def _find_duplicate_windows(windows: DataFrame, window: int) -> DataFrame:
    """Return the single-window passages that also occur in an earlier document."""
    leaves = windows.withColumn("node", F.substring_index("text", " ", window)).drop(
        "text"
    )
    nodes = leaves.groupBy("node").agg(F.min("doc_id").alias("earliest"))
    return (
        lookup_join(leaves, nodes, "node")
        .where("earliest < doc_id")
        .select(*_ROW_KEY, "start", "stop")
    )


def _split_by_leader(
    batches: Iterable[pa.RecordBatch], window: int, prefix: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages of consecutive windows that share a minimizer."""
    # Longer prefixes produce more overlap between passages, so use smaller batches.
    batch_bytes = PORTION_BYTES * (window - prefix + 1) // window
    for batch in split_text_batches(batches, batch_bytes):
        words = split_words(batch["text"])
        minimizers = sliding_reduce(
            sliding_reduce(words.hashes(), prefix, chain),
            window - prefix + 1,
            np.minimum,
        )
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = ranges(words.bounds[:-1], window_counts)
        window_rows = segment_ids(window_counts)
        run_offsets = find_run_offsets(window_rows, minimizers[window_starts])
        row_indices = window_rows[run_offsets[:-1]]
        passage_starts = window_starts[run_offsets[:-1]]
        sizes = np.diff(run_offsets) + window - 1
        columns = _position_columns(
            batch, row_indices, passage_starts - words.bounds[row_indices], sizes
        )
        columns["prefix"] = minimizers[passage_starts].view(np.int64)
        if with_text:
            columns["text"] = _extract_phrases(
                words, passage_starts, passage_starts + sizes
            )
        yield pa.record_batch(columns)


def _extract_passage_text(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode each row's `passages` and add the text of each passage."""
    for batch in split_text_batches(batches):
        # Drop consecutive duplicate rows, which would only add redundant leaves.
        batch = batch.take(
            find_run_offsets(*(batch[name].to_numpy() for name in _ROW_KEY))[:-1]
        )
        words, passages = split_words(batch["text"]), batch["passages"].flatten()
        row_indices = pc.list_parent_indices(batch["passages"]).to_numpy()
        columns = {name: batch[name].take(row_indices) for name in _ROW_KEY}
        columns |= {
            name: passages.field(name).to_numpy() for name in passages.type.names
        }
        row_offsets = words.bounds[row_indices]
        columns["text"] = _extract_phrases(
            words, row_offsets + columns["start"], row_offsets + columns["stop"]
        )
        yield pa.record_batch(columns)


def _search_tree(passages: pa.Table, window: int) -> pa.Table:
    """Build one group's suffix tree and classify its windows as duplicate, unresolved or kept."""
    # Insert identical passages only once, labelling their leaves with the smallest `doc_id`.
    encoded = combine_chunks(passages["text"]).dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    words = split_words(encoded.dictionary)
    doc_ids = passages["doc_id"].to_numpy()
    min_doc_by_text = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(min_doc_by_text, text_indices, doc_ids)

    suffix_array = build_suffix_array(words.vocabulary()[0], words.bounds)
    min_doc_by_position = suffix_array.least_below_deep_node(
        window, np.repeat(min_doc_by_text, words.counts)
    )

    row_offsets = words.bounds[text_indices]
    window_counts = words.counts[text_indices] - window + 1
    window_starts = ranges(row_offsets, window_counts)
    window_rows = segment_ids(window_counts)
    is_duplicate = min_doc_by_position[window_starts] < doc_ids[window_rows]
    run_offsets = find_run_offsets(window_rows, is_duplicate)
    run_starts = run_offsets[:-1]
    sizes = np.diff(run_offsets) + window - 1
    # The earliest occurrence in this tree is final only if its prefix is not salted across trees.
    should_emit = is_duplicate[run_starts] | (
        passages["trees"].to_numpy()[window_rows[run_starts]] > 1
    )
    run_starts = run_starts[should_emit]
    sizes = sizes[should_emit]
    row_indices = window_rows[run_starts]
    span_starts = window_starts[run_starts]
    is_unresolved = ~is_duplicate[run_starts]
    texts = pc.if_else(
        is_unresolved,
        _extract_phrases(words, span_starts, span_starts + sizes * is_unresolved),
        None,
    )
    return pa.table(
        {
            **_position_columns(
                passages, row_indices, span_starts - row_offsets[row_indices], sizes
            ),
            "text": texts,
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, spans = split_words(batch["text"]), batch["spans"].flatten()
        row_offsets = words.bounds[
            segment_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
        ]
        starts, stops = (
            row_offsets + spans.field(name).to_numpy() for name in ("start", "stop")
        )
        max_stops = np.zeros(len(words.starts), np.int64)
        np.maximum.at(max_stops, starts, stops)
        is_removed = np.maximum.accumulate(max_stops) > np.arange(len(max_stops))

        word_rows = segment_ids(words.counts)
        remaining_words = words.only(~is_removed)
        run_offsets = find_run_offsets(word_rows, is_removed)
        starts, stops = (
            offsets[is_removed[run_offsets[:-1]]]
            for offsets in (run_offsets[:-1], run_offsets[1:])
        )
        row_offsets = words.bounds[word_rows[starts]]
        merged_spans = to_struct_array(
            start=starts - row_offsets, stop=stops - row_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - remaining_words.counts,
                "text": _extract_phrases(
                    remaining_words,
                    remaining_words.bounds[:-1],
                    remaining_words.bounds[1:],
                ),
                "removed": to_list_array(
                    merged_spans, np.bincount(word_rows[starts], minlength=len(batch))
                ),
            }
        )


def _position_columns(
    passages: pa.RecordBatch | pa.Table,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
) -> dict:
    """Build the row key and document-relative `start` and `stop` columns for spans of passages."""
    starts = passages["start"].to_numpy()[row_indices] + offsets
    columns = {name: passages[name].take(row_indices) for name in _ROW_KEY}
    return {**columns, "start": starts, "stop": starts + sizes}


def _extract_phrases(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array(words.phrases(starts, stops), pa.binary()).view(pa.string())
