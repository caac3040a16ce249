"""Corpus-wide n-gram counts for every token, without exploding to token rows or broadcasting.

The corpus is stored as chunks of tokens. Each chunk partitions its distinct n-grams by hash and
sends them to the shards as requests, along with their local training counts. Each shard aggregates
the counts and responds with the totals, in request order. No n-grams are pruned.

When there are too many chunks for a shard's fan-in, they are grouped for tree aggregation. Each
group's shard merges its requests and forwards them to the next level. This keeps shard and message
sizes stable as the corpus grows, and bounds how often even the most frequent n-gram reaches a shard.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    chain,
    combine_chunks,
    to_list_array,
    pack_varints,
    find_run_offsets,
    to_struct_array,
    unpack_varints,
)
from loanbook.llm.corpus import Materializer
from loanbook.llm.words import LOWER_CASE, split_words, split_text_batches
from loanbook.operators.frames import union_by_name

# Sentinel hashes for the start-of-text padding and the end-of-text token.
_START, _END = np.uint64(1), np.uint64(2)

_CHUNK_SCHEMA = (
    "texts array<struct<doc_id: long, held_out: boolean, n_tokens: long>>, vocabulary binary,"
    " tokens binary, n_tokens long, train_tokens long, train_texts long"
)
_REQUEST_SCHEMA = "asker long, shard long, ngrams binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, counts binary, types long"


@dataclass(frozen=True)
class TrainingTotals:
    """Counts of texts, tokens and distinct tokens (types) in the training set."""

    texts: int
    tokens: int
    types: int


@dataclass(frozen=True)
class Chunk:
    """A batch of texts as a flat array of token hashes, with an end token after each text."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> Chunk:
        doc_ids, held_out, lengths = combine_chunks(row["texts"]).flatten().flatten()
        tokens = _unpack_hashes(row["vocabulary"])[unpack_varints(row["tokens"])]
        return cls(
            doc_ids, held_out.to_numpy(zero_copy_only=False), lengths.to_numpy(), tokens
        )

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.lengths)[:-1]

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        if order == 1:
            return self.tokens
        return chain(self.previous(self.ngrams(order - 1), _START), self.tokens)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted


@dataclass(frozen=True)
class CountedNgrams:
    """The chunk-local ID and corpus-wide training count of the n-gram ending at each token."""

    ids: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized chunks and the shard responses containing their n-gram counts."""

    chunks: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def per_chunk(
        self, func: Callable[[Chunk, list[CountedNgrams]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each chunk and its n-gram counts for each order, unigrams first."""
        orders = range(1, self.order + 1)

        def apply_with_counts(row: pa.Table, answers: pa.Table) -> pa.Table:
            chunk = Chunk.from_row(row)
            answers = answers.sort_by("shard")
            ngram_counts = []
            for order in orders:
                _, ids = np.unique(chunk.ngrams(order), return_inverse=True)
                totals = unpack_varints(
                    answers["counts"].filter(pc.equal(answers["order"], order))
                )
                ngram_counts.append(CountedNgrams(ids.astype(np.int32), totals[ids]))
            return func(chunk, ngram_counts)

        cogrouped = self.chunks.groupBy("chunk").cogroup(self.answers.groupBy("asker"))
        return cogrouped.applyInArrow(apply_with_counts, schema)


@dataclass(frozen=True)
class _ShardRouting:
    """Routing for one aggregation level: one shard per hash range and requester group (`teams`)."""

    fan_out: int
    ranges: int
    teams: int

    @classmethod
    def first(cls, num_shards: int, max_fan_out: int) -> _ShardRouting:
        depth = max(ceil(log(num_shards, max_fan_out)), 1)
        fan_out = ceil(num_shards ** (1 / depth))
        return cls(fan_out, ranges=fan_out, teams=fan_out ** (depth - 1))

    def next(self) -> _ShardRouting:
        return _ShardRouting(
            self.fan_out, self.ranges * self.fan_out, self.teams // self.fan_out
        )

    def questions(
        self, requester_id: int, group_key: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Partition sorted n-grams into requests. Responses sorted by shard align with `ngrams`."""
        hash_range = ((ngrams >> 32) * self.ranges >> 32).view(np.int64)
        offsets = find_run_offsets(hash_range)
        return pa.table(
            {
                "asker": np.full(len(offsets) - 1, requester_id),
                "shard": hash_range[offsets[:-1]] * self.teams + group_key % self.teams,
                "ngrams": to_binary_array(ngrams, offsets),
                "counts": pack_varints(counts, offsets),
            }
        )


def count_ngrams(
    texts_df: DataFrame,
    order: int,
    materialize: Materializer,
    chunk_bytes: int,
    max_fan_out: int,
) -> CountedCorpus:
    """Count n-grams in the training rows of a DataFrame with `doc_id`, `held_out` and `text`.

    Orders are counted sequentially, so only one order's shuffle data is on disk at a time.
    """
    chunks_df = materialize(
        texts_df.mapInArrow(
            partial(_make_chunks, chunk_bytes=chunk_bytes), _CHUNK_SCHEMA
        ).withColumn("chunk", F.monotonically_increasing_id())
    )
    sums = chunks_df.groupBy().sum("n_tokens", "train_tokens", "train_texts").first()
    num_tokens, train_tokens, train_texts = (total or 0 for total in sums)
    # Size the shards so that each receives at most about `chunk_bytes` of hashes.
    routing = _ShardRouting.first(8 * num_tokens // chunk_bytes + 1, max_fan_out)

    def count_order(length: int) -> DataFrame:
        requests_df = chunks_df.mapInArrow(
            partial(_build_requests, order=length, routing=routing), _REQUEST_SCHEMA
        )
        return _resolve_requests(requests_df, routing, materialize).withColumn(
            "order", F.lit(length)
        )

    responses_df = union_by_name(map(count_order, range(1, order + 1)))
    vocab_size = responses_df.where("order = 1").groupBy().sum("types").first()[0] or 0
    return CountedCorpus(
        chunks_df,
        responses_df,
        order,
        TrainingTotals(train_texts, train_tokens, vocab_size),
    )


def _resolve_requests(
    questions: DataFrame, routing: _ShardRouting, materialize: Materializer
) -> DataFrame:
    """Resolve requests to corpus-wide counts, recursing while shards hold only partial counts."""
    if routing.teams == 1:
        return materialize(
            questions.groupBy("shard").applyInArrow(_process_requests, _RESPONSE_SCHEMA)
        )
    shards = materialize(questions).groupBy("shard")
    next_routing = routing.next()

    def forward_requests(requests: pa.Table) -> pa.Table:
        shard, (ngrams, _, counts) = requests["shard"][0].as_py(), _sum_ngram_counts(
            requests
        )
        return next_routing.questions(shard, shard, ngrams, counts)

    responses_df = _resolve_requests(
        shards.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        next_routing,
        materialize,
    )
    return materialize(
        shards.cogroup(responses_df.groupBy("asker")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )
    )


def _make_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, chunk_bytes):
        words = split_words(batch["text"], LOWER_CASE)
        tokens = pa.array(
            np.insert(words.hashes(), words.bounds[1:], _END)
        ).dictionary_encode()
        lengths = words.counts + 1
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        texts = to_struct_array(
            doc_id=batch["doc_id"], held_out=batch["held_out"], n_tokens=lengths
        )
        yield pa.record_batch(
            {
                "texts": to_list_array(texts, [len(texts)]),
                "vocabulary": to_binary_array(
                    tokens.dictionary.to_numpy(), [0, len(tokens.dictionary)]
                ),
                "tokens": pack_varints(tokens.indices.to_numpy(), [0, len(tokens)]),
                "n_tokens": [len(tokens)],
                "train_tokens": [lengths[is_train].sum()],
                "train_texts": [is_train.sum()],
            }
        )


def _build_requests(
    batches: Iterable[pa.RecordBatch], order: int, routing: _ShardRouting
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        chunk = Chunk.from_row(row)
        ngrams = chunk.ngrams(order)
        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
        held_out_ngrams = ngrams[np.repeat(chunk.held_out, chunk.lengths)]
        unique_held_out, held_out_counts = np.unique(
            held_out_ngrams, return_counts=True
        )
        counts[np.searchsorted(unique_ngrams, unique_held_out)] -= held_out_counts
        requester_id = row["chunk"][0].as_py()
        requests = routing.questions(
            requester_id, zlib.crc32(b"%d" % requester_id), unique_ngrams, counts
        )
        yield from requests.to_batches()


def _process_requests(questions: pa.Table) -> pa.Table:
    _, inverse, totals = _sum_ngram_counts(questions)
    return _build_responses(questions, totals[inverse], np.count_nonzero(totals))


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, inverse, _ = _sum_ngram_counts(questions)
    totals = unpack_varints(answers.sort_by("shard")["counts"])
    return _build_responses(
        questions, totals[inverse], answers["types"].to_numpy().sum()
    )


def _sum_ngram_counts(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the requests' sorted distinct n-grams, inverse indices and summed counts."""
    ngrams, inverse = np.unique(
        _unpack_hashes(questions["ngrams"]), return_inverse=True
    )
    return (
        ngrams,
        inverse,
        np.bincount(inverse, unpack_varints(questions["counts"])).astype(np.int64),
    )


def _build_responses(
    questions: pa.Table, counts: np.ndarray, num_distinct: int
) -> pa.Table:
    """Build one response per request.

    Only the first carries the number of distinct training n-grams, to avoid double counting.
    """
    offsets = sizes_to_offsets(pc.binary_length(questions["ngrams"]).to_numpy() // 8)
    return pa.table(
        {
            "asker": questions["asker"],
            "shard": questions["shard"],
            "counts": pack_varints(counts, offsets),
            "types": np.where(np.arange(len(questions)) == 0, num_distinct, 0),
        }
    )


def _unpack_hashes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffer(packed)[0].copy().view(np.uint64)
