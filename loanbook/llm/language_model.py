"""Text scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The weights are bucketed by the longest context seen in
training and the base-2 logarithm of that context's count.

The weights are fitted by expectation-maximisation (EM) on leave-one-out counts: each training text
is in turn removed from the counts and predicted from all the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import segment_ids
from loanbook.llm.ngram_counts import Chunk, CountedNgrams, TrainingTotals, count_ngrams
from loanbook.scratch import checkpoint

_BUCKETS_PER_ORDER = 64

# Leave-one-out tokens are aggregated into cells, keyed by bucket and by each estimate quantised to
# one byte in log2 steps of 0.5. A cell is represented by the mean of its tokens' estimates. Cells
# are collected to the driver, and their number is polylogarithmic in the corpus size.
_LEVELS_PER_OCTAVE = 2
_LEVEL_OF_ZERO = 255

_EM_ROUNDS, _EM_TOLERANCE = 200, 1e-4

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    chunk_bytes: int = 4 << 20,
    max_fan_out: int = 16_384,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, and score all rows.

    To rank a corpus by similarity to a reference corpus, union the two and hold out the first.
    Tokens are ASCII-lowercased words plus an end token; a null or empty text has only the end
    token. Rows are not deduplicated. `chunk_bytes` sets the chunk size, and `max_fan_out` limits
    how many peers a chunk or shard exchanges counts with. Neither affects the results.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), the corpus-wide
    `train_tokens`, `score` (the text's log10 probability) and `perplexity`. `base_score` is the
    score under an add-one unigram baseline. Out-of-vocabulary tokens share one extra vocabulary
    entry, so both scores are 0 without training data. Long texts are not truncated, other columns
    are ignored, and an empty corpus returns no rows.
    """
    if not 1 <= order <= 3:
        raise ValueError("order must be 1, 2 or 3")
    texts_df = docs.select(
        corpus.doc_id(), held_out.eqNullSafe(True).alias("held_out"), corpus.text()
    )
    with corpus.workspace(docs.sparkSession, "ngrams") as materialize:
        counted_corpus = count_ngrams(
            texts_df, order, materialize, chunk_bytes, max_fan_out
        )
        totals = counted_corpus.totals
        sum_fields = ", ".join(f"sum_{length} double" for length in range(1, order + 1))
        partials_df = counted_corpus.per_chunk(
            partial(_count_leave_one_out_cells, totals=totals),
            f"cell long, tokens long, {sum_fields}",
        )
        cells_df = materialize(
            partials_df.groupBy("cell")
            .sum(*partials_df.columns[1:])
            .toDF(*partials_df.columns)
        )
        weights = _fit_weights_from_cells(
            cells_df.toArrow().sort_by("cell"), order, totals
        )
        scores_df = counted_corpus.per_chunk(
            partial(_score_chunk, totals=totals, weights=weights), _SCORES_SCHEMA
        )
        return checkpoint(
            scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


def fit_interpolation_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    counts: np.ndarray,
    active_mask: np.ndarray,
) -> np.ndarray:
    """Fit mixture weights per component and bucket to the event counts using EM.

    `estimates` holds each component's probability of each event. Every component enabled in
    `active_mask` gets a pseudocount of 1, which keeps its weight positive in sparse buckets.
    """
    weights = active_mask / active_mask.sum(axis=0)
    for _ in range(_EM_ROUNDS):
        joint = weights[:, buckets] * estimates
        soft_counts = joint * (counts / joint.sum(axis=0))
        expected = active_mask + np.array(
            [np.bincount(buckets, row, active_mask.shape[1]) for row in soft_counts]
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=0)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _estimate_probabilities(
    chunk: Chunk,
    counts: Sequence[np.ndarray],
    num_texts: int,
    num_tokens: np.ndarray | int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    Every token except the end token has a successor, so a context's count equals that of the
    lower-order n-gram ending one token earlier. The start-of-text context has count `num_texts`.
    """
    buckets = np.where(num_tokens > 0, _BUCKETS_PER_ORDER, np.zeros_like(counts[0]))
    estimates = [counts[0] / np.maximum(num_tokens, 1)]
    for order, (lower_order_counts, ngram_counts) in enumerate(
        zip(counts, counts[1:]), start=2
    ):
        context_counts = chunk.previous(lower_order_counts, num_texts)
        buckets = np.where(
            context_counts > 0,
            order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
    return buckets, estimates


def _count_leave_one_out_cells(
    chunk: Chunk, orders: list[CountedNgrams], totals: TrainingTotals
) -> pa.Table:
    """Aggregate training tokens by cell, excluding each token's own text from the n-gram counts."""
    text_idx = segment_ids(chunk.lengths)
    is_train = ~chunk.held_out[text_idx]
    other_counts = []
    for ngrams in orders:
        _, inverse, own_counts = np.unique(
            text_idx << 32 | ngrams.ids, return_inverse=True, return_counts=True
        )
        other_counts.append(ngrams.counts - own_counts[inverse])
    other_tokens = totals.tokens - chunk.lengths[text_idx]
    buckets, estimates = _estimate_probabilities(
        chunk, other_counts, totals.texts - 1, other_tokens
    )

    cell_keys, estimates = buckets[is_train], [
        estimate[is_train] for estimate in estimates
    ]
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            level = np.rint(-_LEVELS_PER_OCTAVE * np.log2(estimate))
        cell_keys = cell_keys << 8 | np.minimum(level, _LEVEL_OF_ZERO).astype(np.int64)
    unique_keys, inverse, token_counts = np.unique(
        cell_keys, return_inverse=True, return_counts=True
    )
    sums = {
        f"sum_{length}": np.bincount(inverse, estimate).astype(float)
        for length, estimate in enumerate(estimates, start=1)
    }
    return pa.table({"cell": unique_keys, "tokens": token_counts, **sums})


def _fit_weights_from_cells(
    cells: pa.Table, order: int, totals: TrainingTotals
) -> np.ndarray:
    cell_keys, token_counts, *sums = (column.to_numpy() for column in cells.columns)
    estimates = np.vstack(
        (np.full(len(cell_keys), 1 / (totals.types + 1)), sums / token_counts)
    )
    # An order with an unseen context has no estimate and must get zero weight.
    max_seen_order = np.arange((order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    active_mask = np.arange(order + 1)[:, None] <= max_seen_order
    return fit_interpolation_weights(
        cell_keys >> 8 * order, estimates, token_counts, active_mask
    )


def _score_chunk(
    chunk: Chunk,
    orders: list[CountedNgrams],
    totals: TrainingTotals,
    weights: np.ndarray,
) -> pa.Table:
    counts = [ngrams.counts for ngrams in orders]
    buckets, estimates = _estimate_probabilities(
        chunk, counts, totals.texts, totals.tokens
    )
    components = zip(weights, [1 / (totals.types + 1), *estimates])
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in components
    )
    add_one_probs = (counts[0] + 1) / (totals.tokens + totals.types + 1)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "held_out": chunk.held_out,
            "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
            "train_tokens": np.full(len(chunk.lengths), totals.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), chunk.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), chunk.starts),
        }
    )
