"""A k-nearest-neighbours (k-NN) text quality classifier.

Texts are compared by the cosine similarity of their latent semantic analysis (LSA) embeddings:
weighted term frequencies projected onto the leading singular vectors of the labelled texts' term
matrix. Quality depends on form as much as on vocabulary, so each word contributes five terms: its
hash, its shape, its length, and the distances to the previous occurrences of the word and of the
bigram ending in it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import to_binary_array, to_byte_buffer, chain, segment_ids
from loanbook.llm.words import split_words

# Byte classes for word-shape features. All other bytes, mostly symbols, form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(members))
    for class_id, members in enumerate(_BYTE_CLASSES, start=1)
)

_WORD_TERMS = 256
_SHAPE_TERMS = _NUM_BYTE_CLASSES**3
_LENGTH_TERMS = 24
_GAP_TERMS = 10
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + 2 * _GAP_TERMS

# Target size of the similarity matrix between one block of texts and all training examples.
_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix, and the training examples' unit-length embeddings and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit the LSA projection on labelled documents and embed them as training examples.

    `labels` has `doc_id` and a `quality` of 0 or 1. Invalid or null labels, labels with no matching
    document, and texts without words are ignored. Multiple labels for one id are averaged.

    At most `max_examples` labelled documents are sampled, taking those with the smallest id hashes.
    This bounds the data collected to the driver (2.6 KB each) and the size of the broadcast model.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select(corpus.doc_id(), F.col("quality").cast("double"))
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select(corpus.doc_id()).distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        docs.select(corpus.doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            corpus.apply_text_udf(_pack_term_vectors, "binary").alias("terms"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = (
        to_byte_buffer(examples["terms"])[0].view(np.float32).reshape(-1, _NUM_TERMS)
    )
    has_words = terms.any(axis=1)
    terms = terms[has_words]

    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh(terms.T @ terms * np.outer(idf, idf))
    projection = idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    return QualityModel(
        projection,
        _l2_normalize(terms @ projection),
        examples["label"].to_numpy()[has_words],
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and `predicted` label (1 if score >= 0.5).

    The score is the similarity-weighted mean label of the nearest examples, and depends only on the
    text. The search is exact and includes all examples tied with the k-th neighbour. A text with no
    similar examples, such as a null or empty one, gets the mean of all labels, or 0.5 if the model
    has no examples. No shuffle is required. Duplicate rows are preserved, long texts are not
    truncated, other columns are ignored, and an empty corpus returns no rows.
    """
    scored = docs.select(
        corpus.doc_id(), _score_column(docs, model, neighbours).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `min_score`."""
    return docs.where(_score_column(docs, model, neighbours) >= min_score)


def embed_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Return a unit-length embedding for each text, or a zero vector if it has no words."""
    return _l2_normalize(_build_term_matrix(texts) @ model.projection)


def _score_column(docs: DataFrame, model: QualityModel, neighbours: int) -> Column:
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    predict = partial(
        _predict_knn_scores, model=model, neighbours=min(neighbours, len(model.labels))
    )
    return corpus.apply_text_udf(corpus.broadcast(docs.sparkSession, predict), "double")


def _predict_knn_scores(
    texts: pa.Array, model: QualityModel, neighbours: int
) -> pa.Array:
    if not neighbours:
        return pa.array(np.full(len(texts), 0.5))
    embeddings = embed_texts(texts, model)
    scores = np.full(len(texts), model.labels.mean())
    block_size = _BLOCK_CELLS // len(model.labels) + 1
    for start in range(0, len(texts), block_size):
        similarity = embeddings[start : start + block_size] @ model.examples.T
        kth_similarity = np.partition(similarity, -neighbours, axis=1)[:, [-neighbours]]
        # The tolerance stops rounding errors from breaking ties or counting as positive similarity.
        neighbour_indices = np.flatnonzero(
            similarity >= np.maximum(kth_similarity - 1e-9, 1e-9)
        )
        row_idx, example_idx = np.divmod(neighbour_indices, len(model.labels))
        weights = similarity[row_idx, example_idx]
        total_weight = np.bincount(row_idx, weights, len(similarity))
        weighted_sum = np.bincount(
            row_idx, weights * model.labels[example_idx], len(similarity)
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return pa.array(scores)


def _build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build the document-term matrix, where each entry is sqrt(term count / word count)."""
    words = split_words(texts)
    hashes = words.hashes()
    text_idx = segment_ids(words.counts)
    first, second, last = (
        _BYTE_TO_CLASS[words.data[offsets]]
        for offsets in (words.starts, words.starts + 1, words.ends - 1)
    )
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    feature_groups = (
        (_WORD_TERMS, hashes.view(np.int64) % _WORD_TERMS),
        (_SHAPE_TERMS, (first * _NUM_BYTE_CLASSES + second) * _NUM_BYTE_CLASSES + last),
        (_LENGTH_TERMS, np.minimum(words.ends - words.starts, _LENGTH_TERMS) - 1),
        (_GAP_TERMS, _repeat_gap_buckets(hashes, text_idx)),
        (_GAP_TERMS, _repeat_gap_buckets(chain(prev_hashes, hashes), text_idx)),
    )
    counts = [
        np.bincount(text_idx * size + term_ids, minlength=len(texts) * size).reshape(
            -1, size
        )
        for size, term_ids in feature_groups
    ]
    frequencies = np.hstack(counts, dtype=np.float32)
    frequencies /= np.maximum(words.counts, 1)[:, None]
    return np.sqrt(frequencies, out=frequencies)


def _repeat_gap_buckets(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of the gap since each hash last occurred in its text, or 0 if new."""
    keys = np.sort(hashes << 32 | np.arange(len(hashes), dtype=np.uint64))
    positions = (keys & 0xFFFFFFFF).view(np.int64)
    is_repeat = (np.diff(keys >> 32) == 0) & (np.diff(text_idx[positions]) == 0)
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return np.minimum(gaps, _GAP_TERMS - 1)


def _pack_term_vectors(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        _build_term_matrix(texts).ravel(), np.arange(len(texts) + 1) * _NUM_TERMS
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
