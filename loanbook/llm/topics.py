"""Coarse topic clustering for an unlabelled corpus, using spherical k-means on content words."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import matrix_to_list_array, segment_ids
from loanbook.llm.words import Words

_DIMENSIONS = 64
_NUM_ITERATIONS = 5

# Only the most frequent languages get a mean, which bounds the model size and the collected sums.
_MAX_LANGUAGES = 2000

# Shorter words are mostly stop words.
_CONTENT_WORD_BYTES = 5

# Vectors are scaled to this norm and rounded to integers, so sums do not depend on row order.
_SCALE = 1000


@dataclass(frozen=True)
class TopicModel:
    """Per-language mean vectors, and the topic centroids of the mean-centred vectors.

    Without mean centring, documents would simply cluster by language. The last row of `means` is
    all zeros and is used for unlisted languages.
    """

    languages: list[str | None]
    means: np.ndarray
    directions: np.ndarray

    def language_rows(self, langs: pa.Array) -> pa.Array:
        """Return the row index in `means` for each language."""
        indices = pc.index_in(langs, pa.array(self.languages, langs.type))
        return indices.fill_null(len(self.languages))

    def nearest(self, content: pa.Array, langs: pa.Array) -> pa.Array:
        """Return the nearest topic (zero-based) for each vector from `build_content_vectors`."""
        lang_indices = self.language_rows(langs).to_numpy()
        vectors = (
            content.flatten().to_numpy().reshape(-1, _DIMENSIONS)
            - self.means[lang_indices]
        )
        return pa.array((vectors @ self.directions.T).argmax(axis=1))

    def topic(self) -> Column:
        """Apply `nearest` to the `content` and `lang` columns as an Arrow UDF."""

        def nearest(content: pa.Array, langs: pa.Array) -> pa.Array:
            return self.nearest(content, langs)

        return F.arrow_udf(nearest, "long")("content", "lang").alias("topic")

    def language(self) -> Column:
        """Apply `language_rows` to the `lang` column as an Arrow UDF."""

        def language_rows(langs: pa.Array) -> pa.Array:
            return self.language_rows(langs)

        return F.arrow_udf(language_rows, "int")("lang").alias("language")


def build_content_vectors(words: Words) -> pa.Array:
    """Build a fixed-length vector from each text's content words using signed feature hashing."""
    content_words = words.only(words.ends - words.starts >= _CONTENT_WORD_BYTES)
    hashes = content_words.hashes().view(np.int64)
    n_texts = len(words.counts)
    buckets = segment_ids(content_words.counts) * _DIMENSIONS + hashes % _DIMENSIONS
    sums = np.bincount(buckets, np.sign(hashes), n_texts * _DIMENSIONS).reshape(
        n_texts, _DIMENSIONS
    )
    return matrix_to_list_array(_normalize_and_quantize(sums).astype(np.int16))


def fit_topics(docs: DataFrame, n_topics: int, seed: int = 0) -> TopicModel:
    """Fit a topic model on `doc_id`, `lang` and `content`, scanning the input once per iteration.

    Every iteration uses all rows, and the result does not depend on partitioning.
    """
    vector_sum = F.array(*(F.sum(F.col("content")[dim]) for dim in range(_DIMENSIONS)))
    totals = docs.groupBy("lang").agg(vector_sum, F.count("*").alias("count"))
    top_languages = (
        totals.orderBy(F.desc("count"), "lang").limit(_MAX_LANGUAGES).collect()
    )
    means = {
        lang: np.rint(np.divide(total, count)) for lang, total, count in top_languages
    }

    centroids = np.zeros((n_topics, _DIMENSIONS))
    zero_vector = np.zeros(_DIMENSIONS)
    seed_docs = docs.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "content", "lang"
    ).limit(n_topics)
    for topic, row in enumerate(seed_docs.collect()):
        centroids[topic] = row.content - means.get(row.lang, zero_vector)
    model = TopicModel(
        list(means),
        np.array([*means.values(), zero_vector]),
        _normalize_and_quantize(centroids),
    )
    for _ in range(_NUM_ITERATIONS):
        centroids = np.zeros_like(centroids)
        assignments = docs.select("content", model.topic(), model.language())
        totals = assignments.groupBy("topic", "language").agg(vector_sum, F.count("*"))
        for topic, lang_index, total, count in totals.collect():
            centroids[topic] += total - count * model.means[lang_index]
        model = replace(model, directions=_normalize_and_quantize(centroids))
    return model


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        vectors * _SCALE / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
