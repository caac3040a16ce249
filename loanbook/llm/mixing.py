"""Corpus sampling that jointly meets target token shares by source, language and topic.

Token counts are aggregated per (source, language, topic) cell. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then adjusts one factor per source, language and topic until the
expected sample meets every margin. A document's sampling probability is the product of its three
factors, capped at 1.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import to_struct_array
from loanbook.llm.raking import TOLERANCE, Margin, compute_cell_probabilities
from loanbook.llm.topics import build_content_vectors, fit_topics
from loanbook.llm.words import LOWER_CASE, split_words
from loanbook.scratch import checkpoint

MARGINS = ("source", "lang", "topic")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    Attributes:
        token_fraction: fraction of the corpus's tokens (words) to sample.
        targets: relative weights by margin and value, such as `{"lang": {"en": 3, "fr": 1}}`.
            Values are strings or `None`. Values omitted from a listed margin are not sampled.
        exponent: margins without targets weight each value by its token count raised to this
            power, which reduces imbalance: 1 keeps the original shares, and 0 makes them uniform.
        topic_column: column of topic labels. If unset, texts are grouped into `topics` clusters.
        max_cells: maximum number of cells to collect to the driver and broadcast. Above this, such
            as when every web host is a source, raking and the join run in Spark, with equal results.
        tolerance: raking stops when every margin's error is below this fraction of the sample.
    """

    token_fraction: float = 0.5
    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    exponent: float = 0.7
    topic_column: str | None = None
    topics: int = 8
    seed: int = 0
    max_cells: int = 1_000_000
    tolerance: float = TOLERANCE

    def __post_init__(self) -> None:
        if not 0 < self.token_fraction <= 1:
            raise ValueError("token_fraction must be above 0 and at most 1")
        for margin, weights in self.targets.items():
            if margin not in MARGINS or min(weights.values(), default=-1) < 0:
                raise ValueError(
                    f"targets need weights of 0 or more for some of {MARGINS}"
                )


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, margins, `n_tokens`, `probability` and `selected`.

    A null source, language or topic is its own category. Null and empty texts have no tokens and
    are sampled at their cell's rate. Selection hashes the seed, ID and text, so it is deterministic
    across clusters and identical for duplicate rows. Sampling is without replacement: a category
    with fewer tokens than its target is fully included, and the others cover the shortfall.
    Conflicting margins are met as closely as raking allows, and a warning is logged. Long texts
    are not truncated, other columns are ignored, and an empty corpus returns no rows.
    """
    doc_cells_df, _ = _assign_cells(docs, config)
    return doc_cells_df.join(
        _compute_sampling_rates(doc_cells_df, config), "cell"
    ).select(
        "doc_id",
        "text_hash",
        "cell.*",
        "n_tokens",
        "probability",
        (_uniform_from_hash(F.col("text_hash"), config) < F.col("probability")).alias(
            "selected"
        ),
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows selected by `plan_mixture`.

    The texts are scanned twice, and are shuffled only if there are more than `max_cells` cells.
    """
    doc_cells_df, topic = _assign_cells(docs, config)
    cell_col = corpus.temp_column_name()
    probability_col = corpus.temp_column_name()
    return (
        docs.withColumn(cell_col, _cell_key(topic))
        .join(
            _compute_sampling_rates(doc_cells_df, config).toDF(
                cell_col, probability_col
            ),
            cell_col,
        )
        .where(_uniform_from_hash(corpus.text_hash(), config) < F.col(probability_col))
        .drop(cell_col, probability_col)
    )


def _assign_cells(docs: DataFrame, config: MixtureConfig) -> tuple[DataFrame, Column]:
    """Return each row's key, `n_tokens` and `cell`, plus the topic expression for `docs`."""
    key_cols = [corpus.doc_id(), corpus.text_hash()]
    if config.topic_column:
        n_tokens = corpus.apply_text_udf(
            lambda texts: pa.array(split_words(texts).counts), "long"
        )
        topic = F.col(config.topic_column)
        return (
            checkpoint(
                docs.select(*key_cols, n_tokens.alias("n_tokens"), _cell_key(topic))
            ),
            topic,
        )

    lang = F.col("lang").cast("string")
    features = corpus.apply_text_udf(
        _extract_text_features, "n_tokens long, content array<short>"
    ).alias("measured")
    features_df = (
        docs.select(*key_cols, "source", lang, features)
        .select("*", "measured.*")
        .drop("measured")
    )
    features_df = checkpoint(features_df)
    model = fit_topics(features_df, config.topics, config.seed)

    def predict_topics(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return model.nearest(_extract_text_features(texts).field("content"), langs)

    doc_cells_df = checkpoint(
        features_df.select("doc_id", "text_hash", "n_tokens", _cell_key(model.topic()))
    )
    return doc_cells_df, corpus.apply_text_udf(predict_topics, "long", lang)


def _cell_key(topic: Column) -> Column:
    margin_cols = zip(MARGINS, (F.col("source"), F.col("lang"), topic))
    return F.struct(
        *(col.cast("string").alias(name) for name, col in margin_cols)
    ).alias("cell")


def _uniform_from_hash(text_hash: Column, config: MixtureConfig) -> Column:
    """Return a deterministic uniform value in [0, 1) from the seed, document ID and text hash."""
    digest = F.xxhash64(F.lit(config.seed), corpus.doc_id(), text_hash)
    return F.shiftrightunsigned(digest, 11) / 2**53


def _compute_sampling_rates(
    doc_cells_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute the sampling `probability` for each `cell`."""
    cells_df = doc_cells_df.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    margins = [
        Margin(name, config.targets.get(name), config.exponent) for name in MARGINS
    ]
    return compute_cell_probabilities(
        cells_df, margins, config.token_fraction, config.max_cells, config.tolerance
    )


def _extract_text_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts, LOWER_CASE)
    return to_struct_array(n_tokens=words.counts, content=build_content_vectors(words))
