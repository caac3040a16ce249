"""Test the interpolated language model against a dict-based reference model and against SQL."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import log10

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.llm.arrays import pack_varints, unpack_varints
from loanbook.llm.language_model import score_texts
from loanbook.llm.queries import language_model_scores
from loanbook.specs import build_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_lowercase_words(text), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


class ReferenceLanguageModel:
    """Deleted interpolation without aggregating held-out tokens or rounding estimates."""

    def __init__(self, texts) -> None:
        self.grams, self.contexts = count_ngrams(texts)
        self.types = sum(len(ngram) == 1 for ngram in self.grams)
        events = defaultdict(list)
        for text in texts:
            deleted_counts = count_ngrams([text])
            for trigram in trigrams(text):
                bucket, estimates = self.estimates(trigram, *deleted_counts)
                events[bucket].append(estimates)
        self.weights = {
            bucket: self.fit(np.array(rows)) for bucket, rows in events.items()
        }

    def estimates(self, trigram, deleted_ngrams, deleted_contexts):
        bucket, probs = None, [1 / (self.types + 1)]
        for ngram in (trigram[2:], trigram[1:], trigram):
            if (
                context_count := self.contexts[ngram[:-1]]
                - deleted_contexts[ngram[:-1]]
            ):
                probs.append(
                    (self.grams[ngram] - deleted_ngrams[ngram]) / context_count
                )
                bucket = (len(ngram), len(ngram) > 1 and context_count.bit_length())
        return bucket, probs

    @staticmethod
    def fit(events):
        weights = np.ones(events.shape[1])
        for _ in range(300):
            joint = events * weights
            weights = 1 + (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)
        return weights

    def row(self, text) -> tuple:
        unigram_counts = [self.grams[trigram[2:]] for trigram in trigrams(text)]
        total_tokens = self.contexts[()]
        estimates = (
            self.estimates(trigram, Counter(), Counter()) for trigram in trigrams(text)
        )
        return (
            len(unigram_counts),
            sum(count > 0 for count in unigram_counts),
            total_tokens,
            sum(
                log10((count + 1) / (total_tokens + self.types + 1))
                for count in unigram_counts
            ),
            sum(
                log10(np.average(probs, weights=self.weights.get(bucket)))
                for bucket, probs in estimates
            ),
        )


def collect_scores(spark, rows, held_out, **options) -> list:
    scores_df = score_texts(documents(spark, rows), held_out, **options)
    return sorted(row[2:7] for row in scores_df.collect())


@pytest.mark.parametrize("sizes", [{}, {"chunk_bytes": 3000, "max_fan_out": 6}])
def test_scores_match_reference_model(spark, sizes):
    rows = [
        (n, f"{generate_text(n, 30 + n, 25)} {generate_text(n % 4, 12)}")
        for n in range(120)
    ] + make_edge_case_rows()
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 4]
    )
    result = collect_scores(spark, rows, F.col("doc_id") % 4 == 0, **sizes)
    for actual, expected in zip(
        result, sorted(model.row(text) for _, text in rows), strict=True
    ):
        assert actual[:4] == pytest.approx(expected[:4], rel=1e-9)
        assert actual[4] == pytest.approx(expected[4], rel=0.01)


def test_text_probabilities_sum_to_one(spark):
    train_rows = [(-1 - n, " ".join("a" * (n % 5 == 0))) for n in range(50)]
    # The vocabulary is "a" plus the unknown token. Longer texts have negligible probability.
    held_out_rows = [
        (n, " ".join(f"{n:b}"[1:].replace("0", "a"))) for n in range(1, 1 << 11)
    ]
    scores_df = score_texts(
        documents(spark, train_rows + held_out_rows), F.col("doc_id") > 0
    )
    total_prob = scores_df.where("held_out").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert total_prob == pytest.approx(1, abs=1e-3)


def test_empty_training_data_or_input(spark):
    assert collect_scores(spark, [], F.lit(False)) == []
    assert collect_scores(spark, [(1, "new words")], F.lit(True), order=2) == [
        (3, 0, 0, 0.0, 0.0)
    ]


def test_matches_reference_sql_on_generated_documents(spark, data_dir):
    result = language_model_scores(spark, f"{data_dir}/sf0.01").toArrow()
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in result["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        conn.register(
            "folds", pa.table({"doc_id": result["doc_id"], "held_out": held_out})
        )
        expected = conn.sql(build_sql("unigram_scores")).to_arrow_table()
    assert_same_rows(result, expected, ignore=["score", "perplexity"])
    held_out_scores = result.filter(held_out).to_pandas()
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varint_encoding_round_trips(counts):
    offsets = np.array([0, len(counts) // 2, len(counts)])
    assert (
        list(unpack_varints(pack_varints(np.array(counts, np.int64), offsets)))
        == counts
    )
