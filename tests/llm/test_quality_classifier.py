"""Tests for the k-NN quality classifier against brute-force search and held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    embed_texts,
    score_quality,
)
from loanbook.llm.queries import quality_scores, read_table
from loanbook.operators.frames import create_local_df
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)

# Every third document is synthetic low-quality text: uppercase, with symbols after each word.
ROWS = [
    (
        n,
        (
            generate_text(n, 60)
            if n % 3
            else generate_text(n, 60).upper().replace(" ", "$$ ")
        ),
    )
    for n in range(150)
]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with every tenth label flipped so neighbours disagree, plus five unusable labels."""
    label_rows = [(n, int((n % 3 > 0) != (n % 10 == 0))) for n in range(100)]
    unusable_rows = [(None, 1), (120, None), (121, 7), (555, 0), (1000, 0)]
    return fit_quality_model(
        documents(spark, ROWS + make_edge_case_rows()),
        labels(spark, label_rows + unusable_rows),
    )


def test_scores_match_brute_force_search(spark, model):
    def reference_score(text) -> float:
        similarity = (
            model.examples @ embed_texts(pa.array([text], pa.string()), model)[0]
        )
        nearest = [i for i in np.argsort(-similarity)[:15] if similarity[i] > 0]
        if not nearest:
            return model.labels.mean()
        return np.average(model.labels[nearest], weights=similarity[nearest])

    rows = ROWS + make_edge_case_rows()
    scored = score_quality(documents(spark, rows), model).collect()
    assert len(model.labels) == 100
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(text) for _, text in rows]
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    docs = documents(spark, ROWS[100:] * 2)
    filtered = assert_columns_unchanged(drop_low_quality(docs, model), docs)
    assert Counter(row.doc_id for row in filtered) == {
        n: 2 for n in range(100, 150) if n % 3
    }


def test_tied_neighbours_all_vote_and_duplicates_count_once(spark):
    docs = documents(spark, [(n, "the very same words") for n in (1, 2, 3, 4, 4, 4)])
    tied_model = fit_quality_model(
        docs, labels(spark, [(1, 1), (2, 0), (3, 0), (4, 0), (4, 1)])
    )
    assert score_quality(docs, tied_model, neighbours=1).first().score == pytest.approx(
        1.5 / 4
    )


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n in range(150)])
    model_a, model_b = (
        fit_quality_model(
            documents(spark, rows, partitions), labels_df, max_examples=40
        )
        for rows, partitions in ((ROWS, 1), (ROWS[::-1], 5))
    )
    assert len(model_a.labels) == 40 and np.array_equal(
        model_a.examples, model_b.examples
    )


def test_empty_corpus_and_empty_training_set(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    docs = documents(spark, ROWS[:1])
    assert score_quality(docs, fit_quality_model(docs, labels(spark, []))).first() == (
        0,
        0.5,
        1,
    )


def test_held_out_accuracy_on_both_classes(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels_df = read_table(spark, folder, "labels")
    rows = quality_scores(spark, folder).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(correct) > 0.95
