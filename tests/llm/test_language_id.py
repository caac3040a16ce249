"""Test language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from loanbook.llm.language_id import identify_languages, fit_language_profiles, viterbi
from loanbook.llm.queries import document_languages, read_table
from tests.llm.corpora import documents, make_edge_case_rows

SAMPLES = {
    "en": "the weather was fine and they thought that they would walk through the town with her",
    "fr": "le temps était beau et ils pensaient qu'ils iraient à pied jusqu'à la forêt voisine",
    "ru": "погода была хорошая и они решили пройти через весь город пешком",
    "el": "ο καιρός ήταν καλός και αποφάσισαν να περπατήσουν",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*enumerate(SAMPLES.values()), (8, None), (9, "a text without a label")]
    return fit_language_profiles(documents(spark, rows, lang=[*SAMPLES, "en", None]))


def test_viterbi_matches_exhaustive_search():
    lengths = np.array([4, 0, 7, 1, 7, 3])
    penalty = 1.5
    scores = np.random.default_rng(0).normal(0, 2, (3, lengths.sum()))
    scores[0, ::5] = -np.inf
    offsets = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, penalty), offsets)
    for emissions, path in zip(np.split(scores, offsets, axis=1), paths):
        path_scores = {
            states: emissions[list(states), range(len(path))].sum()
            - penalty * np.count_nonzero(np.diff(states))
            for states in product(range(3), repeat=len(path))
        }
        assert path_scores[tuple(path)] == max(path_scores.values())


@pytest.mark.parametrize("penalty", [0.0, 3.0, 30.0])
def test_viterbi_is_optimal_on_long_sequences(penalty):
    lengths = np.array([3000, 64, 0, 1, 700])
    scores = np.random.default_rng(1).normal(0, 1, (4, lengths.sum()))
    offsets = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, penalty), offsets)
    for emissions, path in zip(np.split(scores, offsets, axis=1), paths):
        best_scores = np.zeros(4)
        for step_scores in emissions.T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        path_score = emissions[
            path, range(len(path))
        ].sum() - penalty * np.count_nonzero(np.diff(path))
        assert path_score == pytest.approx(best_scores.max())


def test_spans_match_language_boundaries(spark, profiles):
    segments = [("ru", SAMPLES["ru"]), ("en", SAMPLES["en"]), ("fr", SAMPLES["fr"])]
    segments.append(("en", "they thought the weather would"))
    text = " 42 😀 ".join(segment for _, segment in segments)
    row = identify_languages(
        documents(spark, [(0, "é"), (1, text)], 1), profiles
    ).collect()[1]
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "en" and 0.3 < row.score < 0.6


def test_single_word_switches_language_only_if_script_differs(spark, profiles):
    rows = [
        (n, f"{SAMPLES['en']} {word} {SAMPLES['en']}")
        for n, word in enumerate(["beau", "и"])
    ]
    result = (
        identify_languages(documents(spark, rows), profiles).orderBy("doc_id").collect()
    )
    assert [[span.lang for span in row.spans] for row in result] == [
        ["en"],
        ["en", "ru", "en"],
    ]


def test_handles_edge_case_rows(spark, profiles):
    rows = make_edge_case_rows()
    result = identify_languages(documents(spark, rows), profiles).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.lang_pred == "und") for row in result) == expected
    for row in result:
        assert (
            (row.score, row.spans) == (0, [])
            if row.lang_pred == "und"
            else 0 < row.score <= 1
        )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words"), (2, "same words")], lang=["zz", "aa"])
    result = identify_languages(docs, fit_language_profiles(docs)).collect()
    assert [(row.lang_pred, row.score) for row in result] == [
        ("aa", pytest.approx(0.5))
    ] * 2


def test_empty_training_data_or_input(spark, profiles):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, profiles).collect() == []
    for text, model in (
        ("some words", fit_language_profiles(empty_df)),
        (None, profiles),
    ):
        assert (
            identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
            == "und"
        )


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels_df = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
