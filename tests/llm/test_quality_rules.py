"""Tests for suffix arrays and repetition rules against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm.arrays import sizes_to_offsets
from loanbook.llm.quality_rules import apply_quality_rules
from loanbook.llm.queries import read_table, repetition_measures
from loanbook.llm.suffix_arrays import build_suffix_array
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def measures(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_ngram_positions(words, 8))
    word_chars = sum(map(len, words))
    coverage = sum(
        len(words[i]) for i in find_repeated_ngram_positions(words, 4)
    ) / max(word_chars, 1)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "covered_fraction": coverage,
        "base_failed": base_failed,
        "kept": not (
            base_failed
            or coverage > 0.35
            or n_repeat_words
            and find_repeated_ngram_positions(words, 201)
        ),
    }


def assert_metrics_match(metrics_df, rows) -> None:
    actual = Counter(map(tuple, metrics_df.select("doc_id", *measures("")).collect()))
    assert actual == Counter(
        (doc_id, *measures(text).values()) for doc_id, text in rows
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4))
def test_suffix_and_lcp_arrays_match_brute_force(sequences):
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    symbols = np.array([suffix[0] for suffix in suffixes], np.int64)
    suffix_array = build_suffix_array(
        symbols, sizes_to_offsets([len(sequence) for sequence in sequences])
    )
    ordered = [suffixes[i] for i in suffix_array.order]
    assert ordered == sorted(suffixes)
    assert list(suffix_array.lcp[1:-1]) == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


def test_metrics_match_reference_for_repetitive_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "é", "b#", "<|>", "\n", "\n", "\r\n", " \n"]
    rows = [
        (n, " ".join(rng.choices(fragments[: 2 + n % 8], k=n))) for n in range(150)
    ] + make_edge_case_rows()
    assert_metrics_match(apply_quality_rules(documents(spark, rows)), rows)


def test_metrics_match_reference_for_generated_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert_metrics_match(repetition_measures(spark, folder), rows)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"{generate_text(1, 200)} {generate_text(2, 2000)} {generate_text(1, 200)}",
            (2, 200, False, True),
        ),
        (
            f"{generate_text(1, 201)} {generate_text(2, 2000)} {generate_text(1, 201)}",
            (2, 201, False, False),
        ),
        (" ".join(f"buy it right now {n}" for n in range(10)), (10, 4, False, False)),
    ],
    ids=["at the limit", "long repeat", "short refrain"],
)
def test_repetition_thresholds_apply_to_documents_passing_base_rules(
    spark, text, expected
):
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert (row.n_repeats, row.longest_repeat, row.base_failed, row.kept) == expected


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words(spark, rows):
    assert_metrics_match(apply_quality_rules(documents(spark, rows)), rows)
