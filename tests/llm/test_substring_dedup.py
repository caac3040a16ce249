"""Tests for substring deduplication against a brute-force n-gram index and reference SQL."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from loanbook.llm.queries import repeated_passages
from loanbook.llm.substring_dedup import remove_repeated_passages
from loanbook.specs import build_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def expected_rows(rows, n: int) -> Counter:
    def enumerate_ngrams(words):
        return enumerate(tuple(words[i : i + n]) for i in range(len(words) - n + 1))

    min_id_by_ngram, expected = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = frozenset(i + offset for i in starts for offset in range(n))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
            removed_positions,
        ] += 1
    return expected


def collect_deduplicated_rows(spark, rows, *args) -> Counter:
    return Counter(
        (*row[:4], frozenset(i for span in row.removed for i in range(*span)))
        for row in remove_repeated_passages(documents(spark, rows), *args).collect()
    )


def test_matches_reference_for_shared_passages_and_edge_cases(spark):
    shared = generate_text(1, 120).split()
    rows = [
        (5, " ".join(shared)),
        (6, f"{generate_text(2, 30)} {' '.join(shared[:49])} {generate_text(3, 30)}"),
        (7, f"{generate_text(4, 30)} {' '.join(shared[10:60])} {generate_text(5, 30)}"),
        (8, "\n\t".join(shared)),
        (9, " ".join(shared).upper()),
        (10, f"{generate_text(6, 60)} {generate_text(6, 60)}"),
        (-3, " ".join(shared[65:])),
        (None, " ".join(shared)),
        (2000, "again " * 70),
        (2001, generate_text(-1, 30_000)),
        *make_edge_case_rows(),
    ]
    actual = collect_deduplicated_rows(spark, rows)
    assert actual == expected_rows(rows, 50)
    removed_counts = {doc_id: count for doc_id, _, count, *_ in actual}
    assert [removed_counts[doc_id] for doc_id in (5, 6, 7, 8, 9, 10, None)] == [
        55,
        0,
        50,
        120,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (9, 2)])
def test_handles_skewed_prefixes_exceeding_tree_size_limit(spark, window, vocabulary):
    hot_passage = generate_text(0, 25)
    rows = [
        (n, f"{generate_text(n, 12, vocabulary)} {hot_passage * (n % 3 == 0)} {n % 5}")
        for n in range(150)
    ]
    assert collect_deduplicated_rows(spark, rows, window, 80) == expected_rows(
        rows, window
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words(spark, rows):
    assert collect_deduplicated_rows(spark, rows) == expected_rows(rows, 50)


def test_generated_documents_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(build_sql("repeated_passages")).to_arrow_table()
    assert_same_rows(repeated_passages(spark, f"{data_dir}/sf0.01"), expected)
