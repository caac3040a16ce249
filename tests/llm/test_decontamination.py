"""Test benchmark decontamination against brute-force edit distance on every item-document pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from loanbook.llm.edit_distance import substring_distance
from loanbook.llm.queries import benchmark_contamination, read_table
from loanbook.operators.frames import create_local_df
from tests.books import session_conf
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (n, generate_text(100 + n, size, 400))
    for n, size in enumerate([5, 12, 20, 33, 64, 65, 150])
]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def reference_substring_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos, (deletes, inserts) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[pos : pos + deletes] = [f"new{rng.randrange(999)}"] * inserts
    return " ".join(words)


def brute_force_matches(rows, items) -> set:
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    return {
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in items
        if (distance := substring_distance(tokenize(item), tokenize(text)))
        <= len(tokenize(item)) // 5
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_high_recall_at_edit_threshold_without_false_positives(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(840):
        item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)][1]
        edited_item = apply_random_edits(
            item, len(item.split()) // 5 + 3 * (doc_id % 4 == 0), rng
        )
        prefix = generate_text(doc_id, doc_id % 3 * 9, 400)
        suffix = generate_text(-doc_id, doc_id % 5, 400)
        rows.append((doc_id, f"{prefix} {edited_item} {suffix}"))
    result = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    actual = {
        (row.doc_id, hit.item_id, hit.edit_distance)
        for row in result
        for hit in row.matches
    }
    expected = brute_force_matches(rows, BENCHMARK_ITEMS)
    assert actual <= expected and len(expected) < len(rows)
    assert len(actual) >= 0.99 * len(expected)


def test_high_recall_for_each_edit_pattern_without_surrounding_text(spark):
    def edit_every_fifth_word(edit_fn):
        return lambda words: [
            edit_fn(word) if n % 5 == 4 else word for n, word in enumerate(words)
        ]

    patterns = [
        edit_every_fifth_word(lambda word: "new"),
        edit_every_fifth_word(lambda word: f"new {word}"),
        edit_every_fifth_word(lambda word: ""),
        lambda words: words[len(words) // 5 :],
        lambda words: words[: -(len(words) // 5)],
        lambda words: words[:5] + words[5 + len(words) // 5 :],
    ]
    items = [
        (n, generate_text(500 + n, (15, 30, 45, 60, 100)[n % 5], 400))
        for n in range(200)
    ]
    rows = [
        (pattern_id * len(items) + item_id, " ".join(pattern(item.split())))
        for pattern_id, pattern in enumerate(patterns)
        for item_id, item in items
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    hits = [
        (*divmod(row.doc_id, len(items)), hit.item_id)
        for row in result
        for hit in row.matches
    ]
    assert all(expected_id == item_id for _, expected_id, item_id in hits)
    hit_counts = Counter(pattern_id for pattern_id, _, _ in hits)
    assert min(
        hit_counts[pattern_id] for pattern_id in range(len(patterns))
    ) >= 0.99 * len(items)


@pytest.mark.parametrize("rate", [0, 0.3])
def test_finds_matches_at_min_and_max_edit_rates(spark, rate):
    rules = MatchRules(max_edit_rate=rate, min_item_words=2)
    rng = random.Random(1)
    items = [(size, generate_text(700 + size, size)) for size in (2, 4, 10, 64)]
    rows = [
        (size, apply_random_edits(item, rules.max_edits(size), rng))
        for size, item in items
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), rules
    ).collect()
    assert [[hit.item_id for hit in row.matches] for row in result] == [
        [2],
        [4],
        [10],
        [64],
    ]


def test_multi_pass_matching_does_not_shuffle_text_column(spark, capsys):
    docs = documents(spark, make_edge_case_rows())
    rules = MatchRules(index_chars=200)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS[:4]), rules).explain(
            "formatted"
        )
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert plan.count(") ArrowEvalPython") == 2


@pytest.mark.parametrize("rules", [MatchRules(), MatchRules(index_chars=700)])
def test_handles_edge_case_rows_and_items(spark, rules):
    item = BENCHMARK_ITEMS[2][1]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[2],
        (20, item),
        (None, "Où est l'École d'été?"),
        (21, None),
        (22, "one"),
    ]
    contaminated_rows = [
        (1, item.upper().replace(" ", "!! —\n")),
        (2, f"{generate_text(1, 20_000)} {item}"),
        (None, "«OÙ EST L’ÉCOLE D’ÉTÉ»"),
    ]
    # An item split across two documents must not match, even if they are adjacent in a batch.
    split_rows = [
        (3, " ".join(item.split()[:10])),
        (4, " ".join(item.split()[10:]) + "   "),
    ]
    docs = documents(
        spark,
        [*split_rows, *contaminated_rows, contaminated_rows[0], *make_edge_case_rows()],
    )
    result = find_contamination(docs, benchmark(spark, items), rules).collect()
    assert len(result) == docs.count()
    assert Counter(
        (row.doc_id, *map(tuple, row.matches)) for row in result if row.contaminated
    ) == {
        (1, (0, 2), (0, 20)): 2,
        (2, (0, 2), (0, 20)): 1,
        (None, (0, None)): 1,
    }
    clean_rows = assert_columns_unchanged(
        drop_contaminated(docs, benchmark(spark, items), rules), docs
    )
    assert Counter(row[:2] for row in clean_rows) == Counter(
        split_rows + make_edge_case_rows()
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    for text, items in (("some words", []), (None, BENCHMARK_ITEMS)):
        result_df = find_contamination(
            documents(spark, [(1, text)]), benchmark(spark, items)
        )
        assert result_df.collect() == [(1, False, [])]


def test_matches_brute_force_on_generated_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = brute_force_matches(
        rows, read_table(spark, folder, "benchmark").collect()
    )
    result = benchmark_contamination(spark, folder).where("contaminated").collect()
    assert {row.doc_id: row.n_items for row in result} == Counter(
        doc for doc, _, _ in expected
    )
    assert (
        result
        and {(row.doc_id, row.item_id, row.edit_distance) for row in result} <= expected
    )
