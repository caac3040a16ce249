"""Tests for raked sampling: target marginals are met and the sample is independent of partitioning."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from loanbook.llm.mixing import MARGINS, MixtureConfig, plan_mixture, sample_mixture
from loanbook.llm.queries import source_mixture
from loanbook.llm.raking import rake
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    split_words,
)


@pytest.fixture(scope="module")
def labelled(spark):
    """Corpus skewed towards one source, with languages distributed unevenly across sources."""
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None], [6, 3, 1], k=6000)
    langs = [
        rng.choices(["en", "fr"], [3 if source == "web" else 1, 1])[0]
        for source in sources
    ]
    rows = [(doc_id, "word " * rng.randrange(1, 20)) for doc_id in range(6000)]
    return documents(
        spark, rows, source=sources, lang=langs, field=rng.choices("abc", k=6000)
    )


def compute_token_shares(plan, margin: str, weight_col: str) -> dict:
    tokens = (
        (plan.n_tokens * plan[weight_col]).groupby(plan[margin].fillna("null")).sum()
    )
    return dict(tokens / tokens.sum())


def test_expected_and_sampled_token_shares_match_target_marginals(labelled):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"a": 0.5, "b": 0.3, "c": 0.2},
    }
    plan = plan_mixture(
        labelled, MixtureConfig(0.4, targets, topic_column="field")
    ).toPandas()
    assert plan.probability.max() == 1
    assert np.average(plan.probability, weights=plan.n_tokens) == pytest.approx(0.4)
    for margin, weights in targets.items():
        expected = {value or "null": weight for value, weight in weights.items()}
        assert compute_token_shares(plan, margin, "probability") == pytest.approx(
            expected
        )
        assert compute_token_shares(plan, margin, "selected") == pytest.approx(
            expected, abs=0.03
        )


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(labelled):
    config = MixtureConfig(
        0.4, {"source": {"web": 1, None: 1, "absent": 1}}, topic_column="field"
    )
    plan = plan_mixture(labelled, config).toPandas()
    assert plan[plan.source.isna()].probability.min() == pytest.approx(1, abs=1e-3)
    assert not plan[plan.source == "books"].selected.any()
    assert np.average(plan.probability, weights=plan.n_tokens) == pytest.approx(0.4)


def test_sample_matches_plan_without_shuffling_text(labelled, capsys):
    config = MixtureConfig(topic_column="field")
    sample_df = sample_mixture(labelled, config)
    sample_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    planned_ids = [
        row.doc_id for row in plan_mixture(labelled, config).where("selected").collect()
    ]
    assert sorted(
        row.doc_id for row in assert_columns_unchanged(sample_df, labelled)
    ) == sorted(planned_ids)


def test_distributed_raking_above_max_cells_matches_in_memory_raking(labelled):
    # The null source is too small for its target weight, one source is unlisted, and one has no rows.
    targets = {"source": {"web": 1, None: 1, "absent": 1}}
    config = MixtureConfig(0.4, targets, topic_column="field", tolerance=0.01)
    in_memory, distributed = (
        plan_mixture(labelled, variant).orderBy("doc_id").toPandas()
        for variant in (config, replace(config, max_cells=5))
    )
    assert in_memory.probability.nunique() > 5
    assert list(distributed.probability) == pytest.approx(
        list(in_memory.probability), abs=1e-12
    )
    assert distributed.selected.equals(in_memory.selected)


def test_distributed_raking_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = documents(
        spark, rows, source=[None if n % 3 else f"host{n}" for n in range(len(rows))]
    )
    config = MixtureConfig(topic_column="lang")
    sampled = assert_columns_unchanged(
        sample_mixture(docs, replace(config, max_cells=1)), docs
    )
    assert sampled and Counter(sampled) == Counter(
        sample_mixture(docs, config).collect()
    )


def test_handles_unique_language_per_document(spark):
    rows = [(doc_id, f"subject{doc_id % 2} " * 5) for doc_id in range(2500)]
    docs = documents(spark, rows, lang=[f"tongue{doc_id}" for doc_id, _ in rows])
    plan = plan_mixture(docs, MixtureConfig(exponent=1, topics=2)).toPandas()
    assert len(plan) == len(rows) and set(plan.topic) <= {"0", "1"}
    assert list(plan.probability) == pytest.approx([0.5] * len(rows))


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    row = np.array([0, 0, 1, 1])
    column = np.array([0, 1, 0, 1])
    a, b, c, d = tokens * rake(
        tokens, [(row, np.array([40, 60])), (column, np.array([50, 50]))]
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((40, 50, 6))


def test_conflicting_marginals_are_logged(caplog):
    codes = np.array([0, 1])
    actual = rake(
        np.array([100.0, 100]),
        [(codes, np.array([10, 90])), (codes, np.array([90, 10]))],
    )
    assert actual == pytest.approx([0.9, 0.1]) and "conflict" in caplog.text


def test_topics_cluster_by_subject_not_language(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        stems = (f"tongue{doc_id % 2}", f"matter{doc_id // 100}")
        vocabulary = [f"{stem}{suffix}" for stem in stems for suffix in range(9)]
        rows.append((doc_id, " ".join(rng.choices(vocabulary, k=80))))
    plan = plan_mixture(
        documents(spark, rows, lang=["en", "fr"] * 100), MixtureConfig(topics=2)
    )
    pairs = {(row.doc_id // 100, row.topic) for row in plan.collect()}
    assert pairs in ({(0, "0"), (1, "1")}, {(0, "1"), (1, "0")})


def test_sampling_edge_case_rows_is_independent_of_partitioning(spark):
    rows = make_edge_case_rows()
    plan = plan_mixture(documents(spark, rows, partitions=1)).collect()
    expected_sizes = Counter((doc_id, len(split_words(text))) for doc_id, text in rows)
    assert Counter((row.doc_id, row.n_tokens) for row in plan) == expected_sizes
    docs = documents(spark, rows[::-1], partitions=5)
    sampled = assert_columns_unchanged(sample_mixture(docs), docs)
    assert Counter(row.doc_id for row in sampled) == Counter(
        r.doc_id for r in plan if r.selected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words(spark, rows):
    assert sample_mixture(documents(spark, rows)).collect() == []


def test_generated_documents_match_temperature_scaled_marginals(spark, data_dir):
    plan = source_mixture(spark, str(data_dir / "sf0.01")).toPandas()
    for margin in MARGINS:
        scaled = plan.groupby(margin).n_tokens.sum() ** 0.7
        assert compute_token_shares(plan, margin, "probability") == pytest.approx(
            dict(scaled / scaled.sum())
        )
