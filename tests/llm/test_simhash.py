"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from loanbook.llm.components import connected_components
from loanbook.llm.queries import read_table, simhash_groups
from loanbook.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from loanbook.operators.frames import create_local_df
from tests.books import session_conf
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(nodes, has_edge) -> dict:
    components = {node: {node} for node in nodes}
    for u, v in combinations(components, 2):
        if components[u] is not components[v] and has_edge(u, v):
            merged = components[u] | components[v]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(rows) -> Counter:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = find_connected_components(
        {fp for _, fp in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    non_null_pairs = sorted(
        (pair for pair in fingerprints if pair[0] is not None), reverse=True
    )
    min_id_by_root = {roots[fp]: doc_id for doc_id, fp in non_null_pairs}
    return Counter(
        (doc_id, fp, min_id_by_root.get(roots[fp])) for doc_id, fp in fingerprints
    )


def make_near_duplicates() -> list:
    return [
        (doc_id, f"{generate_text(doc_id % 3, 600)} tail{doc_id}")
        for doc_id in range(120)
    ]


def test_groups_match_reference_for_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    result = near_duplicate_groups(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == expected_groups(rows)
    assert len({row.group for row in result}) < len({row.fingerprint for row in result})


def test_groups_match_reference_for_generated_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    expected = {
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_groups(rows)
    }
    assert Counter(map(tuple, simhash_groups(spark, folder).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 1000), (2, 8), (3, 8)])
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    bit_masks = [
        sum(1 << bit for bit in rng.sample(range(63), i % 6)) for i in range(400)
    ]
    fingerprints = {-0x1234_5678_9ABC ^ mask for mask in bit_masks}
    fingerprints_df = create_local_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, distance, bucket_size)
        ).collect()
    )
    expected = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert {fp: roots.get(fp, fp) for fp in fingerprints} == expected
    assert 1 < len(set(expected.values())) < len(fingerprints) - 50


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7000, 7000),
    ]
    roots = connected_components(
        create_local_df(spark, edges, "one long, other long")
    ).collect()
    non_root_nodes = (*range(1, 100), *range(501, 900), 999)
    assert sorted(roots) == [
        (node, 0 if node < 100 else 500) for node in non_root_nodes
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    docs = documents(spark, rows)
    deduplicated = assert_columns_unchanged(drop_near_duplicates(docs), docs)
    component_ids = {component_id for _, _, component_id in expected_groups(rows)}
    # The doc_id shared by two unrelated texts is the representative of two groups.
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*component_ids, rows[-3][0]]
    )


def test_deduplication_shuffles_text_once(spark, capsys):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(documents(spark, make_edge_case_rows())).explain(
            "formatted"
        )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
