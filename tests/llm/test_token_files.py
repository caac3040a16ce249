"""Round-trip tests for token files, using the tokenizer's full-text encoding as the reference."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from tokenizers import Tokenizer

from loanbook.llm import token_files
from loanbook.llm.queries import read_table, token_file_index
from loanbook.llm.token_files import (
    open_shard,
    read_token_files,
    scan_shard,
    write_token_files,
)
from loanbook.llm.tokenizing import TextEncoder
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "a",
    "the",
    "é",
    "Z",
]
TEXT_FRAGMENTS += [
    "'",
    "'s",
    "'re",
    "1",
    "²",
    ".",
    ",",
    "!",
    "😀",
    "語",
    "́",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def make_reference_encoder(tokenizer_path: Path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(vocabularies):
    tokenizer_path = vocabularies / "byte_bpe_50k.json"
    return TextEncoder(tokenizer_path.read_text("utf-8")), make_reference_encoder(
        tokenizer_path
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_token_ids(encoders, texts):
    encoder, reference_encode = encoders
    ((ids, offsets),) = encoder.encode(pa.array(texts))
    assert [list(text_ids) for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


def test_trailing_spaces_do_not_merge_with_next_text(vocabularies):
    # Unlike many vocabularies, this one has no double-space token, so add a synthetic one.
    config = json.loads((vocabularies / "byte_bpe_50k.json").read_text("utf-8"))
    config["model"]["vocab"]["ĠĠ"] = 50_257
    config["model"]["merges"] = [["Ġ", "Ġ"]]
    ((ids, offsets),) = TextEncoder(json.dumps(config)).encode(pa.array(["  ", "next"]))
    assert list(ids[: offsets[1]]) == [50_257]


@pytest.mark.parametrize(
    ("vocabulary", "end_id", "dtype"),
    [("byte_bpe_50k.json", 0, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_edge_case_rows_round_trip(
    spark, tmp_path, vocabularies, vocabulary, end_id, dtype
):
    session = spark.newSession()
    folder = tmp_path / "token files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(-5, "first"), *make_edge_case_rows(), (7, "it's <|endoftext|> not over")]
    write_token_files(
        documents(session, rows), f"file:{folder}", vocabularies / vocabulary, end_id
    )

    actual = read_token_files(session, str(folder)).orderBy("start").collect()
    reference_encode = make_reference_encoder(vocabularies / vocabulary)
    expected = Counter(
        (doc_id, (*reference_encode(text), end_id)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == sorted(
        n for n, _ in rows if n is not None
    ) + [None] * 2
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    shards = session.read.parquet(f"{folder}/manifest").orderBy("base").collect()
    assert len(shards) > 2 and {shard.dtype for shard in shards} == {dtype}
    memmaps = [
        np.memmap(folder / f"{shard.name}.tokens", dtype, "r") for shard in shards
    ]
    assert list(np.concatenate(memmaps)) == [
        token for row in actual for token in row.ids
    ]


def test_large_partition_is_split_into_ordered_shards(spark, tmp_path, encoders):
    session, (_, reference_encode) = spark.newSession(), encoders
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(48)),
        (None, "last"),
    ]
    write_token_files(documents(session, rows[::-1]), str(tmp_path), shard_tokens=200)

    expected = [(doc_id, [*reference_encode(text), 0]) for doc_id, text in rows]
    actual = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]
    shards = session.read.parquet(f"{tmp_path}/manifest").orderBy("base").collect()
    assert [shard.shard for shard in shards] == list(range(len(shards))) and len(
        shards
    ) > 10
    assert all(200 <= shard.n_tokens < 400 for shard in shards[:-1])


def test_shard_scan_uses_range_reads_when_mmap_is_unavailable(
    spark, tmp_path, monkeypatch
):
    rows = [
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(20)),
        (None, None),
    ]
    write_token_files(documents(spark, rows), str(tmp_path))
    (shard,) = spark.read.parquet(f"{tmp_path}/manifest").collect()
    tokens, offsets, _ = open_shard(str(tmp_path), shard.name, shard.dtype)

    remote_fs = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    monkeypatch.setattr(token_files, "_file_system", lambda folder: (remote_fs, folder))
    monkeypatch.setattr(token_files, "PORTION_BYTES", 300)
    ids, batch_offsets, doc_ids = zip(
        *scan_shard(tmp_path.name, shard.name, shard.dtype)
    )
    assert max(map(len, ids)) <= 300 and list(np.concatenate(ids)) == list(tokens)
    assert list(np.unique(np.concatenate(batch_offsets))) == list(offsets)
    assert pa.concat_arrays(doc_ids).to_pylist() == [doc_id for doc_id, _ in rows]


def test_ignores_orphaned_files_from_failed_attempt(spark, tmp_path):
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "000000-lost.tokens").write_bytes(b"\x01\x02\x03")
    write_token_files(documents(spark, [(1, None)]), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == [(1, 0, 1, [0])]


def test_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_checksums_match_reference_for_generated_documents(spark, data_dir, encoders):
    folder, (_, reference_encode), expected, start = (
        str(data_dir / "sf0.01"),
        encoders,
        [],
        0,
    )
    for row in read_table(spark, folder, "documents").orderBy("doc_id").collect():
        ids = np.array([*reference_encode(row.text), 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_index(spark, folder).collect()) == expected
