"""End-to-end tests of the five pipeline stages on a corpus seeded with known bad documents."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from loanbook.llm.corpus import workspace
from loanbook.operators.frames import create_local_df
from loanbook.scratch import get_scratch_dir
from tests.llm.corpora import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n, 400)) for n in range(60)]
# Synthetic low-quality text: uppercase, with symbols after each word.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 400).upper().replace(" ", "$$ ")) for n in range(100, 140)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1].replace(" ", "\n", 3)),
]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(300, 200)} {BENCHMARK_ITEM} {generate_text(301, 200)}")
]


def write_tables(spark, folder, rows) -> str:
    label_rows = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    sources = ["web" if i % 3 else "books" for i in range(len(rows))]
    tables = {
        "documents": documents(spark, rows, source=sources),
        "labels": create_local_df(spark, label_rows, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    docs, stage_outputs = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{folder}/{name}")
        stage_outputs.append(
            sorted(row[:2] for row in assert_columns_unchanged(docs, input_df))
        )
    assert stage_outputs[:3] == [
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    assert set(stage_outputs[3]) < set(CLEAN_DOCS) and 18 <= len(stage_outputs[3]) <= 42

    output_rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in output_rows] == [
        doc_id for doc_id, _ in stage_outputs[3]
    ]


@pytest.mark.parametrize(
    "rows", [[], CLEAN_DOCS + make_edge_case_rows()], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, rows):
    output_rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows)
    ).collect()
    assert {row.doc_id for row in output_rows} <= {doc_id for doc_id, _ in rows}
    assert bool(output_rows) == bool(rows)


def test_failed_job_cleans_up_intermediate_tables(spark):
    def list_scratch_tables() -> list[Path]:
        return list(
            Path(get_scratch_dir(spark).removeprefix("file:")).glob("*-doomed-*")
        )

    with pytest.raises(ZeroDivisionError), workspace(spark, "doomed") as materialize:
        assert materialize(spark.range(5)).count() == 5 and list_scratch_tables()
        raise ZeroDivisionError
    assert not list_scratch_tables()
