"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "score",
    "group",
    "fingerprint",
    "text_hash",
    "spans",
    "matches",
    "start",
    "stop",
    "prefix",
    "held_out",
    "n_tokens",
    "n_words",
    "topic",
    "content",
    "label",
    "quality",
    "selected",
    "copy",
    "chunk",
    "result",
    "measures",
    "item_id",
    "_route",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  spaced\tout\r\nwords  ",
    "ÉCOLE école İ ß  no break em \x1f \x85 日本語のテキスト 😀 \x00",
    "1234 --- 5678",
    "x" * 5000,
    "again " * 300,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, a duplicate row, a duplicate ID, and null IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(-1, 30_000), generate_text(-2, 80)],
            start=first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(-3, 80)),
        (None, generate_text(-4, 80)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Rows, partitions: int = 3, **columns
) -> DataFrame:
    """Build a corpus with extra columns whose names collide with the operators' own columns.

    Label columns are null unless provided.
    """
    labels = {"lang": [None] * len(rows), "source": [None] * len(rows), **columns}
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{name: pa.array(values, pa.string()) for name, values in labels.items()},
        }
    )
    clashing_cols = [
        F.lit("theirs").alias(name) for name in CLASHING_COLUMNS if name not in labels
    ]
    return spark.createDataFrame(table).select("*", *clashing_cols).coalesce(partitions)


def assert_columns_unchanged(filtered_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that a filter preserved the input columns, and return the filtered rows."""
    rows = filtered_df.collect()
    assert filtered_df.dtypes == input_df.dtypes
    assert all(row[name] == "theirs" for row in rows for name in CLASHING_COLUMNS)
    return rows
