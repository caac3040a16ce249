"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All but the last return a subset of their input rows.

Every stage processes the full text, passes extra columns through regardless of their names, and
returns an empty result for empty input. Null text is treated as empty, and rows with a null id are
processed like any other row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.decontamination import drop_contaminated
from loanbook.llm.mixing import sample_mixture
from loanbook.llm.quality_classifier import drop_low_quality, fit_quality_model
from loanbook.llm.queries import read_table
from loanbook.llm.simhash import drop_near_duplicates
from loanbook.llm.token_files import token_file_checksums, write_token_files
from loanbook.scratch import new_scratch_path

_log = logging.getLogger("loanbook.llm")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a vote of their nearest labelled neighbours.

    A document is kept if the vote is tied or there are no labels. Texts with no words get the
    overall majority label. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    All texts with no words form one group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited.

    Texts with no words are kept, and null benchmark items never match. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to shared storage and return each document's location and checksum.

    Empty text is encoded as just the end-of-document token. Duplicate rows are all written, and
    rows with a null id are written last.
    """
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir)
    _log.info("the token files are in %s", output_dir)
    return token_file_checksums(spark, output_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each output is checkpointed as Parquet under the stage's name, so losing an executor recomputes
    at most part of one stage, and intermediate results can be inspected afterwards.
    """
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        _log.info("stage %s is in %s", name, output_dir)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
