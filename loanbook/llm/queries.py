"""Queries that run each operator with its default parameters on the Parquet tables in a folder.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `benchmark`
(item_id, text). Every query returns one row per document, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.corpus import in_fold
from loanbook.llm.decontamination import find_contamination
from loanbook.llm.language_id import identify_languages, fit_language_profiles
from loanbook.llm.language_model import score_texts
from loanbook.llm.mixing import plan_mixture
from loanbook.llm.personal_data import RECOGNIZERS, find_personal_data
from loanbook.llm.quality_classifier import fit_quality_model, score_quality
from loanbook.llm.quality_rules import apply_quality_rules
from loanbook.llm.simhash import near_duplicate_groups
from loanbook.llm.substring_dedup import remove_repeated_passages
from loanbook.llm.token_files import token_file_checksums, write_token_files
from loanbook.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", fingerprint, "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    return identify_languages(
        docs, fit_language_profiles(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a trigram language model, holding out a seventh from training."""
    return score_texts(read_table(spark, folder, "documents"), held_out=in_fold(7, 2))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability and selection flag for a rebalanced 50% token sample."""
    return plan_mixture(read_table(spark, folder, "documents")).drop("text_hash")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "get(matches, 0).item_id AS item_id",
        "get(matches, 0).edit_distance AS edit_distance",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and output text digest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to shared scratch space; read each document's location and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output_path)
    return token_file_checksums(spark, output_path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the k-NN quality classifier, holding out a third of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repetition_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    metrics = apply_quality_rules(read_table(spark, folder, "documents"))
    repeat_columns = ["n_repeats", "longest_repeat", "covered_fraction"]
    return metrics.select(*metrics.drop(*repeat_columns).columns, *repeat_columns)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the always-reported kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
