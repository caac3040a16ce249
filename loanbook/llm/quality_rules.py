"""Quality rules that flag short and repetitive texts, using a suffix array for each text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import segment_ids, to_struct_array
from loanbook.llm.suffix_arrays import build_suffix_array
from loanbook.llm.words import split_words

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_repeats long, covered_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds. Lengths are in words, and a text exactly at a limit passes.

    Attributes:
        min_words: shorter texts fail the base rules.
        window_words, max_window_percent: a text also fails the base rules if more than this
            percentage of its words are in repeated n-grams of length `window_words`.
        min_repeat_words: shorter repeats are treated as ordinary phrases and ignored.
        max_covered_fraction: the maximum fraction of word characters that repeats may cover.
        max_repeat_words: the longest repeat allowed, regardless of text length.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_fraction: float = 0.35
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if min(self.window_words, self.min_repeat_words) < 1:
            raise ValueError("windows and repeats need at least one word")


def apply_quality_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute each text's quality metrics and its `base_failed` and `kept` flags.

    `n_words` and `word_chars` count words and their code points, `n_symbols` counts the characters
    `#*$%&|<>`, and `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words in repeated n-grams. `n_repeats` counts the occurrences of
    maximal repeats not contained in a longer one, `covered_fraction` is the fraction of
    `word_chars` in their union, and `longest_repeat` is their maximum length in words.

    Words are compared without normalization. Occurrences may overlap, and the first one is counted
    too. Null and empty texts get 0 for every metric, so they fail the minimum length. No shuffle is
    required. Duplicate rows are preserved, long texts are not truncated, other columns are ignored,
    and an empty corpus returns no rows.
    """
    metrics = corpus.apply_text_udf(
        partial(_compute_text_metrics, rules=rules), _METRICS_SCHEMA
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat_words
    )
    return (
        docs.select(corpus.doc_id(), metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn(
            "covered_fraction", F.expr("covered_chars / greatest(word_chars, 1)")
        )
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & within_limits})
        .drop("covered_chars")
    )


def _compute_text_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = split_words(texts)
    word_ids, vocabulary = words.vocabulary()
    text_idx = segment_ids(words.counts)
    # Each text gets a disjoint id range, so one sort yields all the suffix arrays, concatenated.
    repeat_lengths = build_suffix_array(
        text_idx * len(vocabulary) + word_ids, words.bounds
    ).longest_repeats()
    # Each repeat is already right-maximal. It is also left-maximal unless it is a suffix of the
    # repeat that starts one word earlier.
    maximal_lengths = np.where(
        np.diff(repeat_lengths, prepend=0) >= 0, repeat_lengths, 0
    )

    meets_min_length = maximal_lengths >= rules.min_repeat_words
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, text_idx[meets_min_length], maximal_lengths[meets_min_length]
    )
    char_counts = words.code_points(words.ends) - words.code_points(words.starts)
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.sum_per_text(char_counts),
        n_symbols=np.diff(np.searchsorted(symbol_offsets, words.origins)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=words.sum_per_text(
            _span_coverage_mask(maximal_lengths, rules.window_words)
        ),
        n_repeats=words.sum_per_text(meets_min_length),
        covered_chars=words.sum_per_text(
            char_counts * _span_coverage_mask(maximal_lengths, rules.min_repeat_words)
        ),
        longest_repeat=longest_repeat,
    )


def _span_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Flag the words in spans of at least `min_length`, given the span length at each start."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate((positions + lengths) * (lengths >= min_length))
        > positions
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_idx = (
        pc.list_parent_indices(lines_per_text)
        .filter(has_word)
        .to_numpy()
        .astype(np.int64)
    )
    keys = np.sort(
        text_idx << 32 | lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))
