"""Language identification with support for mixed-language texts.

A word's script determines its candidate languages. Each candidate scores the word by its character
unigrams and trigrams, and Viterbi decoding finds the best label sequence, with a penalty for each
language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus
from loanbook.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    to_list_array,
    segment_ids,
    find_run_offsets,
    mix64,
    to_struct_array,
)
from loanbook.llm.words import split_words, split_text_batches

UNDETERMINED = "und"

# Unicode ranges of the major writing systems. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02

# Counter layout per language: hashed unigrams and trigrams, words per script, document count.
_NGRAM_HASH_BITS = 16
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NUM_COUNTERS = _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS + 1

# Smoothing: the probability mass spread uniformly over all n-grams, seen or unseen.
_UNSEEN_MASS = 0.01

# Each letter appears in one unigram and three trigrams, so its evidence is counted four times.
_NGRAMS_PER_LETTER = 4

# A Viterbi path stops depending on its initial state within a few words, so lanes of this length
# converge in two passes.
_LANE_STEPS = 64

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Model parameters, one row per language, sorted. Each is 256 KB regardless of corpus size."""

    languages: list[str]
    gram_scores: np.ndarray
    writes_script: np.ndarray
    log_priors: np.ndarray


def fit_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Fit profiles from the character n-gram and script counts of texts with a non-null `lang`.

    Raises:
        ValueError: if there are more than `max_languages` languages. This caps the broadcast size.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), corpus.text()).dropna(
        subset="lang"
    )
    lang_rows = labelled_df.select("lang").distinct().limit(max_languages + 1).collect()
    languages = sorted(row.lang for row in lang_rows)
    if len(languages) > max_languages:
        raise ValueError(f"the corpus has more than {max_languages} values of lang")

    totals = (
        labelled_df.mapInArrow(_count_features, "lang string, counter long, total long")
        .groupBy("lang", "counter")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_COUNTERS))
    lang_idx = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[lang_idx, totals["counter"].to_numpy()] = totals["total"].to_numpy()

    ngram_counts, script_counts, doc_counts = np.split(
        counts, [_NUM_NGRAM_BUCKETS, _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS], axis=1
    )
    smoothed = (1 - _UNSEEN_MASS) * _normalize_counts(
        ngram_counts
    ) + _UNSEEN_MASS / _NUM_NGRAM_BUCKETS
    return LanguageProfiles(
        languages,
        gram_scores=(np.log(smoothed) / _NGRAMS_PER_LETTER).astype(np.float32),
        writes_script=_normalize_counts(script_counts) >= _MIN_SCRIPT_SHARE,
        log_priors=np.log(_normalize_counts(doc_counts.T)[0]),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 8.0
) -> DataFrame:
    """Predict languages from text alone, returning `doc_id`, `lang_pred`, `score` and `spans`.

    `spans` lists single-language segments as code point offsets, with `end` exclusive. `lang_pred`
    is the language covering the most letters, with ties broken alphabetically. `score` is its share
    of the letters times the probability that they are in that language. `switch_penalty` is in
    natural-log units.

    Null texts and texts without letters get `und`, a score of 0 and no spans, as do all texts if
    `profiles` is empty. If no language uses a word's script, every language is a candidate.
    Duplicate rows are preserved, long texts are not truncated, other columns are ignored, and an
    empty corpus returns no rows.
    """
    predict = corpus.broadcast(
        docs.sparkSession,
        partial(_predict_languages, profiles=profiles, penalty=switch_penalty),
    )
    batch_bytes = corpus.PORTION_BYTES * 8 // max(len(profiles.languages), 8)
    result = corpus.apply_text_udf(predict, _RESULT_SCHEMA, portion_bytes=batch_bytes)
    return docs.select(corpus.doc_id(), result.alias("result")).select(
        "doc_id", "result.*"
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state per column of `scores`, which concatenates sequences of `lengths`.

    Columns are split into fixed-length lanes for vectorised decoding, so one long sequence is as
    fast as many short ones. Each lane starts from a guessed boundary value and is recomputed if the
    adjacent lane produces a different one.
    """
    num_states, size = scores.shape
    num_lanes = size // _LANE_STEPS + 1
    # A state's score is floored at the best score minus the penalty. New sequences have no penalty.
    floors = np.zeros(num_lanes * _LANE_STEPS + 1, scores.dtype)
    floors[:size] = -penalty
    floors[sizes_to_offsets(lengths)] = 0
    entry_floors, exit_floors = (
        part.reshape(num_lanes, -1).T for part in (floors[:-1], floors[1:])
    )
    padded = np.pad(scores, ((0, 0), (0, num_lanes * _LANE_STEPS - size)))
    emissions = padded.reshape(num_states, num_lanes, -1).transpose(2, 0, 1).copy()
    lattice = np.empty_like(emissions)
    path = np.empty((_LANE_STEPS, num_lanes), np.int64)

    def forward(lanes: np.ndarray, path_scores: np.ndarray) -> np.ndarray:
        for step in range(_LANE_STEPS):
            path_scores = np.maximum(
                path_scores, entry_floors[step][lanes]
            ) + emissions[step].take(lanes, axis=1)
            path_scores = lattice[step][:, lanes] = path_scores - path_scores.max(
                axis=0
            )
        return path_scores

    def backward(lanes: np.ndarray, state: np.ndarray) -> np.ndarray:
        for step in reversed(range(_LANE_STEPS)):
            keeps_state = lattice[step][state, lanes] > exit_floors[step][lanes]
            state = path[step][lanes] = np.where(
                keeps_state, state, best_states[step][lanes]
            )
        return state

    _run_until_converged(
        forward, np.arange(num_lanes), np.zeros((num_states, num_lanes), scores.dtype)
    )
    best_states = lattice.argmax(axis=1)
    _run_until_converged(
        backward, np.arange(num_lanes)[::-1], np.zeros((1, num_lanes), np.int64)
    )
    return path.T.ravel()[:size]


def _run_until_converged(
    run_pass: Callable, lanes: np.ndarray, start_values: np.ndarray
) -> None:
    """Recompute lanes until each lane's start values equal the previous lane's end values."""
    pending = np.arange(len(lanes))
    while len(pending):
        end_values = run_pass(lanes[pending], start_values.take(pending, axis=1))
        successors = pending[pending + 1 < len(lanes)] + 1
        end_values = end_values[:, : len(successors)]
        pending = successors[(start_values[:, successors] != end_values).any(axis=0)]
        start_values[:, successors] = end_values


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.Array:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    words = split_words(texts)
    word_ids, vocabulary = words.vocabulary()
    ngrams, letter_counts, script_ids = _extract_char_features(vocabulary)
    is_scorable = (letter_counts[word_ids] > 0) & bool(profiles.languages)
    words = words.only(is_scorable)
    word_ids = word_ids[is_scorable]
    text_idx = segment_ids(words.counts)

    scores = np.take(
        _score_words(profiles, ngrams, letter_counts, script_ids), word_ids, axis=1
    )
    scores[:, words.bounds[:-1][words.counts > 0]] += profiles.log_priors[:, None]
    path = (
        viterbi(scores, words.counts, penalty)
        if len(word_ids)
        else np.zeros(0, np.int64)
    )

    votes = np.bincount(
        text_idx * len(labels) + path, letter_counts[word_ids], len(texts) * len(labels)
    )
    votes = votes.reshape(len(texts), len(labels))
    pred_idx = np.where(words.counts > 0, votes.argmax(axis=1), len(labels) - 1)
    matches_pred = path == pred_idx[text_idx]
    log_scores = np.zeros((len(labels), len(texts)))
    for lang_idx, row in enumerate(scores):
        log_scores[lang_idx] = np.bincount(
            text_idx[matches_pred], row[matches_pred], len(texts)
        )
    log_scores[-1, words.counts > 0] = -np.inf
    posterior = np.exp(
        log_scores[pred_idx, np.arange(len(texts))] - np.logaddexp.reduce(log_scores)
    )

    run_offsets = find_run_offsets(text_idx, path)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    text_starts = words.code_points(words.origins)[text_idx[first]]
    spans = to_struct_array(
        start=words.code_points(words.starts[first]) - text_starts,
        end=words.code_points(words.ends[last]) - text_starts,
        lang=labels.take(path[first]),
    )
    return to_struct_array(
        lang_pred=labels.take(pred_idx),
        score=_normalize_counts(votes).max(axis=1) * posterior,
        spans=to_list_array(spans, np.bincount(text_idx[first], minlength=len(texts))),
    )


def _score_words(
    profiles: LanguageProfiles,
    ngrams: np.ndarray,
    letter_counts: np.ndarray,
    script_ids: np.ndarray,
) -> np.ndarray:
    """Return log-likelihoods by language and word, or -inf where the script excludes a language."""
    candidates = profiles.writes_script | ~profiles.writes_script.any(axis=0)
    scores = np.full((len(candidates), len(letter_counts)), -np.inf, np.float32)
    word_ids = segment_ids(letter_counts)
    for lang_idx, is_candidate in enumerate(
        candidates[:, script_ids] & (letter_counts > 0)
    ):
        if is_candidate.any():
            letter_scores = profiles.gram_scores[lang_idx][ngrams].sum(axis=0)
            scores[lang_idx, is_candidate] = np.bincount(
                word_ids, letter_scores, len(letter_counts)
            )[is_candidate]
    return scores


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_COUNTERS))
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = totals[lang.as_py()]
            for sub_batch in split_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                word_ids, vocabulary = split_words(sub_batch["text"]).vocabulary()
                ngrams, letter_counts, script_ids = _extract_char_features(vocabulary)
                word_counts = np.bincount(word_ids)
                for row in ngrams:
                    counts += np.bincount(
                        row, np.repeat(word_counts, letter_counts), _NUM_COUNTERS
                    )
                counts += np.bincount(
                    _NUM_NGRAM_BUCKETS + script_ids,
                    word_counts * (letter_counts > 0),
                    _NUM_COUNTERS,
                )
                counts[-1] += len(sub_batch)
    for lang, counts in totals.items():
        nonzero_idx = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(nonzero_idx)),
            nonzero_idx,
            counts[nonzero_idx].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "counter", "total"])


def _extract_char_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two hashed n-grams per letter, and each word's letter count and script ID.

    The n-grams are the letter's unigram and the trigram centred on it, with all non-letters mapped
    to the same value. A word's script is that of its first letter.
    """
    joined_text = " " + to_byte_buffer(pc.utf8_lower(vocabulary))[0].tobytes().decode()
    codes = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    letter_idx = np.flatnonzero(is_letter)
    offsets = np.searchsorted(letter_idx, np.flatnonzero(codes == ord(" ")))
    codes = (codes * is_letter).astype(np.uint64)
    trigrams = (
        codes[letter_idx - 1] << 42 | codes[letter_idx] << 21 | codes[letter_idx + 1]
    )
    ngrams = mix64(np.stack((codes[letter_idx], trigrams))) >> 64 - _NGRAM_HASH_BITS

    first_letters = np.append(codes[letter_idx], np.uint64(0))[offsets[:-1]]
    script_ids = np.zeros(len(vocabulary), np.int64)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for low, high in blocks:
            script_ids[(low <= first_letters) & (first_letters <= high)] = script_id
    return ngrams.view(np.int64), np.diff(offsets), script_ids


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
