"""Detect and mask personal data (PII) using only built-in SQL functions, without a shuffle.

For each kind of data, a regular expression finds candidate spans, a validator checks them, and
context keywords around each span raise or lower its confidence score.

The patterns use possessive quantifiers and only start where a match is possible, so they run in
linear time and constant stack space on runs of millions of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm import corpus

# Context window in characters before and after a span. It stops at any candidate of the same kind.
_BEFORE, _AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3

# Prefix scans run in blocks because appending to an array copies it.
_BLOCK_SIZE = 512

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    Attributes:
        pattern: regex that finds leftmost, non-overlapping, non-empty candidate spans.
        hint: cheaper prefilter regex that must match every text containing a candidate.
        confirms: validator for a candidate string. Invalid candidates are dropped without a retry.
        score: base confidence of a validated span, before the context adjustment.
        raised_by, lowered_by: case-insensitive context keywords, separated by `|`.
        always: report validated spans regardless of their score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    raised_by: str
    lowered_by: str
    hint: str = "[0-9]"
    always: bool = False


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits ends in a valid Luhn check digit."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(index % 2 == 0, digit)
        .otherwise(F.translate(digit, "0123456789", "0246813579"))
        .try_cast("int"),
    )
    return _array_sum(weighted) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN without spaces has valid check digits (ISO 7064)."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return remainder == 1


def _is_ip(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_iban(match: Column) -> Column:
    iban = F.translate(match, " ", "")
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_date(match: Column) -> Column:
    normalized = F.translate(match, "./", "--")
    layouts = ("$1-$2-$3", "$3-$2-$1", "$3-$1-$2")
    candidates = (
        F.regexp_replace(normalized, "(.+)-(.+)-(.+)", layout) for layout in layouts
    )
    return F.coalesce(
        *(candidate.try_cast("date") for candidate in candidates)
    ).isNotNull()


_PHONE_WORDS = "phone|tel|mobile|cell|call|fax|téléphone|teléfono|telefon"
_REFERENCE_WORDS = "order|invoice|serial|tracking|ref|sku|isbn"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda match: F.lit(True),
        score=0.7,
        raised_by="mail|email|contact|courriel|correo",
        lowered_by="example|placeholder",
        hint="@",
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirms=_is_ip,
        score=0.6,
        raised_by="ip|address|host|server|client",
        lowered_by="version|release|build|section",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        confirms=_is_card,
        score=0.7,
        raised_by="card|visa|mastercard|amex|carte|tarjeta|karte",
        lowered_by=_REFERENCE_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda match: F.length(_extract_digits(match)).between(9, 15),
        score=0.6,
        raised_by=_PHONE_WORDS,
        lowered_by=_REFERENCE_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirms=_is_iban,
        score=0.8,
        raised_by="iban|account|bank|compte|cuenta|konto",
        lowered_by=_REFERENCE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirms=lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        score=0.5,
        raised_by="ssn|social security",
        lowered_by=_REFERENCE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+)][ .(-]{0,2}.)[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![ .-]?[0-9])",
        confirms=lambda match: F.length(_extract_digits(match)).between(9, 11),
        score=0.3,
        raised_by=_PHONE_WORDS,
        lowered_by=_REFERENCE_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        confirms=_is_date,
        score=0.2,
        raised_by="born|birth|birthday|dob|né|née|naissance|nacimiento|geboren",
        lowered_by=_REFERENCE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id` and detected `spans`, ordered by recognizer and then by position.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `score` from 0
    to 1. Recognizers run independently, so their spans may overlap. Null and empty texts have no
    spans. Duplicate rows are preserved, long texts are not truncated, other columns are ignored,
    and an empty corpus returns no rows.
    """
    return docs.select(
        corpus.doc_id(), _detect_spans(recognizers, min_score).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each detected span in `text` with a placeholder for its kind, such as `<email>`.

    Overlapping spans merge into one placeholder for the kind that starts first. Nulls stay null.
    """

    def replace_spans(spans: Column, chars: Column, max_ends: Column) -> Column:
        """Slice `chars` to avoid full string scans. The first `i` spans end at `max_ends[i]`."""

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            segment = F.format_string(
                "%s<%s>", slice_text(max_ends[index], span.start), span.kind
            )
            return F.when(span.start >= max_ends[index], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    def mask_text(spans: Column) -> Column:
        ends = F.array_prepend(_prefix_scan(spans.end, F.greatest), 0)
        masked_text = _let(
            F.split(corpus.text(), ""),
            lambda chars: _let(
                ends, lambda max_ends: replace_spans(spans, chars, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(F.col("text"))

    sorted_spans = F.array_sort(
        _detect_spans(recognizers, min_score), lambda a, b: a.start - b.start
    )
    return docs.withColumn("text", _let(sorted_spans, mask_text))


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def run_recognizers(text: Column, hint_matches: Column) -> Column:
        return F.concat(
            *(
                F.when(
                    hint_matches[hints.index(recognizer.hint)],
                    _apply_recognizer(text, recognizer, min_score),
                ).otherwise(F.array().cast(_SPANS_SCHEMA))
                for recognizer in recognizers
            )
        )

    return _let(
        corpus.text(),
        lambda text: _let(
            F.array(*map(text.rlike, hints)),
            lambda hint_matches: run_recognizers(text, hint_matches),
        ),
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Locate spans by summing match and gap lengths, as no built-in returns all match offsets."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            before = F.right(gaps[index], F.lit(_BEFORE))
            after = F.left(gaps[index + 1], F.lit(_AFTER))
            candidate = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                _score_context(F.concat_ws(" ", before, after), recognizer).alias(
                    "score"
                ),
            )
            return F.when(recognizer.confirms(match), candidate)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        spans = F.transform(_prefix_scan(segment_lengths, add), build_span)
        return F.filter(
            spans, lambda span: span.score >= (0 if recognizer.always else min_score)
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.exists(matches, recognizer.confirms),
            _let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_spans(matches, gaps),
            ),
        ).otherwise(F.array().cast(_SPANS_SCHEMA)),
    )


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    boost, penalty = (
        context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")
        for keywords in (recognizer.raised_by, recognizer.lowered_by)
    )
    score = F.round(recognizer.score + _CONTEXT_WEIGHT * (boost - penalty), 6)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of a non-empty array of non-negative integers."""

    def scan_block(numbers: Column, start: Column) -> Column:
        prefix = F.slice(numbers, 1, start - 1)
        return F.aggregate(
            F.slice(numbers, start, _BLOCK_SIZE),
            F.array(
                F.aggregate(prefix, F.lit(0), lambda acc, value: combine(acc, value))
            ),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
            lambda acc: F.slice(acc, 2, _BLOCK_SIZE),
        )

    def scan_all_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_BLOCK_SIZE))
        return F.flatten(F.transform(starts, lambda start: scan_block(numbers, start)))

    return _let(values, scan_all_blocks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it, even inside higher-order functions."""
    return F.transform(F.array(value), body)[0]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")
