"""Tests for PII detection against a Python regex reference. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from loanbook.llm.personal_data import find_personal_data, mask_personal_data
from loanbook.llm.queries import personal_data_spans, read_table
from tests.llm.corpora import assert_columns_unchanged, documents, make_edge_case_rows


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def collect_spans(spark, *texts: str) -> list[list]:
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))))
    return [row.spans for row in spans_df.orderBy("doc_id").collect()]


def test_spans_match_reference_for_random_fragments_and_edge_cases(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        ".",
        "1",
        "255",
        "256",
        "0000000000007",
        "99999999999",
        " ",
    ]
    fragments += [
        "-",
        "+",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 010 9999",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(900)
    ] + make_edge_case_rows()
    actual = Counter(
        (
            row.doc_id,
            tuple(span[:3] for span in row.spans if span.kind in REFERENCE_RULES),
        )
        for row in find_personal_data(documents(spark, rows)).collect()
    )
    assert actual == Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert {kind for _, spans in actual for kind, *_ in spans} == REFERENCE_RULES.keys()


def test_additional_pii_types_use_validators_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "her SSN is 219-09-9999": [("ssn", "219-09-9999", 0.8)],
        "order 219-09-9999": [],
        "SSN 666-09-9999": [],
        "Call (202) 555-0143 now": [("local_phone", "(202) 555-0143", 0.6)],
        "Téléphone : 01 99 00 12 34": [("local_phone", "01 99 00 12 34", 0.6)],
        "the sum is 202 555 0143": [],
        "phone +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 0.9)],
        "née le 29/02/1984": [("birth_date", "29/02/1984", 0.5)],
        "born 30/02/1984": [],
        "printed 1984-02-29": [],
        "server 192.0.2.1": [("ip", "192.0.2.1", 0.9)],
        "version 10.2.0.1": [("ip", "10.2.0.1", 0.3)],
    }
    actual = {
        text: [(span.kind, text[span.start : span.end], span.score) for span in spans]
        for text, spans in zip(cases, collect_spans(spark, *cases))
    }
    assert actual == cases


def test_long_runs_and_many_matches(spark):
    dense_text = "é a@b.c " * 3000
    runs = ["1" * 500_000, "1 " * 200_000, "a" * 500_000 + "@", "+1" + "(" * 200_000]
    *run_spans, domain_spans, dense_spans = collect_spans(
        spark, *runs, "a@b" + ".c" * 200_000, dense_text
    )
    assert run_spans == [[]] * 4 and [span[:3] for span in domain_spans] == [
        ("email", 0, 400_003)
    ]
    assert tuple(span[:3] for span in dense_spans) == reference_spans(dense_text)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, "😀 ann@example.org, or +1 4111 1111 1111 9 at 192.0.2.1!"),
        (2, None),
        (3, ""),
    ]
    docs = documents(
        spark, [*rows, (4, "me@192.0.2.1 is all"), (5, "é a@b.c " * 30_000)]
    )
    *masked, masked_dense = [
        row.text for row in assert_columns_unchanged(mask_personal_data(docs), docs)
    ]
    assert masked == ["😀 <email>, or <phone> at <ip>!", None, "", "<email> is all"]
    assert masked_dense == "é <email> " * 30_000


@pytest.mark.parametrize("job", [find_personal_data, mask_personal_data])
def test_empty_corpus(spark, job):
    assert job(documents(spark, [])).collect() == []


def test_generated_documents_match_reference_without_python_udfs_or_shuffles(
    spark, data_dir, capsys
):
    folder = str(data_dir / "sf0.01")
    spans_df = personal_data_spans(spark, folder)
    spans_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    for row in spans_df.join(
        read_table(spark, folder, "documents"), "doc_id"
    ).collect():
        spans = reference_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
