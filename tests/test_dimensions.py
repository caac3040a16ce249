"""Tests for dimension tables and loan attribution."""

from __future__ import annotations

from datetime import date

from loanbook import DraftMart
from loanbook.mart import dimensions
from loanbook.mart.attribution import loan_attribution, with_application_at_start
from tests.books import collect_as_dict, make_book


def test_calendar_has_one_row_per_day(spark):
    calendar_df = DraftMart(make_book(spark))["dim_calendar"]
    days = collect_as_dict(
        calendar_df, "date_id", "date year quarter month month_name year_month day"
    )
    assert (len(days), min(days), max(days)) == (4018, 20150101, 20251231)
    assert days[20240229] == (date(2024, 2, 29), 2024, 1, 2, "février", "2024-02", 29)


def test_seeded_dimensions(spark):
    mart = DraftMart(make_book(spark))
    assert collect_as_dict(
        mart["dim_snapshot"], "snapshot_id", "snapshot_label snapshot_year"
    ) == {
        20220930: ("Au 30/09/2022", 2022),
        20230930: ("Au 30/09/2023", 2023),
        20240930: ("Au 30/09/2024", 2024),
    }
    columns = "class_label is_par30 is_par90 is_par120"
    assert collect_as_dict(mart["dim_arrears_class"], "class_order", columns) == {
        1: ("A jour", False, False, False),
        2: ("1-30 j", False, False, False),
        3: ("31-90 j", True, False, False),
        4: ("91-120 j", True, True, False),
        5: (">120 j", True, True, True),
    }


def test_segment_ignores_only_ascii_case(spark):
    expected = {
        "MACRO MICRO": "MICRO",
        "Meso": "MESO",
        "supermacro": "MACRO",
        "Méso": "AUTRE",
        "mıcro": "AUTRE",
        "": "AUTRE",
        None: "AUTRE",
    }
    book = make_book(
        spark, products=[(f"P{index}", name) for index, name in enumerate(expected)]
    )
    assert (
        collect_as_dict(dimensions.dim_product(spark, book), "product_name", "segment")
        == expected
    )


def test_pseudonyms_follow_code_order_without_truncation(spark):
    codes = ["", "9", *(f"{number * 7919 % 10007:X}" for number in range(20, 1020))]
    codes = sorted(set(codes))
    book = make_book(spark, officers=[(code,) for code in reversed(codes)])
    labels = collect_as_dict(
        dimensions.dim_officer(spark, book), "officer_code", "officer_label"
    )
    assert labels == {
        code: f"GEST-{rank:03d}" for rank, code in enumerate(codes, start=1)
    }
    assert "GEST-1000" in labels.values()


def test_dim_client_deduplicates_member_profiles(spark):
    book = make_book(
        spark,
        members=[("BOTH",), ("BLANK",), ("NULL",), ("FIRM",), ("GROUP",), ("NO CARD",)],
        individuals=[
            *[("BOTH", "M"), ("both ", "f"), ("BLANK", "F"), ("BLANK", " ")],
            *[("NULL", None), ("STRANGER", "F"), (None, "F")],
        ],
        companies=[("BOTH",), ("FIRM",), ("FIRM",)],
        member_groups=[("FIRM",), ("GROUP",)],
    )
    assert collect_as_dict(
        dimensions.dim_client(spark, book), "member_code", "client_type gender"
    ) == {
        "BOTH": ("Individu", "Femme"),
        "BLANK": ("Individu", "Indetermine"),
        "NULL": ("Individu", "Indetermine"),
        "FIRM": ("Entreprise", "Entreprise"),
        "GROUP": ("Groupe", "Groupe"),
    }


def test_attribution_takes_all_codes_from_latest_application_version(spark):
    book = make_book(
        spark,
        officers=[("G1",), ("G2",)],
        loans=[
            ("K01TIE", "TIE"),
            ("K01DRAFT", "DRAFT"),
            ("K01NONE", None),
            ("K01GHOST", "GHOST"),
        ],
        applications=[
            ("TIE", "G2", "P1", None, "2024-01-02"),
            ("TIE", "G1", "P9", None, "2024-01-02"),
            ("TIE", None, "P0", None, "2024-01-02"),
            ("TIE", "G1", "P0", None, None),
            ("DRAFT", "G2", "P2", None, None),
            ("GHOST", "G7", "P7", "A7", "1969-01-01"),
            (None, "G1", "P1", None, "2024-01-02"),
        ],
    )
    codes = collect_as_dict(
        loan_attribution(spark, book),
        "loan_id",
        "officer_code product_code member_code",
    )
    assert codes == {
        "K01TIE": ("G1", "P9", None),
        "K01DRAFT": ("G2", "P2", None),
        "K01NONE": (None, None, None),
        "K01GHOST": (None, "P7", None),
    }


def test_application_at_start_ignores_later_and_unvalidated_versions(spark):
    start_dates = ["2024-01-01", "2024-01-02", "2024-02-29", "2024-03-01", None]
    book = make_book(
        spark,
        loans=[(f"L{index}", "A", start) for index, start in enumerate(start_dates)],
        applications=[
            ("A", "MORNING", None, None, "2024-01-02 08:00"),
            ("A", "EVENING", None, None, "2024-01-02 23:59"),
            ("A", "RECOVERY", None, None, "2024-03-01 10:00"),
            ("A", "DRAFT", None, None, None),
        ],
    )
    officers = collect_as_dict(
        with_application_at_start(book, book["loans"]), "loan_id", "officer_code"
    )
    assert officers == {
        "L0": None,
        "L1": "EVENING",
        "L2": "EVENING",
        "L3": "RECOVERY",
        "L4": None,
    }
