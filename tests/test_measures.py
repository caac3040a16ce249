"""Tests for measure evaluation under grouping and filtering."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook import DraftMart, Levels, Settings, evaluate, read_files
from loanbook.functions.text import format_percentage
from loanbook.mart.schema import FACTS, MART_TABLES
from loanbook.measures.catalog import OUTSTANDING, build_measure_catalog
from loanbook.measures.definitions import Count, Formula, PriorYear, Sum
from loanbook.measures.evaluation import measure_evaluator
from loanbook.operators.frames import create_local_df
from tests.books import collect_as_dict, make_book
from tests.cell_by_cell import ReferenceEvaluator


def materialize_mart(mart):
    """Return a copy of the mart with its tables materialized to speed up each evaluation."""
    tables = {
        name: mart.spark.createDataFrame(mart[name].toArrow()) for name in MART_TABLES
    }
    return mart.with_tables(**tables)


@pytest.fixture(scope="module")
def book(spark):
    """Build a small loan book with a different scenario in each branch.

    In K01, a woman owes 300 and a man owes 100. R07 has no active loans in 2023.
    K02 is always in arrears.
    """
    return make_book(
        spark,
        members=[("SHE",), ("HE",), ("UNTYPED",)],
        individuals=[("SHE", "F"), ("HE", "M")],
        applications=[
            (member, None, None, member) for member in ("SHE", "HE", "UNTYPED")
        ],
        loans=[
            ("K01A", "SHE", "2022-01-01", None, 300, "DC"),
            ("K01B", "HE", "2022-01-01", None, 100, "DC"),
            ("R07A", "UNTYPED", "2022-01-01", "2023-01-01", 100, "SD"),
            ("R07B", "UNTYPED", "2024-01-01", None, 150, "DC"),
            ("K02A", None, "2020-01-01", None, 50, "DC"),
            ("K03A", "SHE", "2022-12-01", None, 300, "PE"),
        ],
        loan_schedule=[
            *[("K01A", "2030-01-01", 300), ("K01B", "2030-01-01", 100)],
            *[("R07A", "2030-01-01", 100), ("R07B", "2030-01-01", 150)],
            ("K02A", "2020-02-01", 50),
            *[("K03A", f"2023-{month}-15", 100) for month in ("01", "09", "10")],
        ],
        repayments=[("K03A", "2023-01-15", "2023-01-15", 60)],
    )


@pytest.fixture(scope="module")
def mart(book):
    return materialize_mart(DraftMart(book))


def test_catalog_has_all_measures():
    assert len(build_measure_catalog(Settings())) == 37


def test_balance_is_null_across_snapshots_even_for_single_snapshot_loan(mart):
    balances = collect_as_dict(
        evaluate(mart, ["outstanding"], ["loan_id"]), "loan_id", "outstanding"
    )
    assert balances["R07B"] is None
    assert set(balances.values()) == {None}


def test_measure_filter_overrides_grouping_on_same_attribute(mart):
    where = {"snapshot_year": 2024, "branch_code": "K01"}
    shares_df = evaluate(mart, ["women_share"], Levels.rollup("gender"), where)
    assert collect_as_dict(shares_df, "gender", "women_share") == {
        "Femme": 1,
        "Homme": 3,
        None: 0.75,
    }


def test_measure_filter_overrides_query_filter_on_same_attribute(mart):
    where = {"snapshot_year": 2024, "gender": "Homme"}
    df = evaluate(mart, ["outstanding", "women_share"], Levels.rollup("gender"), where)
    assert collect_as_dict(df, "gender", "outstanding women_share") == {
        "Homme": (100, 3),
        None: (100, 3),
    }


def test_unknown_borrowers_count_as_one(mart):
    df = evaluate(mart, ["active_loans", "borrowers"], where={"snapshot_id": 20240930})
    assert df.collect() == [(4, 3)]


def test_prior_year_uses_previous_calendar_year_not_previous_row(mart):
    measures = (
        "outstanding_prior_year outstanding_change outstanding_growth growth_label"
    )
    df = evaluate(mart, measures.split(), ["snapshot_year"], {"branch_code": "R07"})
    assert collect_as_dict(df, "snapshot_year", measures) == {
        2022: (None, 100, None, ""),
        2023: (100, -100, -1, "▼ 100,0% vs N-1"),
        2024: (None, 150, None, ""),
    }


def test_prior_year_is_null_when_it_has_multiple_snapshots(book):
    dates = (date(2022, 9, 30), date(2023, 6, 30), date(2023, 9, 30), date(2024, 9, 30))
    mart = DraftMart(book.with_settings(snapshot_dates=dates))
    measures = "outstanding outstanding_prior_year"
    yearly_df = evaluate(mart, measures.split(), ["snapshot_year"])
    assert collect_as_dict(yearly_df, "snapshot_year", measures) == {
        2022: (550, None),
        2023: (None, 550),
        2024: (600, None),
    }


def test_text_measures_render_expected_strings(mart):
    measures = (
        "healthy_label growth_color activity_summary quality_summary clientele_summary"
    )
    df = evaluate(mart, measures.split(), ["branch_code"], {"snapshot_year": 2023})
    texts_by_branch = collect_as_dict(df, "branch_code", measures)
    assert texts_by_branch["K01"] == (
        "100,0% sain",
        "#2F7D5B",
        "Portefeuille de 0,0 Md FCFA, en hausse de 0,0% vs l'annee precedente.",
        "PAR 30 a .",
        "Encours porte par 1 gestionnaires ; 75,0% de l'encours est detenu par des femmes.",
    )
    assert texts_by_branch["K02"][3] == (
        "PAR 30 a 100,0% ; la qualite du portefeuille se degrade par rapport a l'annee precedente."
    )
    assert texts_by_branch["R07"][:3] == (
        " sain",
        "#B23A28",
        "Portefeuille de  Md FCFA, en baisse de 100,0% vs l'annee precedente.",
    )


def test_ytd_is_a_fixed_month_filter(mart):
    def get_ytd_due_by(attribute):
        return collect_as_dict(
            evaluate(mart, ["principal_due_ytd"], [attribute]),
            attribute,
            "principal_due_ytd",
        )

    assert get_ytd_due_by("month") == {1: 200, 9: 200, 10: 200}
    assert get_ytd_due_by("year_month") == {
        "2023-01": 100,
        "2023-09": 100,
        "2023-10": None,
    }


def test_collection_measures_ignore_unrelated_dimensions(mart):
    filtered_df = evaluate(
        mart, ["repayment_rate"], where={"snapshot_year": 1999, "gender": "Homme"}
    )
    assert filtered_df.collect() == [(0.2,)]
    by_gender = collect_as_dict(
        evaluate(mart, ["repayment_rate"], ["gender"]), "gender", "repayment_rate"
    )
    assert by_gender == {"Femme": 0.2, "Homme": 0.2, None: 0.2}


def test_custom_measures_compose_from_builtin_measure_types(mart):
    loan_count = Count(OUTSTANDING.fact)
    measures = {
        "new_loans": Formula(
            lambda current, prior: current - prior, (loan_count, PriorYear(loan_count))
        ),
        "late": Sum(
            OUTSTANDING.fact, "outstanding", only=("dpd", lambda days: days > 0)
        ),
    }
    assert evaluate(mart, measures, where={"snapshot_year": 2024}).collect() == [
        (1, 50)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ((["profit"],), "unknown measures"),
        ((["outstanding"], ["colour"]), "unknown attributes"),
        ((["outstanding"], ["class_label", "final_status"]), "no fact can be split"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(mart, arguments, message):
    with pytest.raises(ValueError, match=message):
        evaluate(mart, *arguments)


def test_percentages_round_half_away_from_zero(spark):
    expected = {
        ("745", "1000"): "74,5%",
        ("1225", "10000"): "12,3%",
        ("15", "10000"): "0,2%",
        ("-15", "10000"): "-0,2%",
        ("15", "-10000"): "-0,2%",
        ("-4", "10000"): "0,0%",
        ("1499999999.9999", "1000000000000"): "0,1%",
        ("12345", "1"): "1234500,0%",
        ("1", "0"): None,
    }
    fractions = [tuple(map(Decimal, pair)) for pair in expected]
    df = create_local_df(spark, fractions, "top decimal(38,4), bottom decimal(38,4)")
    formatted_rows = df.select(
        format_percentage(F.col("top"), F.col("bottom"))
    ).collect()
    assert [text for (text,) in formatted_rows] == list(expected.values())


@pytest.fixture(scope="module")
def odd_mart(spark, odd_folder):
    return materialize_mart(DraftMart(read_files(spark, odd_folder)))


@pytest.fixture(scope="module")
def cell_by_cell(odd_mart):
    denormalized_facts = {}
    for fact in FACTS:
        denormalized_facts[fact.name] = (
            odd_mart.star(fact, *odd_mart.attributes(fact)).toArrow().to_pylist()
        )
    return ReferenceEvaluator(
        denormalized_facts, odd_mart["dim_snapshot"].toArrow().to_pylist()
    )


@pytest.mark.parametrize(
    ("levels", "where"),
    [
        (Levels.rollup("branch_code", "segment", within=["snapshot_id"]), {}),
        (
            Levels.cube("snapshot_year", "gender", "is_par30"),
            {"officer_role": ["Commercial", None]},
        ),
        (
            Levels.rollup("month", "class_label"),
            {"snapshot_year": [2024], "gender": ["Homme"]},
        ),
        (
            Levels.cube("month", "is_written_off"),
            {"snapshot_id": [20230930], "month": [1, 10]},
        ),
        (
            Levels.rollup("is_par90", within=["snapshot_label"]),
            {"is_par90": [False], "quarter": [3]},
        ),
    ],
    ids=lambda value: "-".join(getattr(value, "attributes", value)),
)
def test_all_numeric_measures_match_reference_evaluator(
    spark, odd_mart, cell_by_cell, levels, where
):
    rows = (
        measure_evaluator(spark, odd_mart, by=levels, where=where).toArrow().to_pylist()
    )
    assert {row["total_mask"] for row in rows} == set(levels.masks)
    for row in rows:
        group_keys = [
            name
            for name in levels.attributes
            if not row["total_mask"] & levels.bit(name)
        ]
        assert all(row[name] in where[name] for name in group_keys if name in where)
        expected = cell_by_cell.measures(
            {**where, **{name: [row[name]] for name in group_keys}}
        )
        actual = {
            name: row[name] if row[name] is None else float(row[name])
            for name in expected
        }
        assert actual == pytest.approx(expected), {
            name: row[name] for name in group_keys
        }
