"""Tests that a mart persists its build settings and enforces them on later loads."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from loanbook import Settings, read_files, read_mart, refresh_mart
from loanbook.mart import schema
from loanbook.plans.incremental import load_snapshots, merge_payments
from loanbook.plans.refresh import load_facts
from loanbook.plans.roll_forward import roll_forward
from tests.books import collect_as_dict, write_tables
from tests.comparison import assert_same_rows

LATER_SETTINGS = Settings(
    snapshot_dates=(date(2024, 9, 30), date(2025, 9, 30)), cutoff=date(2025, 9, 30)
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = {
        "branches": [("K01",)],
        "loans": [
            ("K01OLD", None, "2024-01-01", None, 100, "DC"),
            ("K01NEW", None, "2026-02-01", None, 70, "DC"),
        ],
        "loan_schedule": [("K01OLD", "2025-03-01", 100), ("K01NEW", "2027-01-01", 70)],
        "repayments": [("K01OLD", "2025-03-01", "2025-03-05", 100)],
    }
    return write_tables(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="module")
def payments(spark, source):
    return read_files(spark, source).raw("repayments")


@pytest.fixture(scope="module")
def unpaid_mart(spark, source, payments):
    book = read_files(spark, source, LATER_SETTINGS).with_tables(
        repayments=payments.limit(0)
    )
    return refresh_mart(spark, book, source / "mart")


@pytest.fixture
def location(unpaid_mart, tmp_path):
    return shutil.copytree(unpaid_mart.store.location, tmp_path / "mart")


def test_merge_without_explicit_settings_matches_full_refresh(
    spark, source, payments, location
):
    assert merge_payments(spark, payments, location, "march")
    merged_df = read_mart(spark, location)[schema.FACT_INSTALLMENT]
    assert collect_as_dict(merged_df, "loan_id", "principal_collected") == {
        "K01OLD": 100
    }
    assert_same_rows(
        merged_df, refresh_mart(spark, source, location)[schema.FACT_INSTALLMENT]
    )


def test_rejected_merge_can_be_retried_with_same_batch_id(spark, payments, location):
    with pytest.raises(ValueError, match="cutoff = 2025-09-30"):
        merge_payments(spark, payments, location, "march", Settings())
    assert merge_payments(spark, payments, location, "march", LATER_SETTINGS)


def test_merge_reports_stale_snapshots(spark, source, payments, location, caplog):
    merge_payments(spark, payments, location, "march")
    stale_dates = read_mart(spark, location).stale_snapshots
    assert (
        stale_dates == [date(2025, 9, 30)]
        and "snapshots of 2025-09-30 lack" in caplog.text
    )
    totals_df = load_snapshots(spark, source, location, stale_dates)
    assert collect_as_dict(totals_df, "snapshot_id", "outstanding") == {
        20240930: 100,
        20250930: 0,
    }
    assert read_mart(spark, location).stale_snapshots == []


def test_snapshot_after_calendar_end_extends_calendar(spark, source, location):
    load_snapshots(spark, source, location, [date(2026, 9, 30)])
    mart = read_mart(spark, location)
    assert mart.settings.calendar_end == date(2026, 12, 31)
    assert mart.store.read(schema.QUARANTINE).isEmpty()
    for fact in (schema.FACT_LOAN_SNAPSHOT, schema.FACT_DISBURSEMENT):
        rows = mart.star(fact, "snapshot_id", "loan_id", "year_month").collect()
        assert (20260930, "K01NEW", "2026-02") in rows


def test_conflicting_settings_and_dates_before_calendar_start_are_rejected(
    spark, source, location
):
    high_tolerance_book = read_files(
        spark, source, replace(LATER_SETTINGS, tolerance=Decimal(5))
    )
    with pytest.raises(ValueError, match="tolerance = 1"):
        load_snapshots(spark, high_tolerance_book, location, [date(2025, 6, 30)])
    with pytest.raises(ValueError, match="tolerance = 1"):
        roll_forward(spark, high_tolerance_book, location, date(2026, 9, 30))
    with pytest.raises(ValueError, match="calendar_start"):
        load_snapshots(spark, source, location, [date(2014, 9, 30)])
    with pytest.raises(ValueError, match="calendar_end = 2025-12-31"):
        load_facts(
            spark,
            high_tolerance_book.with_settings(calendar_end=date(2030, 1, 1)),
            location,
        )
    assert read_mart(spark, location).settings == LATER_SETTINGS

    load_facts(spark, high_tolerance_book, location)
    assert read_mart(spark, location).settings == high_tolerance_book.settings
