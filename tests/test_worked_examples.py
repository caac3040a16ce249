"""Test hand-calculated results for a small loan book, and invariants that hold across jobs.

    loan   officer  client  start       status  schedule                      paid
    GOOD   G1       ANN     2023-01-10  open    100 due 2023-06, 300 in 2030  on time, posted late
    LATE   G2       ANN     2023-01-20  open    200 due 2024-03, 200 2024-06  50, 45 days late
    CURED  G2       BOB     2023-02-01  settled 100 due 2023-08               2023-11-15
    LOST   G1       BOB     2024-01-05  lost    500 due 2024-02               100, then 150 in June

LOST, the written-off loan, was transferred to a recovery officer on 2024-04-10.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import pytest

from loanbook import Settings, read_files
from loanbook.audits.allocation import par_by_allocation
from loanbook.audits.posting import late_posting_restatement
from loanbook.audits.tables import source_duplicate_audit, source_orphan_audit
from loanbook.mart.facts import fact_installment, fact_loan_snapshot
from loanbook.reports.officers import (
    officer_vintage,
    top_officers,
    top_officers_per_branch,
)
from loanbook.risk.borrowers import borrower_retention
from loanbook.risk.cohorts import collection_curves, vintage_curves
from loanbook.risk.concentration import borrower_exposure
from loanbook.risk.losses import write_off_losses
from loanbook.risk.maturities import early_settlements, maturity_ladder
from loanbook.risk.movement import arrears_migration, outstanding_bridge
from loanbook.risk.origination import first_payment_default, originator_vintage
from loanbook.risk.peers import like_for_like_risk
from loanbook.risk.portfolio import overdue_installments, par_with_write_offs
from loanbook.risk.profiles import risk_by_loan_age
from loanbook.risk.roll_rates import arrears_spells
from loanbook.risk.transfers import loan_transfers, recovery_performance
from tests.books import collect_as_dict, make_book

THEN, NOW = 20230930, 20240930
G1 = "GEST-002"
G2 = "GEST-003"
RECOVERY = "GEST-001"


@pytest.fixture(scope="module")
def book(spark):
    return make_book(
        spark,
        branches=[("K01",)],
        officers=[("G1",), ("G2",), ("900K01",)],
        members=[("ANN", "2015-01-01"), ("BOB", "2022-12-01")],
        individuals=[("ANN", "F"), ("BOB", "M")],
        applications=[
            ("GOOD", "G1", None, "ANN", "2023-01-01"),
            ("LATE", "G2", None, "ANN", "2023-01-01"),
            ("CURED", "G2", None, "BOB", "2023-01-01"),
            ("LOST", "G1", None, "BOB", "2024-01-01"),
            ("LOST", "900K01", None, "BOB", "2024-04-10 09:00"),
        ],
        loans=[
            ("K01GOOD", "GOOD", "2023-01-10", None, 400, "DC"),
            ("K01LATE", "LATE", "2023-01-20", None, 400, "DC"),
            ("K01CURED", "CURED", "2023-02-01", "2023-12-20", 100, "SD"),
            ("K01LOST", "LOST", "2024-01-05", None, 500, "PE"),
        ],
        loan_schedule=[
            *[("K01GOOD", "2023-06-10", 100), ("K01GOOD", "2030-01-10", 300)],
            *[("K01LATE", "2024-03-01", 200), ("K01LATE", "2024-06-01", 200)],
            *[("K01CURED", "2023-08-01", 100), ("K01LOST", "2024-02-05", 500)],
        ],
        repayments=[
            ("K01GOOD", "2023-06-10", "2023-06-10", 100, "2023-10-02"),
            ("K01LATE", "2024-03-01", "2024-04-15", 50),
            ("K01CURED", "2023-08-01", "2023-11-15", 100),
            ("K01LOST", "2024-02-05", "2024-02-05", 100),
            ("K01LOST", "2024-02-05", "2024-06-20", 150),
        ],
    )


@pytest.fixture(scope="module")
def odd(spark, odd_folder):
    return read_files(spark, odd_folder)


@pytest.fixture(scope="module")
def odd_snapshot(spark, odd):
    return fact_loan_snapshot(spark, odd).collect()


def at(snapshot_id: int, df) -> list[tuple]:
    """Return the sorted rows for a snapshot, without the leading snapshot_id column."""
    return sorted(row[1:] for row in df.collect() if row.snapshot_id == snapshot_id)


def sum_by_key(rows, key_cols: str, amount_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[tuple(row[name] for name in key_cols.split())] += row[amount_col]
    return totals


def test_migration_between_arrears_classes(spark, book):
    assert at(NOW, arrears_migration(spark, book)) == [
        (1, 1, 1, 300, 300, 0.5),
        (1, 5, 1, 400, 350, 0.5),
        (3, 0, 1, 100, 0, 1.0),
    ]


def test_outstanding_bridge_reconciles_to_closing_balance(spark, book, odd):
    assert at(NOW, outstanding_bridge(spark, book)) == [
        ("K01", "outstanding", 800, 0, -50, 100, 650),
        ("K01", "par30_amount", 100, 0, 350, 100, 350),
    ]
    for row in outstanding_bridge(spark, odd).collect():
        assert (
            row.opening + row.entered + row.continuing_change - row.departed
            == row.closing
        )


def test_cured_loan_stays_in_cohort_ever_par30_count(spark, book):
    curve_df = vintage_curves(spark, book).where("cohort = '2023-02'")
    actual = collect_as_dict(curve_df, "months_on_book", "par30_share ever_par30_loans")
    assert actual == {age: (age in (7, 8), age >= 7) for age in range(20)}


def test_collection_curves_by_days_after_due_date(spark, book):
    curves_df = collection_curves(spark, book).where(
        "year_month IN ('2023-08', '2024-03')"
    )
    assert collect_as_dict(curves_df, "year_month horizon_days", "collected_share") == {
        **{("2023-08", days): days >= 120 for days in (0, 30, 90, 120, 365)},
        **{("2024-03", days): 0.25 * (days >= 90) for days in (0, 30, 90, 120)},
    }


def test_arrears_spells_end_on_cure_and_are_never_adjacent(spark, book, odd):
    assert sorted(arrears_spells(spark, book).collect()) == [
        ("K01CURED", 20230930, 20231031, 2, 91, 100, "cured"),
        ("K01LATE", 20240430, 20240930, 6, 213, 350, "open"),
    ]
    for spell, next_spell in pairwise(sorted(arrears_spells(spark, odd).collect())):
        end_month, next_start_month = (
            date_key // 10_000 * 12 + date_key // 100 % 100
            for date_key in (spell.last_snapshot_id, next_spell.first_snapshot_id)
        )
        assert spell.loan_id != next_spell.loan_id or next_start_month > end_month + 1


def test_borrower_returning_within_90_days_is_retained(spark, book):
    assert sorted(borrower_retention(spark, book).collect()) == [
        (2023, 1, 2, 0, 1, 1, 1.0),
        (2023, 2, 1, 0, 0, 0, None),
        (2024, 2, 1, 1, 0, 0, None),
    ]


def test_borrower_exposure_includes_contagion_from_delinquent_loan(spark, book):
    assert at(NOW, borrower_exposure(spark, book)) == [
        ("ANN", 2, 1, 650, 213, 350, 300, "K01LATE")
    ]


def test_late_posting_restates_one_loan(spark, book):
    assert at(THEN, late_posting_restatement(spark, book)) == [
        ("K01", 800, 900, 100, 500, 1, 1)
    ]


def test_losses_and_par_include_written_off_loan(spark, book):
    assert write_off_losses(spark, book).collect() == [
        (2024, "K01", 1, 500, 500, 250, 250, 0.5)
    ]
    assert at(NOW, par_with_write_offs(spark, book)) == [
        ("K01", 650, 350, 1, 250, 250, 350 / 650, 600 / 900)
    ]


def test_oldest_overdue_installment_determines_days_past_due(
    spark, book, odd, odd_snapshot
):
    assert at(NOW, overdue_installments(spark, book)) == [
        ("K01LATE", date(2024, 3, 1), 200, 50, 150, 213, True),
        ("K01LATE", date(2024, 6, 1), 200, 0, 200, 121, False),
    ]
    oldest_df = overdue_installments(spark, odd).where("is_oldest")
    key_cols = "snapshot_id loan_id"
    assert sum_by_key(oldest_df.collect(), key_cols, "days_late") == sum_by_key(
        odd_snapshot, key_cols, "dpd"
    )


def test_risk_by_age_and_tenure(spark, book):
    assert at(THEN, risk_by_loan_age(spark, book)) == [
        ("181-365", "established", 2, 700, None, None),
        ("181-365", "new", 1, 100, 1.0, None),
    ]


def test_officer_rankings(spark, book):
    top_officers_df = top_officers(spark, book, n=1).where("scope = 'commercial'")
    assert at(THEN, top_officers_df) == [
        ("commercial", 1, G2, "Commercial", 2, 500, 0.2)
    ]
    assert at(THEN, top_officers_per_branch(spark, book)) == [
        ("K01", 1, G2, 2, 500, 0.2, None),
        ("K01", 2, G1, 1, 300, None, 0.2),
    ]


def test_vintage_reports_attribute_loss_to_current_or_originating_officer(spark, book):
    current_officer_rows = at(NOW, officer_vintage(spark, book))
    assert current_officer_rows == [
        (RECOVERY, "Recouvrement", 1, 500, 500, 1.0, 1.0, None)
    ]
    assert at(NOW, originator_vintage(spark, book)) == [
        (G1, 1, 500, 1, 1, 500, 500, 1.0)
    ]


def test_null_and_unknown_originators_are_grouped_together(spark):
    book = make_book(
        spark,
        officers=[("900K01",)],
        applications=[
            *[
                ("A", None, None, None, "2024-01-01"),
                ("A", "900K01", None, None, "2024-06-01"),
            ],
            *[
                ("B", "NOBODY", None, None, "2024-01-01"),
                ("B", "900K01", None, None, "2024-06-01"),
            ],
            *[
                ("C", "NOBODY", None, None, "2024-01-01"),
                ("C", "NO_ONE", None, None, "2024-06-01"),
            ],
        ],
        loans=[(f"K01{ref}", ref, "2024-02-01", None, 10, "DC") for ref in "ABC"],
    )
    assert at(NOW, originator_vintage(spark, book)) == [(None, 3, 30, 2, 2, 0, 0, 0.0)]


def test_first_payment_default_rate(spark, book):
    assert at(THEN, first_payment_default(spark, book)) == [("K01", 3, 2, 500, 2 / 3)]


def test_maturity_ladder_reconciles_to_snapshot(spark, book, odd, odd_snapshot):
    assert at(NOW, maturity_ladder(spark, book)) == [
        ("K01", ">730", 1, 300, 300 / 650),
        ("K01", "overdue", 2, 350, 350 / 650),
    ]
    ladder_rows = maturity_ladder(spark, odd).collect()
    key_cols = "snapshot_id branch_code"
    assert sum_by_key(ladder_rows, key_cols, "outstanding") == sum_by_key(
        odd_snapshot, key_cols, "outstanding"
    )


def test_early_settlements_exclude_loans_settled_before_start_date(spark):
    settlement_dates = {
        "K01EARLY": "2024-04-01",
        "K01MARGIN": "2024-05-02",
        "K01ODD": "2024-01-15",
    }
    book = make_book(
        spark,
        loans=[
            (loan, None, "2024-02-01", day, 80, "SD")
            for loan, day in settlement_dates.items()
        ],
        loan_schedule=[(loan, "2024-06-01", 80) for loan in settlement_dates],
    )
    assert early_settlements(spark, book).collect() == [
        (2024, "K01", 2, 1, 0, 80, 61.0, 0.5)
    ]


@pytest.mark.parametrize(("last_payment", "at_risk"), [(98, 2), (99, 0)])
def test_tolerance_does_not_accumulate_across_paid_installments(
    spark, last_payment, at_risk
):
    payments = {"2024-02-01": 100, "2024-03-01": 100, "2024-04-01": last_payment}
    book = make_book(
        spark,
        Settings(snapshot_dates=(date(2024, 9, 30),)),
        loans=[("K01A", None, "2024-01-01", None, 300, "DC")],
        loan_schedule=[("K01A", day, 100) for day in payments],
        repayments=[("K01A", day, day, amount) for day, amount in payments.items()],
    )
    expected = ("K01", 100 - last_payment, at_risk, at_risk, 0)
    assert at(NOW, par_by_allocation(spark, book)) == [expected]


def test_loan_transfer_and_subsequent_recovery(spark, book):
    book_with_duplicates = book.with_tables(
        applications=book.raw("applications").union(book["applications"])
    )
    assert loan_transfers(spark, book_with_duplicates).collect() == [
        (
            "K01LOST",
            datetime(2024, 4, 10, 9),
            "K01",
            G1,
            RECOVERY,
            "Recouvrement",
            400,
            65,
        )
    ]
    assert recovery_performance(spark, book).collect() == [
        (2024, RECOVERY, "Recouvrement", 1, 400, 150, 0.375, 0)
    ]


def test_payments_are_attributed_to_latest_same_day_transfer(spark):
    assignments = {"01-01": "A", "05-01 09:00": "B", "05-01 15:00": "C", "07-01": "A"}
    book = make_book(
        spark,
        officers=list(zip("ABC")),
        applications=[
            ("D", code, None, None, f"2024-{time}")
            for time, code in assignments.items()
        ],
        loans=[("K01A", "D", "2024-01-01", None, 100, "DC")],
        loan_schedule=[("K01A", "2024-02-01", 100)],
        repayments=[("K01A", None, f"2024-0{month}-01", 33) for month in (5, 7, 8)],
    )
    recovery_df = recovery_performance(spark, book)
    assert collect_as_dict(
        recovery_df, "officer_label", "inherited_amount recovered_amount cleared_cases"
    ) == {
        "GEST-002": (67, 0, 0),
        "GEST-003": (67, 33, 0),
        "GEST-001": (34, 33, 1),
    }


def test_expected_and_actual_risk_have_the_same_total(spark, book, odd):
    assert at(THEN, like_for_like_risk(spark, book).where("attribute = 'gender'")) == [
        ("gender", "Femme", 2, 700, 0, 87.5, 0.0),
        ("gender", "Homme", 1, 100, 100, 12.5, 8.0),
    ]
    rows = like_for_like_risk(spark, odd).collect()
    key_cols = "snapshot_id attribute"
    actual = {
        key: float(amount)
        for key, amount in sum_by_key(rows, key_cols, "par30_amount").items()
    }
    assert dict(sum_by_key(rows, key_cols, "expected_par30_amount")) == pytest.approx(
        actual
    )


def test_source_audits_count_duplicate_and_orphan_records(spark):
    individuals = [
        ("ANN", "F"),
        ("ann ", "F"),
        ("BOB", "M"),
        ("BOB", "F"),
        ("EVE", "F"),
        (None, "F"),
    ]
    book = make_book(spark, members=[("ANN",), ("EVE",)], individuals=individuals)
    duplicates_df = source_duplicate_audit(spark, book).where(
        "table_name = 'individuals'"
    )
    assert duplicates_df.collect() == [("individuals", 6, 1, 3, 2, 1, 1, 2)]
    assert source_orphan_audit(spark, book).collect() == [
        ("individuals", "members", "BOB", 2)
    ]
