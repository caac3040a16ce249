"""Tests for outstanding principal and days past due."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanbook import Settings
from loanbook.functions.dates import last_day_of, to_month_number
from loanbook.ledger.history import monthly_positions
from loanbook.ledger.installments import installments
from loanbook.ledger.positions import loan_positions
from loanbook.ledger.scope import (
    disbursed_loans,
    filter_to_production_periods,
    stock_loans,
)
from loanbook.risk.portfolio import branch_portfolio_at_risk
from tests.books import collect_as_dict, make_book

SNAPSHOT = date(2024, 9, 30)

# Each case holds the status and optional settlement date, the schedule as due:amount, payments as
# due/paid:amount (all dates in 2024), and the expected outstanding principal, days past due and
# arrears class as of 30 September.
CASES = {
    "paid on time": ("DC", "06-30:100 12-31:100", "06-30/06-30:100", (100, 0, 1)),
    "due on the day": ("DC", "09-30:100", "", (100, 0, 1)),
    "1 day late": ("DC", "09-29:100", "", (100, 1, 2)),
    "30 days late": ("DC", "08-31:100", "", (100, 30, 2)),
    "31 days late, in part": ("DC", "08-30:10 12-31:90", "", (100, 31, 3)),
    "90 days late": ("DC", "07-02:100", "", (100, 90, 3)),
    "91 days late": ("DC", "07-01:100", "", (100, 91, 4)),
    "120 days late": ("DC", "06-02:100", "", (100, 120, 4)),
    "121 days late": ("DC", "06-01:100", "", (100, 121, 5)),
    "at the tolerance": ("DC", "06-01:100", "06-01/06-01:99", (1, 0, 1)),
    "above the tolerance": (
        "DC",
        "06-01:100",
        "06-01/06-01:98.99",
        (Decimal("1.01"), 121, 5),
    ),
    "paid afterwards": ("DC", "08-30:100", "08-30/10-01:100", (100, 31, 3)),
    "overpayment stays put": (
        "DC",
        "07-01:100 08-31:100",
        "07-01/07-01:200",
        (0, 30, 2),
    ),
    "no schedule": ("DC", "", "06-01/06-01:50", (-50, 0, 1)),
    "split rows": (
        "DC",
        "08-30:60 08-30:40",
        "08-30/08-30:70 08-30/09-30:30",
        (0, 0, 1),
    ),
    "wrong due date": ("DC", "08-30:100", "08-31/08-31:100", (0, 31, 3)),
    "prepayment": ("DC", "12-31:100", "12-31/09-01:40", (60, 0, 1)),
    "unscheduled reversal": ("DC", "", "06-01/06-01:-20", (20, 0, 1)),
    "empty ledger": ("DC", "", "", (0, 0, 1)),
    "settled the next day": ("SD 10-01", "12-31:100", "12-31/10-01:100", (100, 0, 1)),
    "settled on the day": ("SD 09-30", "09-30:100", "09-30/09-30:100", None),
    "written off": ("PE", "06-01:100", "", None),
    "never disbursed": ("ND", "06-01:100", "", None),
}


def loan_id(case: str) -> str:
    return f"K01 {case}".upper()


def entries(case: str, text: str) -> list[tuple]:
    parsed = (entry.split(":") for entry in text.split())
    return [
        (
            loan_id(case),
            *(f"2024-{month_day}" for month_day in dates.split("/")),
            amount,
        )
        for dates, amount in parsed
    ]


@pytest.fixture(scope="module")
def book(spark):
    loans, schedule, payments = [], [], []
    for case, (status_spec, schedule_spec, payments_spec, _) in CASES.items():
        status, _, settled = status_spec.partition(" ")
        settled_date = f"2024-{settled}" if settled else None
        loans.append((loan_id(case), None, "2024-01-10", settled_date, 999, status))
        schedule += entries(case, schedule_spec)
        payments += entries(case, payments_spec)
    return make_book(spark, loans=loans, loan_schedule=schedule, repayments=payments)


@pytest.fixture(scope="module", params=["on dates", "at month-ends"])
def positions(request, book):
    if request.param == "on dates":
        positions_df = loan_positions(book, stock_loans(book), [SNAPSHOT])
    else:
        history_df = monthly_positions(
            book, stock_loans(book), book.settings.history_months
        )
        positions_df = history_df.where("snapshot_id = 20240930")
    return collect_as_dict(positions_df, "loan_id", "outstanding dpd class_id")


@pytest.mark.parametrize("case", CASES)
def test_position(positions, case):
    assert positions.get(loan_id(case)) == CASES[case][-1]


def test_overdue_installment_puts_full_balance_at_risk(spark, book):
    (row,) = branch_portfolio_at_risk(spark, book).collect()
    assert (row.active_loans, row.outstanding) == (20, Decimal("1132.01"))
    at_risk = [
        ratio * 1132.01
        for ratio in (row.par30_ratio, row.par90_ratio, row.par120_ratio)
    ]
    assert at_risk == pytest.approx([601.01, 301.01, 101.01])


def test_tolerance_and_thresholds_are_configurable(book):
    strict_book = book.with_settings(
        tolerance=Decimal(0), arrears_thresholds=(7, 14, 200)
    )
    actual = collect_as_dict(
        loan_positions(strict_book, stock_loans(strict_book), [SNAPSHOT]),
        "loan_id",
        "dpd class_id",
    )
    assert actual[loan_id("at the tolerance")] == (121, 4)
    assert actual[loan_id("1 day late")] == (1, 2)


def test_collections_are_matched_by_due_date_up_to_cutoff(book):
    installments_df = installments(book, disbursed_loans(book))
    collected = collect_as_dict(
        installments_df, "loan_id due_date_id", "principal_collected"
    )
    assert collected[loan_id("overpayment stays put"), 20240701] == 200
    assert collected[loan_id("paid afterwards"), 20240830] == 0
    assert collected[loan_id("wrong due date"), 20240830] == 0
    assert collected[loan_id("written off"), 20240601] == 0
    assert (loan_id("wrong due date"), 20240831) not in collected
    assert (loan_id("never disbursed"), 20240601) not in collected


def test_production_periods_are_inclusive_and_non_overlapping(spark):
    starts = [
        "2023-12-31",
        "2024-01-01",
        "2024-06-30",
        "2024-07-01",
        "2024-09-30",
        "2024-10-01",
    ]
    two_snapshots = Settings(snapshot_dates=(date(2024, 6, 30), SNAPSHOT))
    book = make_book(
        spark, loans=[(start, None, start, None, 1, "DC") for start in starts]
    )
    assert collect_as_dict(
        filter_to_production_periods(book["loans"], two_snapshots),
        "loan_id",
        "snapshot_id",
    ) == {
        "2024-01-01": 20240630,
        "2024-06-30": 20240630,
        "2024-07-01": 20240930,
        "2024-09-30": 20240930,
    }


MONTHS = range(to_month_number(date(2023, 11, 1)), to_month_number(date(2024, 4, 1)))
MONTH_ENDS = [last_day_of(month) for month in MONTHS]
LOAN_IDS = ["K01A", "K01B", "K02C", "K02D"]

near_month_ends = [
    end + timedelta(days=offset) for end in MONTH_ENDS for offset in (-45, 0, 1)
]
days = st.sampled_from([*near_month_ends, None])
amounts = st.sampled_from([100, 99, Decimal("98.9999"), -100, 50, 0, None])
holders = st.sampled_from([*LOAN_IDS, None])


def brute_force_positions(loan_lifespans, schedule, payments) -> dict:
    result = {}
    for loan, (start, settled) in zip(LOAN_IDS, loan_lifespans):
        for as_of in MONTH_ENDS:
            if start is None or start > as_of or (settled and settled <= as_of):
                continue
            balances = defaultdict(Decimal)
            for entry_loan, due, amount in schedule:
                if entry_loan == loan and amount is not None:
                    balances[due] += amount
            due_dates = [due for due in balances if due and due <= as_of]
            for entry_loan, due, paid, amount in payments:
                if entry_loan == loan and amount is not None and paid and paid <= as_of:
                    balances[due] -= amount
            dpd = max(
                ((as_of - due).days for due in due_dates if balances[due] > 1),
                default=0,
            )
            result[loan, as_of] = (sum(balances.values()), dpd)
    return result


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow],
)
@given(
    lives=st.lists(st.tuples(days, st.none() | days), min_size=4, max_size=4),
    schedule=st.lists(st.tuples(holders, days, amounts), min_size=12, max_size=30),
    payments=st.lists(
        st.tuples(holders, days, days, amounts), min_size=40, max_size=80
    ),
)
def test_snapshot_and_monthly_positions_match_brute_force(
    spark, lives, schedule, payments
):
    loans = [
        (loan, None, *lifespan, 1, "DC") for loan, lifespan in zip(LOAN_IDS, lives)
    ]
    book = make_book(spark, loans=loans, loan_schedule=schedule, repayments=payments)
    expected = brute_force_positions(lives, schedule, payments)
    for positions_df in (
        loan_positions(book, stock_loans(book), MONTH_ENDS),
        monthly_positions(book, stock_loans(book), MONTHS),
    ):
        assert (
            collect_as_dict(positions_df, "loan_id snapshot_date", "outstanding dpd")
            == expected
        )
