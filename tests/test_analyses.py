"""Worked examples for the risk analyses and audits, using non-default parameters."""

from __future__ import annotations

from datetime import date

import pytest

from loanbook import Settings
from loanbook.audits.allocation import par_by_allocation
from loanbook.audits.posting import posting_completeness
from loanbook.audits.sampling import audit_sample
from loanbook.risk.concentration import borrower_concentration, top_loans
from loanbook.risk.daily import daily_outstanding
from loanbook.risk.losses import loan_loss_provisions
from loanbook.risk.movement import par_mix_and_rate
from loanbook.risk.roll_rates import arrears_projection
from tests.books import collect_as_dict, make_book

SINGLE_SNAPSHOT_SETTINGS = Settings(snapshot_dates=(date(2024, 9, 30),))
BALANCES = {"K01A": 10, "K01B": 30, "K01C": 30, "K01D": 5, "K01E": 45}


@pytest.fixture(scope="module")
def book(spark):
    """Loan book with five performing loans, each to a different borrower."""
    return make_book(
        spark,
        SINGLE_SNAPSHOT_SETTINGS,
        members=list(zip(BALANCES)),
        companies=list(zip(BALANCES)),
        applications=[(loan, None, None, loan) for loan in BALANCES],
        loans=[(loan, loan, "2024-01-01", None, 1, "DC") for loan in BALANCES],
        loan_schedule=[
            (loan, "2030-01-01", balance) for loan, balance in BALANCES.items()
        ],
    )


def test_sample_point_on_boundary_selects_earlier_loan(spark, book):
    # Cumulative balances are 10, 40, 70, 75 and 120; sample points are 10, 30, 50, 70, 90 and 110.
    sampled = collect_as_dict(
        audit_sample(spark, book, points=6), "loan_id", "hits represented_amount"
    )
    assert sampled == {
        "K01A": (1, 20),
        "K01B": (1, 20),
        "K01C": (2, 40),
        "K01E": (2, 40),
    }


def test_top_loans_includes_ties_at_cutoff(spark, book):
    overall_df = top_loans(spark, book, n=2).where("slice_type = 'all'")
    assert collect_as_dict(overall_df, "loan_id", "loan_rank") == {
        "K01E": 1,
        "K01B": 2,
        "K01C": 2,
    }


def test_gini_matches_pairwise_definition(spark, book):
    balances = BALANCES.values()
    row = borrower_concentration(spark, book).where("branch_code = 'all'").first()
    abs_diff_sum = sum(abs(a - b) for a in balances for b in balances)
    assert row.gini == pytest.approx(abs_diff_sum / (2 * len(balances) * sum(balances)))
    assert row.borrowers_for_half == 2


def test_provisions_round_half_up_per_loan(spark, book):
    (row,) = loan_loss_provisions(spark, book, rates=[0.05, 1, 1, 1, 1]).collect()
    assert (row.provision, row.charge) == (1 + 2 + 2 + 0 + 2, None)


def test_shift_towards_risky_branch_has_only_mix_effect(spark):
    loans = {
        "SAF1": "2023-01-01",
        "BAD1": "2023-01-01",
        "BAD2": "2024-01-01",
        "BAD3": "2024-01-01",
    }
    book = make_book(
        spark,
        loans=[(loan, None, start, None, 100, "DC") for loan, start in loans.items()],
        loan_schedule=[
            (loan, start if "BAD" in loan else "2030-01-01", 100)
            for loan, start in loans.items()
        ],
    )
    effects_df = par_mix_and_rate(spark, book, ["branch_code"]).where(
        "snapshot_id = 20240930"
    )
    assert collect_as_dict(effects_df, "attribute_value", "mix_effect rate_effect") == {
        "SAF": (0, 0),
        "BAD": (0.75 - 0.5, 0),
    }


def test_reallocation_clears_mistyped_due_date_but_not_real_shortfall(spark):
    book = make_book(
        spark,
        SINGLE_SNAPSHOT_SETTINGS,
        loans=[
            (loan, None, "2024-01-01", None, 1, "DC")
            for loan in ("K01TYPO", "K01SHORT")
        ],
        loan_schedule=[
            *[("K01TYPO", "2024-03-01", 100), ("K01TYPO", "2025-03-01", 700)],
            ("K01SHORT", "2024-03-01", 100),
        ],
        repayments=[
            ("K01TYPO", "2024-03-10", "2024-03-01", 100),
            ("K01SHORT", "2024-03-01", "2024-03-01", 60),
        ],
    )
    assert par_by_allocation(spark, book).collect() == [
        (20240930, "K01", 740, 740, 40, 1)
    ]


def test_projection_applies_observed_exit_rate_each_month(spark):
    settlement_dates = [None, None, "2024-09-15", "2024-09-15"]
    loans = [
        (f"K01{n}", None, "2024-01-01", day, 1, "DC")
        for n, day in enumerate(settlement_dates)
    ]
    projection_df = arrears_projection(
        spark, make_book(spark, loans=loans), observed_months=1, horizon=2
    )
    assert collect_as_dict(
        projection_df.where("expected_loans > 0"),
        "months_ahead state",
        "expected_loans",
    ) == {
        (0, 1): 2,
        (1, 1): 1,
        (1, 6): 1,
        (2, 1): 0.5,
        (2, 6): 1.5,
    }


def test_outstanding_opens_net_of_early_payments_and_clears_on_settlement(spark):
    book = make_book(
        spark,
        loans=[("K01A", None, "2020-01-02", "2020-01-04", 1, "SD")],
        loan_schedule=[("K01A", None, 100)],
        repayments=[("K01A", None, f"2020-01-0{day}", 10) for day in (1, 3, 4)],
    )
    daily_rows = daily_outstanding(
        spark, book, date(2020, 1, 1), date(2020, 1, 5)
    ).collect()
    assert [(row.active_loans, row.outstanding) for row in sorted(daily_rows)] == [
        (0, 0),
        (1, 90),
        (1, 80),
        (0, 0),
        (0, 0),
    ]


def test_month_exactly_at_threshold_is_not_flagged(spark):
    payments = {"2021-01-10": 90, "2021-02-10": 72, "2021-03-10": 10}
    book = make_book(
        spark,
        loans=[("K01A", None, "2020-01-01", None, 1, "DC")],
        loan_schedule=[("K01A", day, 100) for day in payments],
        repayments=[("K01A", None, day, amount) for day, amount in payments.items()],
    )
    flagged = posting_completeness(spark, book).where("looks_incomplete").collect()
    assert [row.year_month for row in flagged] == ["2021-03"]
