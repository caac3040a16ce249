"""Tests that approximate aggregations are within tolerance of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from loanbook.risk.borrowers import approx_borrower_reach
from loanbook.risk.profiles import approx_balance_quantiles
from loanbook.specs import build_sql
from tests.books import collect_as_dict
from tests.comparison import run_sql


@pytest.fixture(params=["generated", "odd"])
def folder(request, data_dir, odd_folder):
    return odd_folder if request.param == "odd" else data_dir / "sf0.1"


def test_borrower_reach_is_within_five_percent(spark, folder):
    estimates = collect_as_dict(
        approx_borrower_reach(spark, folder),
        "period branch_code",
        "borrowers loan_months",
    )
    exact_rows = run_sql(folder, build_sql("exact_borrower_reach")).to_pylist()
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        borrowers, loan_months = estimates[row["period"], row["branch_code"]]
        assert borrowers == pytest.approx(row["borrowers"], rel=0.05)
        assert loan_months == row["loan_months"]


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    groups = defaultdict(list)
    for loan in run_sql(folder, build_sql("fact_loan_snapshot")).to_pylist():
        for branch in (loan["branch_code"], "all"):
            groups[loan["snapshot_id"], branch, "outstanding"].append(
                float(loan["outstanding"])
            )
            if loan["dpd"] > 0:
                groups[loan["snapshot_id"], branch, "dpd"].append(loan["dpd"])
    key = "snapshot_id branch_code metric percent"
    estimates = collect_as_dict(
        approx_balance_quantiles(spark, folder), key, "value_count value"
    )
    assert len(estimates) == 6 * len(groups)
    for (*group, percent), (count, value) in estimates.items():
        values = sorted(groups[tuple(group)])
        assert count == len(values)
        assert value in values
        assert 100 * bisect_left(values, value) <= (percent + 1) * count
        assert 100 * bisect_right(values, value) >= (percent - 1) * count
