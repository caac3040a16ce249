"""Tests for physical plan properties that timings on small tables would not reveal."""

from __future__ import annotations

import re

import pytest

from loanbook import read_files
from loanbook.cli import discover_jobs
from loanbook.operators import frames
from tests.books import make_book, session_conf

JOBS = discover_jobs()

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(scope="module")
def plan(spark, odd_folder):
    book = read_files(spark, odd_folder)

    def get_physical_plan(name: str, conf=NO_BROADCAST_CONF) -> str:
        with session_conf(spark, conf):
            return (
                JOBS[name](spark, book)._jdf.queryExecution().executedPlan().toString()
            )

    return get_physical_plan


def find_file_scans(plan_text: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "activity_report",
        "arrears_migration",
        "arrears_projection",
        "branch_portfolio_at_risk",
        "daily_outstanding",
        "filter_replacement",
        "late_posting_restatement",
        "loan_star_view",
        "repayment_rate_ytd",
        "vintage_curves",
    ],
)
def test_ledger_is_scanned_once_without_python_udfs_or_cross_joins(plan, name):
    plan_text = plan(name)
    assert (
        len(find_file_scans(plan_text, "repayments"))
        == len(find_file_scans(plan_text, "loan_schedule"))
        == 1
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan_text)
    plan_above_scan = plan_text[
        : plan_text.index(find_file_scans(plan_text, "loan_schedule")[0])
    ]
    assert (
        "partial_sum" in plan_above_scan.rsplit("Exchange", 1)[1]
    ), "entries are shuffled one by one"


def test_scan_pushes_down_date_filters_and_prunes_columns(plan):
    (repayments_scan,) = find_file_scans(plan("repayment_rate_monthly"), "repayments")
    assert "LessThanOrEqual(paid_date,2024-09-30)" in repayments_scan
    assert "GreaterThanOrEqual(due_date,2021-01-01)" in repayments_scan
    assert "posted_at" not in repayments_scan


def test_calendar_filter_is_pushed_down_to_repayments_scan(plan):
    assert any(
        ">= 20240101" in scan
        for scan in find_file_scans(plan("cross_fact_filters"), "repayments")
    )


def test_reports_scan_only_required_tables(plan):
    def get_scanned_tables(name: str) -> set[str]:
        return set(re.findall(r"/(\w+)\.parquet", plan(name)))

    assert get_scanned_tables("arrears_profile") == {
        "loans",
        "loan_schedule",
        "repayments",
    }
    assert get_scanned_tables("production_report") == {"loans", "applications"}
    assert "repayments" not in get_scanned_tables("check_columns")


def test_due_date_is_pruned_when_arrears_are_not_needed(plan):
    plan_text = plan("activity_report")
    for table in ("loan_schedule", "repayments"):
        (scan,) = find_file_scans(plan_text, table)
        assert "due_date" not in scan


def test_monthly_rows_are_not_shuffled_after_explode(plan):
    for conf in (NO_BROADCAST_CONF, {}):
        plan_above_explode, _ = plan("arrears_spells", conf).split(
            "Generate explode(sequence"
        )
        assert "Exchange" not in plan_above_explode


@pytest.mark.parametrize("rows", [3000, 6000])
def test_duplicate_audit_aggregates_only_in_fixed_size_partitions(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    payments = [("POOLED", "2024-08-01", None, i // 2) for i in range(rows)]
    audit_df = JOBS["source_duplicate_audit"](
        spark, make_book(spark, repayments=payments)
    )
    audit_df = audit_df.where("table_name = 'repayments'")
    plan_text = audit_df._jdf.queryExecution().executedPlan().toString()
    num_partitions = max(rows // 100, spark.sparkContext.defaultParallelism)
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_text)
        == [str(num_partitions)] * 2
    )
    assert (
        "Aggregate" not in plan_text.rsplit("Exchange", 1)[1]
    ), "a whole input split is grouped"
    assert audit_df.collect() == [("repayments", rows, 0, 1, 1, 1, rows // 2, rows)]
