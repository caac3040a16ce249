"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from loanbook.cli import main
from loanbook.specs import build_sql
from tests.books import collect_as_dict, write_tables
from tests.comparison import run_sql


def test_list_prints_available_jobs(capsys):
    main(["list"])
    assert "quality_report" in capsys.readouterr().out.split()


def test_run_applies_settings_file(spark, odd_folder, tmp_path, capsys):
    settings_path = tmp_path / "rules.toml"
    settings_path.write_text('branch_labels = { K01 = "Centre" }')
    main(
        [
            "run",
            "dim_branch",
            "--source",
            str(odd_folder),
            "--settings",
            str(settings_path),
        ]
    )
    assert "Centre" in capsys.readouterr().out


def test_measure_writes_filtered_aggregates(spark, odd_folder, tmp_path):
    output = str(tmp_path / "result")
    query = "disbursed_loans --by branch_code --where snapshot_year=2023 --where year=2023,2024"
    main(["measure", *query.split(), "--source", str(odd_folder), "--output", output])
    assert collect_as_dict(
        spark.read.parquet(output), "branch_code", "disbursed_loans"
    ) == {
        row["slice_value"]: row["disbursed_loans"]
        for row in run_sql(odd_folder, build_sql("production_report")).to_pylist()
        if (row["snapshot_id"], row["slice_type"]) == (20230930, "branch")
    }


def test_failed_strict_refresh_exits_with_error_message(
    spark, odd_folder, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "refresh",
                "--source",
                str(odd_folder),
                "--mart",
                str(tmp_path),
                "--strict",
            ]
        )
    assert exc_info.value.code == 1
    assert "refused rows" in capsys.readouterr().err


def test_ledger_jobs_require_source_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "source_scan", "--mart", "anywhere"])
    assert "give --source" in capsys.readouterr().err


def test_describe_prints_measures_and_rejects_unknown_names(capsys):
    main(["describe"])
    assert len(capsys.readouterr().out.splitlines()) == 37
    with pytest.raises(SystemExit):
        main(["describe", "par30_ratio", "profit"])
    captured = capsys.readouterr()
    assert (
        "more than 30 days late" in captured.out
        and "unknown measure: profit" in captured.err
    )


def test_annual_workflow_end_to_end(spark, tmp_path, capsys):
    tables = {
        "branches": [("K01",)],
        "loans": [("K01A", None, "2025-01-01", None, 100, "DC")],
        "loan_schedule": [("K01A", "2025-03-01", 100)],
        "repayments": [("K01A", "2025-03-01", "2025-03-01", 20)],
    }
    source = write_tables(tmp_path, tables)
    landing, mart, export_dir = (
        tmp_path / name for name in ("landing", "mart", "delivery")
    )
    for command in (
        f"extract --source {source} --to {landing}",
        f"refresh --landing {landing} --mart {mart} --strict",
        f"roll-forward 2025-09-30 --landing {landing} --mart {mart}",
        f"merge-payments again --source {source} --mart {mart}",
        f"snapshots 2025-09-30 --landing {landing} --mart {mart}",
        f"upsert-clients --landing {landing} --mart {mart}",
        f"export --mart {mart} --to {export_dir}",
        f"publish --mart {mart} --to {tmp_path / 'pack'}",
    ):
        main(command.split())
    assert "too_few" in capsys.readouterr().out
    exported_df = spark.read.parquet(f"{export_dir}/000001/fact_installment.parquet")
    assert collect_as_dict(exported_df, "loan_id", "principal_collected") == {
        "K01A": 40
    }
