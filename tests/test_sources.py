"""Tests for source table readers and their settings."""

from __future__ import annotations

import json
import tomllib
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from loanbook import DatabaseTable, Settings, from_frames, read_database, read_files
from loanbook.functions.dates import last_day_of
from loanbook.scratch import get_scratch_dir
from loanbook.sources.schemas import SOURCE_SCHEMAS, SourceError
from tests.books import make_book
from tests.comparison import assert_same_rows


def test_personal_and_place_name_columns_are_excluded(spark, data_dir):
    book = read_files(spark, data_dir / "sf0.001")
    columns = {name for table in SOURCE_SCHEMAS for name in book.raw(table).columns}
    assert {name for name in columns if "name" in name or name == "city"} == {
        "product_name"
    }


def test_normalization_only_uppercases_and_right_trims_code_columns(spark):
    book = make_book(spark, products=[(" m1\t  ", "micro  "), ("  ", None)])
    assert book["products"].collect() == [(" M1\t", "micro  "), ("", None)]


def test_schema_validation_reports_all_errors(spark):
    invalid_df = spark.sql("SELECT 1 AS loan_id, 2.5D AS principal_due")
    with pytest.raises(SourceError) as exc_info:
        from_frames(spark, {"loan_schedule": invalid_df})["loan_schedule"]
    assert str(exc_info.value) == (
        "loan_schedule: loan_id is int, expected string; due_date is missing;"
        " principal_due is double, expected decimal(19,4)"
    )


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(SourceError, match="loans"):
        from_frames(spark, {})["loans"]


def test_business_date_timestamps_are_cast_to_dates(spark):
    raw_df = spark.sql(
        "SELECT 'k1' AS LOAN_ID, TIMESTAMP_NTZ '2024-09-30 23:59' AS due_date, 7 AS principal_due"
    )
    schedule_df = from_frames(spark, {"loan_schedule": raw_df})["loan_schedule"]
    assert schedule_df.collect() == [("K1", date(2024, 9, 30), 7)]


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
def test_other_file_formats_match_parquet(spark, odd_folder, tmp_path, file_format):
    book = read_files(spark, odd_folder)
    path = str(tmp_path / f"repayments.{file_format}")
    book.raw("repayments").write.save(path, format=file_format, header=True)
    reloaded_book = read_files(spark, tmp_path, file_format=file_format)
    assert_same_rows(reloaded_book["repayments"], book["repayments"])


def test_database_names_are_mapped_to_source_schema(spark):
    # The URL and names are fictitious; the reader is mocked and opens no connection.
    session = Mock()
    session.read.load.return_value = spark.sql(
        "SELECT 'a1 ' AS CARD_NO, 'f' AS sex, 'X' AS NAME"
    )
    table = DatabaseTable(
        "core.CARDS", {"member_code": "CARD_NO"}, {"numPartitions": "4"}
    )
    book = read_database(session, {"url": "jdbc:example:bank"}, {"individuals": table})
    assert [row.asDict() for row in book["individuals"].collect()] == [
        {"member_code": "A1", "sex": "F"}
    ]
    session.read.load.assert_called_once_with(
        format="jdbc", url="jdbc:example:bank", dbtable="core.CARDS", numPartitions="4"
    )


def test_large_jdbc_reads_are_partitioned_by_date_with_default_bounds(spark):
    # The URL and names are fictitious; the reader is mocked and opens no connection.
    session = Mock()
    session.read.load.return_value = (
        make_book(spark).raw("repayments").withColumnRenamed("paid_date", "VALUE_DAY")
    )
    table = DatabaseTable("core.PAYMENTS", {"paid_date": "VALUE_DAY"})
    read_database(session, {"url": "jdbc:example:bank"}, {"repayments": table})[
        "repayments"
    ]
    options = session.read.load.call_args.kwargs
    partitioning = [
        options[key] for key in ("partitionColumn", "lowerBound", "upperBound")
    ]
    assert (
        partitioning == ["VALUE_DAY", "2015-01-01", "2024-09-30"]
        and options["numPartitions"] == "16"
    )


def test_settings_round_trip_through_json():
    settings = Settings(
        cutoff=date(2025, 3, 1), tolerance=Decimal("0.1"), recovery_officers=()
    )
    assert (
        Settings.from_mapping(json.loads(json.dumps(settings.to_mapping()))) == settings
    )


def test_settings_from_toml():
    settings = Settings.from_mapping(tomllib.loads("""
            snapshot_dates = [2023-12-31, 2024-06-15]
            tolerance = 0.1
            branch_labels = { N01 = "Nord" }
            """))
    assert settings.tolerance == Decimal("0.1")
    assert settings.branch_labels == {"N01": "Nord"}
    first, *_, last = map(last_day_of, settings.history_months)
    assert (first, last) == (date(2023, 1, 31), date(2024, 5, 31))


@pytest.mark.parametrize(
    "values",
    [
        {"snapshot_dates": []},
        {"snapshot_dates": [date(2024, 1, 1), date(2023, 1, 1)]},
        {"snapshot_dates": [date(2026, 9, 30)]},
        {"arrears_thresholds": [30, 30, 120]},
        {"cutoff": date(2030, 1, 1)},
        {"tolerance": -1},
        {"ytd_last_month": 13},
        {"colour": "blue"},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings.from_mapping(values)


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_scratch_dir_uses_checkpoint_dir_without_local_fallback():
    assert get_scratch_dir(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session(None))
