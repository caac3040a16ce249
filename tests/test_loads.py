"""Tests for full and incremental loads of the stored mart."""

from __future__ import annotations

import csv
import json
import shutil
from datetime import date

import pytest

from loanbook import OnViolation, Settings, create_mart, read_files, read_mart
from loanbook.ledger import installments
from loanbook.mart import integrity, schema
from loanbook.measures.catalog import build_measure_catalog
from loanbook.plans import control_totals, extract, incremental, refresh
from loanbook.plans.loader import RowsRefusedError
from loanbook.plans.month_ends import month_end_snapshots
from loanbook.plans.publication import report_publication
from loanbook.plans.roll_forward import summarize_fact_changes, roll_forward
from loanbook.reports.officers import officer_scorecard
from loanbook.specs import build_sql
from tests.books import collect_as_dict, make_book
from tests.comparison import assert_same_rows, run_sql

ALL_TABLES = (*schema.MART_TABLES.values(), schema.QUARANTINE)


@pytest.fixture(scope="module")
def book(spark, odd_folder):
    return read_files(spark, odd_folder)


@pytest.fixture(scope="module")
def expected(odd_folder):
    return lambda query_name: run_sql(odd_folder, build_sql(query_name))


@pytest.fixture(scope="module")
def loaded(spark, book, tmp_path_factory):
    """Return a shared, fully refreshed mart. Tests must not modify it."""
    return refresh.refresh_mart(spark, book, tmp_path_factory.mktemp("mart"))


@pytest.fixture
def location(loaded, tmp_path):
    """Return the path to a per-test copy of the refreshed mart."""
    return shutil.copytree(loaded.store.location, tmp_path / "mart")


def assert_same_tables(actual_mart, expected_mart, tables=ALL_TABLES):
    for table in tables:
        assert_same_rows(actual_mart.store.read(table), expected_mart.store.read(table))


def get_input_files(mart, tables) -> set[str]:
    return {path for table in tables for path in mart.store.read(table).inputFiles()}


def test_new_mart_contains_only_seed_data(spark, location):
    create_mart(spark, location)
    totals_df = control_totals.compute_table_totals(read_mart(spark, location).store)
    assert collect_as_dict(totals_df, "table_name", "row_count") == {
        **dict.fromkeys(schema.MART_TABLES, 0),
        "dim_arrears_class": 5,
        "dim_snapshot": 3,
    }


def test_refresh_loads_valid_rows_and_quarantines_rejects(loaded, expected):
    assert_same_rows(
        control_totals.branch_totals(loaded.store), expected("branch_totals")
    )
    quarantine_df = loaded.store.read(schema.QUARANTINE)
    assert_same_rows(quarantine_df, expected("mart_rejects"), ignore=["record"])
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"width", "calendar", "branch", "product"}
    assert (
        json.loads(quarantine_df.where("row_key = 'WIDE'").first().record)["segment"]
        == "AUTRE"
    )


def test_stored_mart_satisfies_all_constraints(spark, loaded):
    unique_key_checks = integrity.check_unique_keys(spark, loaded).collect()
    assert [row.repeated_keys for row in unique_key_checks] == [0] * 12
    foreign_key_checks = integrity.check_foreign_keys(spark, loaded).collect()
    assert [row.violations for row in foreign_key_checks] == [0] * 18
    column_checks = integrity.check_columns(spark, loaded, list_all=True).collect()
    assert len(column_checks) > 13
    assert not any(
        row.too_long or (row.required and row.null_count) for row in column_checks
    )


def test_integrity_checks_detect_duplicate_keys_and_nulls(spark, loaded):
    officers_df = loaded["dim_officer"]
    # Simulate corruption by duplicating every officer with a new ID and a null label.
    duplicates_df = officers_df.withColumn(
        "officer_id", officers_df.officer_id + 100
    ).drop("officer_label")
    corrupt_mart = loaded.with_tables(
        dim_officer=officers_df.unionByName(duplicates_df, allowMissingColumns=True)
    )
    violations_df = integrity.check_unique_keys(spark, corrupt_mart).where(
        "repeated_keys > 0"
    )
    assert collect_as_dict(violations_df, "key_columns", "repeated_keys") == {
        "officer_code": officers_df.count()
    }
    null_counts = collect_as_dict(
        integrity.check_columns(spark, corrupt_mart),
        "table_name column_name",
        "null_count",
    )
    assert (len(null_counts), null_counts["dim_officer", "officer_label"]) == (
        14,
        officers_df.count(),
    )


def test_rejects_can_be_previewed_without_loading(spark, book, expected, location):
    assert_same_rows(refresh.mart_rejects(spark, book), expected("mart_rejects"))
    with pytest.raises(ValueError, match="holds a mart"):
        refresh.mart_rejects(spark, book, location)


def test_refresh_is_idempotent_regardless_of_row_order(
    spark, book, loaded, location, expected
):
    tables = ("members", "loans", "applications", "loan_schedule")
    reordered_book = book.with_tables(
        **{name: book.raw(name).repartition(3) for name in tables}
    )
    report_df = refresh.report_refresh(spark, reordered_book, location)
    assert_same_rows(report_df, expected("report_refresh"))
    assert_same_tables(read_mart(spark, location), loaded)
    assert spark.sql("SELECT count(*) FROM dim_snapshot").first() == (3,)


def test_dimension_load_truncates_facts(spark, book, location, expected):
    assert_same_rows(
        refresh.load_dimensions(spark, book, location), expected("load_dimensions")
    )


def test_fact_load_does_not_rewrite_dimensions(spark, book, loaded, location, expected):
    files_before = get_input_files(read_mart(spark, location), schema.LOADED_DIMENSIONS)
    without_members = book.with_tables(members=book.raw("members").limit(0))
    assert_same_rows(
        refresh.load_facts(spark, without_members, location), expected("load_facts")
    )
    updated_mart = read_mart(spark, location)
    assert get_input_files(updated_mart, schema.LOADED_DIMENSIONS) == files_before
    assert_same_tables(updated_mart, loaded, [*schema.FACTS, schema.QUARANTINE])


def test_interrupted_refresh_commits_nothing_and_can_be_restarted(
    spark, book, loaded, tmp_path, expected
):
    events = []

    def interrupt_at_installments(step: str, state: str) -> None:
        if step == "fact_installment":
            raise InterruptedError
        events.append((step, state))

    with pytest.raises(InterruptedError):
        refresh.refresh_mart(spark, book, tmp_path, progress=interrupt_at_installments)
    assert {("dimensions", "finished"), ("fact_loan_snapshot", "finished")} < set(
        events
    )
    with pytest.raises(FileNotFoundError):
        read_mart(spark, tmp_path)

    totals_df = refresh.mart_full_refresh(spark, book, tmp_path)
    assert_same_rows(totals_df, expected("mart_full_refresh"))
    assert_same_tables(read_mart(spark, tmp_path), loaded)


def test_strict_refresh_leaves_mart_unchanged_on_constraint_violation(
    spark, book, location
):
    files_before = get_input_files(read_mart(spark, location), ALL_TABLES)
    with pytest.raises(RowsRefusedError, match=r"1 in dim_branch \(width\)"):
        refresh.refresh_mart(spark, book, location, OnViolation.FAIL)
    assert get_input_files(read_mart(spark, location), ALL_TABLES) == files_before


def test_valid_book_passes_strict_refresh_and_scorecard_matches_source(spark):
    valid_book = make_book(
        spark,
        branches=[("K01",)],
        products=[("M10", "MICRO")],
        officers=[("G1", "K01"), ("G2", "K01")],
        applications=[("A", "G2", "M10"), ("B", "G1", "M10")],
        loans=[(f"K01{ref}", ref, "2023-02-01", None, 9, "DC") for ref in "ABC"],
        loan_schedule=[("K01A", "2023-03-01", 5), ("K01B", "2025-03-01", 7)],
    )
    stored_mart = refresh.refresh_mart(spark, valid_book, on_violation=OnViolation.FAIL)
    assert_same_rows(
        officer_scorecard(spark, stored_mart), officer_scorecard(spark, valid_book)
    )


def test_refresh_rejects_mismatched_snapshot_dates(spark, odd_folder, location):
    mismatched_book = read_files(
        spark, odd_folder, Settings(snapshot_dates=(date(2024, 6, 30),))
    )
    with pytest.raises(ValueError, match="snapshot_dates"):
        refresh.refresh_mart(spark, mismatched_book, location)


def test_appending_and_restating_snapshot_matches_full_load(
    spark, book, loaded, tmp_path
):
    *prior_dates, latest_date = book.settings.snapshot_dates
    before = refresh.refresh_mart(
        spark, book.with_settings(snapshot_dates=tuple(prior_dates)), tmp_path
    )
    without_payments = book.with_tables(repayments=book.raw("repayments").limit(0))
    incremental.load_snapshots(spark, without_payments, tmp_path, [latest_date])
    incremental.load_snapshots(spark, book, tmp_path, [latest_date])
    after = read_mart(spark, tmp_path)
    assert after.settings.snapshot_dates == book.settings.snapshot_dates
    assert get_input_files(before, [schema.FACT_LOAN_SNAPSHOT]) < get_input_files(
        after, [schema.FACT_LOAN_SNAPSHOT]
    )
    assert_same_tables(after, loaded)


def test_merge_payments_is_idempotent_per_batch(spark, book, loaded, location):
    payments_df = book.raw("repayments")
    is_new = "year(posted_at) <=> 2024"
    initial_book = book.with_tables(repayments=payments_df.where(f"NOT {is_new}"))
    refresh.load_facts(spark, initial_book, location)
    assert incremental.merge_payments(
        spark, payments_df.where(is_new), location, "2024"
    )
    assert not incremental.merge_payments(
        spark, payments_df.where(is_new), location, "2024"
    )
    assert_same_tables(read_mart(spark, location), loaded, [schema.FACT_INSTALLMENT])


def test_upsert_clients_preserves_surrogate_keys(spark, tmp_path):
    def make_client_book(**sex_by_code):
        members = [(code, None) for code in sex_by_code]
        return make_book(spark, members=members, individuals=list(sex_by_code.items()))

    refresh.load_dimensions(
        spark, make_client_book(SAME="F", FIXED=None, GONE="M"), tmp_path
    )
    ids = collect_as_dict(
        read_mart(spark, tmp_path)["dim_client"], "member_code", "client_id"
    )
    updated_book = make_client_book(SAME="F", FIXED="M", NEW="F", FAR_TOO_LONG="F")
    report_df = incremental.upsert_clients(spark, updated_book, tmp_path)
    assert collect_as_dict(
        report_df, "member_code", "action client_id previous_id gender"
    ) == {
        "SAME": ("unchanged", ids["SAME"], ids["SAME"], "Femme"),
        "FIXED": ("updated", ids["FIXED"], ids["FIXED"], "Homme"),
        "GONE": ("unchanged", ids["GONE"], ids["GONE"], "Homme"),
        "NEW": ("inserted", 4, None, "Femme"),
    }
    mart = read_mart(spark, tmp_path)
    assert_same_rows(mart["dim_client"], report_df, ignore=["previous_id", "action"])
    assert [row.row_key for row in mart.store.read(schema.QUARANTINE).collect()] == [
        "FAR_TOO_LONG"
    ]

    rerun_report_df = incremental.upsert_clients(spark, updated_book, tmp_path)
    assert {row.action for row in rerun_report_df.collect()} == {"unchanged"}
    assert (
        read_mart(spark, tmp_path)["dim_client"].inputFiles()
        == mart["dim_client"].inputFiles()
    )


def test_overlapping_month_end_backfills_do_not_duplicate_rows(
    spark, book, expected, tmp_path
):
    month_end_snapshots(spark, book, tmp_path, last=date(2023, 6, 30))
    snapshots_df = month_end_snapshots(spark, book, tmp_path, first=date(2023, 2, 1))
    assert_same_rows(snapshots_df, expected("month_end_snapshots"))


def test_surrogate_keys_are_contiguous_despite_rejected_rows(spark, loaded):
    book = make_book(
        spark,
        branches=[("K01",)],
        officers=[("0_TOO_LONG",), ("G1",), ("G2",)],
        members=[("0_FAR_TOO_LONG",), ("M1",), ("M2",)],
        companies=[("0_FAR_TOO_LONG",), ("M1",), ("M2",)],
        applications=[("1", "G1", None, "M2"), ("2", "G2", None, "M1")],
        loans=[
            (loan, loan[-1], "2024-01-01", None, 9, "DC")
            for loan in ("A001", "K011", "K012")
        ],
        loan_schedule=[(loan, "2024-03-01", 9) for loan in ("A001", "K011", "K012")],
    )
    small_mart = refresh.refresh_mart(spark, book)
    for mart in (small_mart, loaded):
        for table in (schema.DIM_OFFICER, schema.DIM_CLIENT, schema.FACT_INSTALLMENT):
            ids = sorted(row[table.surrogate] for row in mart[table].collect())
            assert ids == list(range(1, len(ids) + 1))
            assert table.name in mart.store.partitions(schema.QUARANTINE)
    joined_df = small_mart.star(
        schema.FACT_LOAN_SNAPSHOT, "loan_id", "officer_label", "member_code"
    )
    assert sorted(joined_df.collect()) == [
        ("K011", "GEST-002", "M2"),
        ("K012", "GEST-003", "M1"),
    ]


def test_refresh_scans_payments_once(spark, book):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    payments_df = book.raw("repayments")
    instrumented_book = book.with_tables(
        repayments=payments_df.mapInArrow(count_rows, payments_df.schema)
    )
    refresh.refresh_mart(spark, instrumented_book)
    assert rows_read.value == payments_df.count()
    officer_scorecard(spark, instrumented_book).collect()
    assert rows_read.value == 2 * payments_df.count()


def test_mart_from_extract_matches_mart_from_source(
    spark, book, loaded, expected, tmp_path
):
    extract.source_extract(
        spark, book.with_tables(loans=book.raw("loans").limit(3)), tmp_path
    )
    assert_same_rows(
        extract.source_extract(spark, book, tmp_path), expected("source_extract")
    )
    extracted_book = extract.read_extract(spark, tmp_path)
    assert_same_rows(extracted_book.raw("applications"), book.raw("applications"))
    assert_same_tables(refresh.refresh_mart(spark, extracted_book), loaded)


def test_extract_is_not_committed_if_source_changes_during_copy(spark, book, tmp_path):
    volatile_book = book.with_tables(
        branches=spark.sql("SELECT string(now()) AS branch_code")
    )
    with pytest.raises(control_totals.ReconciliationError, match="branches"):
        extract.source_extract(spark, volatile_book, tmp_path)
    with pytest.raises(FileNotFoundError):
        extract.read_extract(spark, tmp_path)["loans"]


def test_roll_forward_matches_full_refresh_and_preserves_ids(
    spark, book, loaded, tmp_path
):
    *prior_dates, latest_date = book.settings.snapshot_dates
    prior_year_book = book.with_tables(
        officers=book.raw("officers").where("officer_code != '101K01'"),
        members=book.raw("members").where("year(join_date) < 2023"),
        repayments=book.raw("repayments").where("year(posted_at) < 2023"),
    ).with_settings(
        snapshot_dates=tuple(prior_dates),
        cutoff=prior_dates[-1],
        calendar_end=date(2023, 12, 31),
    )
    before = refresh.refresh_mart(spark, prior_year_book, tmp_path)
    changes = roll_forward(spark, book, tmp_path, latest_date).collect()
    after = read_mart(spark, tmp_path)

    assert {row.action for row in changes} == {"inserted", "restated", "unchanged"}
    assert {row.action for row in summarize_fact_changes(after, loaded).collect()} == {
        "unchanged"
    }
    assert (after.settings.cutoff, after.settings.calendar_end) == (
        latest_date,
        date(2024, 12, 31),
    )
    for table in (schema.DIM_OFFICER, schema.DIM_CLIENT):
        old_ids, new_ids = (
            collect_as_dict(mart[table], *table.grain, table.surrogate)
            for mart in (before, after)
        )
        assert old_ids.items() < new_ids.items() and sorted(new_ids.values()) == list(
            range(1, len(new_ids) + 1)
        )

    roll_forward(spark, book, tmp_path, latest_date)
    assert_same_tables(read_mart(spark, tmp_path), after)
    with pytest.raises(ValueError, match="already reached"):
        roll_forward(spark, book, tmp_path, prior_dates[-1])


def test_publication_suppresses_small_groups_and_replaces_prior_version(
    spark, data_dir, tmp_path
):
    mart = refresh.refresh_mart(spark, data_dir / "sf0.01")
    assert (
        report_publication(spark, mart, tmp_path, 1)
        .where("status != 'published'")
        .isEmpty()
    )
    figures_df = report_publication(spark, mart, tmp_path)
    expected_figures = run_sql(data_dir / "sf0.01", build_sql("published_figures"))
    assert_same_rows(figures_df, expected_figures, ignore=["description"])
    assert set(expected_figures["status"].to_pylist()) == {
        "published",
        "too_few",
        "masking",
    }

    version_dir = tmp_path / (tmp_path / "LATEST").read_text()
    assert version_dir.name == "000002" and all(
        str(version_dir) in path for path in figures_df.inputFiles()
    )
    (glossary_path,) = version_dir.glob("glossary.csv/*.csv")
    with glossary_path.open(encoding="utf-8") as csv_file:
        definitions = {
            row["measure"]: row["meaning"] for row in csv.DictReader(csv_file)
        }
    assert (
        definitions.keys() == build_measure_catalog(mart.settings).keys()
        and len({*definitions.values()}) == 37
    )


def test_refresh_aggregates_historical_installments_for_active_loans_only(
    spark, monkeypatch
):
    settled_dates = {"K01OPEN": None, "K01CLOSED": "2021-06-01"}
    book = make_book(
        spark,
        branches=[("K01",)],
        loans=[
            (loan, None, "2020-01-01", day, 12, "DC")
            for loan, day in settled_dates.items()
        ],
        loan_schedule=[
            (loan, f"{year}-03-01", 6)
            for loan in settled_dates
            for year in (2020, 2021)
        ],
        repayments=[(loan, "2020-03-01", "2020-03-01", 4) for loan in settled_dates],
    )
    original_totals = installments.installment_totals
    aggregated_loan_years = set()

    def totals_spy(entries_df, payments):
        aggregated_loan_years.update(
            entries_df.selectExpr("loan_id", "year(due_date)").collect()
        )
        return original_totals(entries_df, payments)

    monkeypatch.setattr(installments, "installment_totals", totals_spy)
    mart = refresh.refresh_mart(spark, book)
    assert aggregated_loan_years == {
        ("K01OPEN", 2020),
        ("K01OPEN", 2021),
        ("K01CLOSED", 2021),
    }
    assert collect_as_dict(
        mart["fact_installment"], "loan_id", "principal_due"
    ) == dict.fromkeys(settled_dates, 6)
    balances = mart["fact_loan_snapshot"].select("loan_id", "outstanding").collect()
    assert balances == [("K01OPEN", 8)] * 3


def test_refresh_checkpoints_ledger_once(spark, book, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    checkpointed_columns = []

    def checkpoint_spy(df):
        checkpointed_columns.append(set(df.columns))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    refresh.refresh_mart(spark, book)
    assert (
        sum("principal_collected" in columns for columns in checkpointed_columns) == 1
    )
