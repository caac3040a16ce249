"""Test that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanbook import read_files
from loanbook.session import STATE_STORE_CONF
from loanbook.specs import build_sql
from loanbook.store import Field, Table, TableStore
from loanbook.streaming import (
    applications,
    daily_collections,
    loan_arrears,
    repayment_rate,
    repeated_payments,
    upserts,
)
from loanbook.streaming.runner import (
    INITIAL_BATCH_ID,
    keep_current,
    open_table_store,
    read_source_stream,
)
from tests.books import make_arrow_table, collect_as_dict, make_book, session_conf
from tests.comparison import assert_same_rows, run_sql
from tests.odd_book import make_edge_case_tables

# SQL statement name -> (source table, function that starts the query, result reader).
STREAMS = {
    "daily_collections": (
        "repayments",
        lambda df, _, location: daily_collections.track_daily_collections(df, location),
        daily_collections.read_daily_collections,
    ),
    "repayment_rates": (
        "repayments",
        repayment_rate.track_repayment_rate,
        repayment_rate.read_repayment_rates,
    ),
    "loan_arrears": (
        "repayments",
        loan_arrears.track_loan_arrears,
        loan_arrears.read_loan_arrears,
    ),
    "repeated_payments": (
        "repayments",
        lambda df, _, location: repeated_payments.track_repeated_payments(df, location),
        repeated_payments.read_repeated_payments,
    ),
    "latest_applications": (
        "applications",
        lambda df, _, location: applications.track_latest_applications(df, location),
        applications.read_latest_applications,
    ),
}


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(landing: Path, table: str, rows: list[tuple]) -> None:
    """Write a Parquet file atomically by staging it under a name that Spark ignores."""
    name = f"delivery-{len(list(landing.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), landing / f"_{name}")
    (landing / f"_{name}").rename(landing / name)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_publish(
    spark, odd_folder, tmp_path, landing, monkeypatch, name
):
    table, start_query, read_result = STREAMS[name]
    book = read_files(spark, odd_folder)
    location = tmp_path / "store"
    rows = make_edge_case_tables()[table]
    Random(5).shuffle(rows)
    write_landing_file(landing, table, rows[::2])
    write_landing_file(landing, table, rows[1::2])

    original_publish = TableStore.publish
    crash_points = {0: "after", 1: "before"}

    def publish_with_crash(store: TableStore) -> None:
        crash_point = crash_points.pop(store.notes["last_batch"], None)
        if crash_point != "before":
            original_publish(store)
        if crash_point:
            raise OSError(f"made-up crash {crash_point} publishing")

    def run_stream() -> None:
        stream_df = read_source_stream(spark, table, landing, files_per_batch=1)
        start_query(stream_df, book, location).awaitTermination()

    monkeypatch.setattr(TableStore, "publish", publish_with_crash)
    for crash_point in ("after", "before"):
        with pytest.raises(
            StreamingQueryException, match=f"made-up crash {crash_point}"
        ):
            run_stream()
    run_stream()

    assert_same_rows(read_result(spark, location), run_sql(odd_folder, build_sql(name)))
    if name == "daily_collections":
        quarantined_df = TableStore(spark, location).read(
            daily_collections.UNDATED_PAYMENTS
        )
        undated_df = book["repayments"].where("paid_date IS NULL")
        assert_same_rows(quarantined_df, undated_df, ignore=["batch_id"])


def test_positions_update_each_batch_and_reversal_reopens_arrears(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_BATCHES", 2)
    book = make_book(
        spark,
        loans=[
            (loan, None, "2024-01-01", None, 100, "DC") for loan in ("PAYS", "SILENT")
        ],
        loan_schedule=[("PAYS", "2024-08-01", 100)],
    )
    location = tmp_path / "store"
    unchanged_row = ("SILENT", 0, 0, 1, None)

    def process_payment(*payment) -> list:
        write_landing_file(landing, "repayments", [("pays", "2024-08-01", *payment)])
        stream_df = read_source_stream(spark, "repayments", landing)
        loan_arrears.track_loan_arrears(stream_df, book, location).awaitTermination()
        return sorted(loan_arrears.read_loan_arrears(spark, location).collect())

    def read_stored_batches() -> list:
        positions_df = TableStore(spark, location).read(loan_arrears.LOAN_POSITIONS)
        return sorted(positions_df.select("batch_id", "loan_id").collect())

    assert process_payment("2024-08-03", 100) == [
        ("PAYS", 0, 0, 1, date(2024, 8, 3)),
        unchanged_row,
    ]
    assert read_stored_batches() == [(-1, "PAYS"), (-1, "SILENT"), (0, "PAYS")]
    assert process_payment("2024-08-20", -100) == [
        ("PAYS", 100, 60, 3, date(2024, 8, 3)),
        unchanged_row,
    ]
    assert read_stored_batches() == [(1, "PAYS"), (1, "SILENT")]

    stream_df = read_source_stream(spark, "repayments", landing)
    with pytest.raises(ValueError, match="started with date 2024-09-30"):
        loan_arrears.track_loan_arrears(
            stream_df, book, location, as_of=date(2024, 10, 31)
        )


def test_arrears_stream_reads_payments_once_and_report_prunes_installments(
    spark, tmp_path, landing, capsys
):
    book = make_book(spark, loans=[("K01A", None, "2024-01-01", None, 90, "DC")])
    write_landing_file(
        landing, "repayments", [("K01A", "2024-08-01", "2024-08-02", 9)] * 10
    )
    location = tmp_path / "store"
    stream_df = read_source_stream(spark, "repayments", landing)
    query = loan_arrears.track_loan_arrears(stream_df, book, location)
    query.awaitTermination()

    assert sum(batch.numInputRows for batch in query.recentProgress) == 10
    loan_arrears.read_loan_arrears(spark, location).explain("formatted")
    assert "installments:array" not in capsys.readouterr().out


def test_arrears_aggregate_edge_case_rows_across_batches(spark, tmp_path, landing):
    # Synthetic edge cases: duplicate rows, null keys, dates and amounts, and inactive loans.
    installment = ("LATE", "2024-08-01")
    book = make_book(
        spark,
        loans=[
            *(
                (loan, None, "2024-01-01", None, 90, "DC")
                for loan in ("LATE", "late", "BARE")
            ),
            ("OVER", None, "2024-01-01", "2024-02-01", 90, "SD"),
        ],
        loan_schedule=[
            (*installment, 45),
            (*installment, 45),
            ("LATE", None, 7),
            (None, installment[1], 3),
            ("OVER",),
        ],
    )
    unmatched_payments = [
        (loan, installment[1], "2024-08-09", 5) for loan in (None, "OVER", "UNKNOWN")
    ]
    batches = (
        [(*installment, "2024-08-05", 20)] * 2 + [("BARE", None, "2024-08-06", -4)],
        [
            *unmatched_payments,
            (*installment, None, 50),
            (*installment, "2024-10-01", 50),
        ],
        [],
        [
            (*installment, "2024-08-02", 20),
            (*installment, "2024-09-01"),
            ("LATE", "2025-01-01", "2024-08-03", 2),
        ],
    )
    for rows in batches:
        write_landing_file(landing, "repayments", rows)
    location = tmp_path / "store"
    stream_df = read_source_stream(spark, "repayments", landing, 1)
    loan_arrears.track_loan_arrears(stream_df, book, location).awaitTermination()

    assert sorted(loan_arrears.read_loan_arrears(spark, location).collect()) == [
        ("BARE", 4, 0, 1, None),
        ("LATE", 35, 60, 3, date(2024, 8, 5)),
    ]


def test_running_query_picks_up_new_files_and_keeps_latest_version(
    spark, tmp_path, landing
):
    location = tmp_path / "store"
    stream_df = read_source_stream(spark, "applications", landing)
    query = applications.track_latest_applications(
        stream_df, location, every="100 milliseconds"
    )

    def process_application(officer: str, validated_at: str) -> tuple:
        write_landing_file(
            landing, "applications", [("D1", officer, None, None, validated_at)]
        )
        query.processAllAvailable()
        latest_df = applications.read_latest_applications(spark, location)
        return latest_df.select("officer_code", "versions").first()

    try:
        assert process_application("NEWER", "2024-05-01") == ("NEWER", 1)
        assert process_application("OLDER", "2024-01-01") == ("NEWER", 2)
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("repayment_rates", repayment_rate.COLLECTIONS),
        ("loan_arrears", loan_arrears.LOAN_POSITIONS),
        ("repeated_payments", repeated_payments.REPEATED_PAYMENTS),
    ],
)
def test_single_payment_in_large_month_writes_one_row(
    spark, tmp_path, landing, name, table
):
    loan_ids = [f"K01{i:04d}" for i in range(2000)]
    book = make_book(
        spark,
        loans=[(loan, None, "2024-01-01", None, 90, "DC") for loan in loan_ids],
        loan_schedule=[(loan, "2024-08-01", 90) for loan in loan_ids],
    )
    payments = [
        (loan, "2024-08-01", "2024-08-02", 30, "2024-08-02") for loan in loan_ids
    ]
    (_, start_query, read_result), location = STREAMS[name], tmp_path / "store"

    def ingest_and_list_files(rows: list[tuple]) -> set[Path]:
        write_landing_file(landing, "repayments", rows)
        start_query(
            read_source_stream(spark, "repayments", landing), book, location
        ).awaitTermination()
        return set(location.rglob("*.parquet"))

    existing_files = ingest_and_list_files(payments * 2)
    rows_written = Counter()
    for path in ingest_and_list_files(payments[:1]) - existing_files:
        rows_written[path.relative_to(location).parts[0]] += pq.read_metadata(
            path
        ).num_rows
    assert rows_written[table.name] == 1 and set(rows_written.values()) == {1}
    if name == "repayment_rates":
        assert read_result(spark, location).first()[:6] == (
            "K01",
            "2024-08",
            2000,
            1999,
            180_000,
            120_030,
        )
        fully_paid_df = repayment_rate.read_collections(spark, location).where(
            "principal_collected = 90"
        )
        assert [row.loan_id for row in fully_paid_df.collect()] == loan_ids[:1]


def test_large_batch_is_compacted_only_after_enough_new_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_BATCHES", 3)
    fields = (Field("id", "bigint"), Field("version", "int"), upserts.BATCH_ID)
    table = Table("versions", fields, grain=("id",), partition_by=upserts.BATCH_ID.name)
    store, expected = TableStore(spark, tmp_path), {}

    def upsert_and_count_by_batch(batch_id: int, keys: range) -> dict:
        updates_df = spark.range(keys.start, keys.stop).selectExpr(
            "id", f"{batch_id} AS version"
        )
        upserts.upsert(store, table, updates_df, batch_id)
        expected.update(dict.fromkeys(keys, batch_id))
        assert sorted(upserts.read_current_rows(store, table).collect()) == sorted(
            expected.items()
        )
        return dict(store.read(table).groupBy("batch_id").count().collect())

    upsert_and_count_by_batch(0, range(100))
    upsert_and_count_by_batch(1, range(2))
    assert upsert_and_count_by_batch(2, range(1, 3)) == {0: 100, 1: 2, 2: 2}
    assert upsert_and_count_by_batch(3, range(2, 4)) == {0: 100, 3: 4}
    assert upsert_and_count_by_batch(4, range(60, 110)) == {0: 100, 3: 4, 4: 50}
    assert upsert_and_count_by_batch(5, range(1)) == {5: 110}


def test_rates_are_initialized_without_payments_and_reflect_reversals(
    spark, tmp_path, landing
):
    book = make_book(
        spark,
        loans=[("K01A", None, "2024-01-01", None, 90, "DC")],
        loan_schedule=[("K01A", "2024-08-01", 90)],
    )
    for paid, expected in ((None, (1, 0)), (90, (0, 1)), (-45, (1, 0.5))):
        if paid:
            write_landing_file(
                landing, "repayments", [("K01A", "2024-08-01", "2024-08-02", paid)]
            )
        stream_df = read_source_stream(spark, "repayments", landing)
        repayment_rate.track_repayment_rate(
            stream_df, book, tmp_path / "store"
        ).awaitTermination()
        (row,) = repayment_rate.read_repayment_rates(
            spark, tmp_path / "store"
        ).collect()
        assert (row.unpaid_installments, row.repayment_rate) == expected


def test_installments_are_stored_once_and_batches_contain_only_paid_installments(
    spark, tmp_path, landing, monkeypatch
):
    loan_ids = [f"K01{i:02d}" for i in range(50)]
    book = make_book(
        spark,
        loans=[(loan, None, "2024-01-01", None, 90, "DC") for loan in loan_ids],
        loan_schedule=[(loan, "2024-08-01", 90) for loan in loan_ids],
    )
    write_landing_file(
        landing, "repayments", [(loan_ids[0], "2024-08-01", "2024-08-02", 90)]
    )
    location = tmp_path / "store"
    seen_loan_ids = set()

    def record_loan_ids(store, batch_df, batch_id) -> None:
        seen_loan_ids.update(row.loan_id for row in batch_df.collect())

    monkeypatch.setattr(
        repayment_rate,
        "keep_current",
        lambda stream, store, _, every: keep_current(
            stream, store, record_loan_ids, every
        ),
    )
    stream_df = read_source_stream(spark, "repayments", landing)
    repayment_rate.track_repayment_rate(stream_df, book, location).awaitTermination()

    rate_count = repayment_rate.read_repayment_rates(spark, location).count()
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in location.rglob("*.parquet")
    )
    assert (rows_written - rate_count, seen_loan_ids) == (len(loan_ids), {loan_ids[0]})


def test_rates_with_edge_case_rows_resume_after_initial_batch_is_compacted(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_BATCHES", 2)
    # Synthetic edge cases: duplicate rows, null keys and amounts, and unmatched payments.
    installment = ("K01A", "2024-08-01")
    location = tmp_path / "store"
    book = make_book(
        spark,
        loans=[(loan, None, "2024-01-01", None, 90, "DC") for loan in ("K01A", "K01B")],
        loan_schedule=[
            (*installment, 45),
            (*installment, 45),
            ("K01B", installment[1]),
            (None, installment[1], 7),
            ("K01A",),
        ],
    )
    incomplete_payments = [
        (None, installment[1], installment[1], 5),
        ("K01A", None, installment[1], 5),
        ("K01B", installment[1], installment[1]),
    ]

    for paid, collected, unpaid in ((45, 90, 0), (-45, 0, 1), (10, 20, 1)):
        write_landing_file(
            landing,
            "repayments",
            [(*installment, "2024-08-02", paid)] * 2 + incomplete_payments,
        )
        stream_df = read_source_stream(spark, "repayments", landing)
        repayment_rate.track_repayment_rate(
            stream_df, book, location
        ).awaitTermination()
        store = TableStore(spark, location)
        for path in filter(Path.is_dir, map(Path, store.superseded_loads())):
            shutil.rmtree(path)

        (rate,) = repayment_rate.read_repayment_rates(spark, location).collect()
        assert rate[:6] == ("K01", "2024-08", 2, unpaid, 90, collected)
        collections_df = repayment_rate.read_collections(spark, location)
        amounts = collect_as_dict(
            collections_df, "loan_id", "principal_due principal_collected"
        )
        assert amounts == {"K01A": (90, collected), "K01B": (None, 0)}
    assert str(INITIAL_BATCH_ID) not in store.partitions(repayment_rate.COLLECTIONS)


def test_payments_without_installments_produce_no_rates(spark, tmp_path, landing):
    write_landing_file(
        landing, "repayments", [("K01A", "2024-08-01", "2024-08-02", 90)]
    )
    location = tmp_path / "store"
    stream_df = read_source_stream(spark, "repayments", landing)
    repayment_rate.track_repayment_rate(
        stream_df, make_book(spark), location
    ).awaitTermination()
    assert repayment_rate.read_repayment_rates(spark, location).isEmpty()
    assert repayment_rate.read_collections(spark, location).isEmpty()


def test_loan_lookup_pushes_down_bucket_filter(spark, tmp_path, landing, capsys):
    book = make_book(spark, loans=[("K01A", None, "2024-01-01", None, 90, "DC")])
    stream_df = read_source_stream(spark, "repayments", landing)
    loan_arrears.track_loan_arrears(
        stream_df, book, tmp_path / "store"
    ).awaitTermination()
    store = TableStore(spark, tmp_path / "store")
    keys_df = book["loans"].select("loan_id")
    matched_df = upserts.read_current_rows(store, loan_arrears.LOAN_POSITIONS, keys_df)
    matched_df.explain("formatted")
    assert (
        "LessThanOrEqual(key_bucket" in capsys.readouterr().out
        and matched_df.count() == 1
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("daily_collections", "principal_paid"),
        ("repayment_rates", "paid_date"),
        ("loan_arrears", "loan_id"),
        ("repeated_payments", "posted_at"),
    ],
)
def test_missing_column_fails_query_without_publishing(
    spark, tmp_path, landing, name, column
):
    payment = ("K01A", "2024-08-01", "2024-08-02", 100, "2024-08-02")
    write_landing_file(landing, "repayments", [payment])
    # Simulate schema drift: add a file with a renamed column alongside the valid file.
    invalid_table = make_arrow_table("repayments", [payment]).rename_columns(
        {column: "other"}
    )
    pq.write_table(invalid_table, landing / "misnamed.parquet")
    (_, start_query, _), stream_df = STREAMS[name], read_source_stream(
        spark, "repayments", landing
    )
    with pytest.raises(
        StreamingQueryException, match=f"{column} is missing in .*misnamed"
    ):
        start_query(stream_df, make_book(spark), tmp_path / "store").awaitTermination()
    assert TableStore(spark, tmp_path / "store").notes["last_batch"] == INITIAL_BATCH_ID


def test_detects_duplicates_across_batches_and_compactions_without_streaming_state(
    spark, tmp_path, landing, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_BATCHES", 2)
    old_payment = ("K01A", None, None, 30, "2021-03-04")
    recent_payment = ("K01B", None, None, None, "2024-08-02")
    for rows in (
        [old_payment],
        [recent_payment, recent_payment],
        [("UNPOSTED",)],
        [old_payment],
        [old_payment],
    ):
        write_landing_file(landing, "repayments", rows)
    location = tmp_path / "store"
    stream_df = read_source_stream(spark, "repayments", landing, 1)
    query = repeated_payments.track_repeated_payments(stream_df, location)
    query.awaitTermination()

    assert query.recentProgress and not any(
        batch.stateOperators for batch in query.recentProgress
    )
    alerts_df = repeated_payments.read_repeated_payments(spark, location)
    assert collect_as_dict(alerts_df, "loan_id", "copies excess_amount") == {
        "K01A": (3, 60),
        "K01B": (2, None),
    }
    assert (
        len(TableStore(spark, location).partitions(repeated_payments.SEEN_PAYMENTS))
        <= 2
    )


def test_duplicate_alerts_cannot_resume_without_payment_history(
    spark, tmp_path, landing
):
    location = tmp_path / "store"
    stream_df = read_source_stream(spark, "repayments", landing)
    open_table_store(
        spark, location, lambda store: store.clear(repeated_payments.REPEATED_PAYMENTS)
    )
    with pytest.raises(ValueError, match="lacks its earlier entries"):
        repeated_payments.track_repeated_payments(stream_df, location)


def test_state_store_defaults_to_rocksdb_when_not_configured(spark, tmp_path, landing):
    write_landing_file(landing, "applications", [("D1", "G1")])
    with session_conf(spark, STATE_STORE_CONF):
        for key in STATE_STORE_CONF:
            spark.conf.unset(key)
        stream_df = read_source_stream(spark, "applications", landing)
        query = applications.track_latest_applications(stream_df, tmp_path / "store")
        query.awaitTermination()
        assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
    (state,) = query.recentProgress[0].stateOperators
    assert state.numRowsTotal == 1 and "rocksdbPutCount" in state.customMetrics
