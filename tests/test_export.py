"""Tests that mart exports are lossless, overwrite only on request and resume after interruption."""

from __future__ import annotations

import logging
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from loanbook import refresh_mart
from loanbook.functions.money import MONEY
from loanbook.mart.schema import FACTS, MART_TABLES
from loanbook.plans import export
from loanbook.plans.control_totals import ReconciliationError, digests
from loanbook.plans.export import DatabaseTarget, FolderTarget, export_mart
from tests.books import collect_as_dict, make_book
from tests.comparison import assert_same_rows

# Dummy JDBC URL and password.
CONNECTION = {"url": "jdbc:example:reports", "password": "open-sesame"}


@pytest.fixture(scope="module")
def mart(spark):
    product_names = [None, "", ' "Crédit",\n日本 ']
    book = make_book(
        spark,
        branches=[("K01",)],
        products=[(f"P{index}", name) for index, name in enumerate(product_names)],
        loans=[("K01A", None, "2024-01-01", None, "123456789012.3456", "DC")],
        loan_schedule=[("K01A", "2024-03-01", 100), ("K01A", "2024-04-01", 100)],
        repayments=[("K01A", "2024-03-01", "2024-03-01", "0.0001")],
    )
    return refresh_mart(spark, book)


@pytest.fixture(scope="module")
def earlier(mart):
    """Return the mart with null product names set to "", keeping the same counts and amounts."""
    return mart.with_tables(dim_product=mart["dim_product"].fillna(""))


class FakeDatabase:
    """In-memory test double for a JDBC database."""

    def __init__(self) -> None:
        self.tables = {}
        self.log = []
        self.lose_rows_of = None

    def save(self, rows: pa.Table, dbtable: str, mode: str, **options) -> None:
        name = dbtable.removeprefix("credit.")
        if name == self.lose_rows_of:
            rows = rows.slice(0, 1)
        if mode == "overwrite" or len(rows):
            self.log.append((mode, name))
        existing = (
            [self.tables[name]] if mode == "append" and name in self.tables else []
        )
        self.tables[name] = pa.concat_tables(
            [*existing, rows], promote_options="default"
        )


@pytest.fixture
def database(spark, mart, monkeypatch):
    db = FakeDatabase()
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **kwargs: db.save(writer._df.toArrow(), **kwargs),
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, dbtable, **kwargs: spark.createDataFrame(
            db.tables[dbtable.split(".")[1]]
        ),
    )
    return db


def test_interrupted_overwrite_is_atomic_and_resumable(spark, mart, earlier, tmp_path):
    started_tables = []

    def interrupt_once(table: str, state: str) -> None:
        if state == "started":
            started_tables.append(table)
            if started_tables.count("fact_installment") == 1:
                raise InterruptedError

    export_mart(earlier, FolderTarget(spark, tmp_path))
    with pytest.raises(FileExistsError, match="earlier delivery"):
        export_mart(mart, FolderTarget(spark, tmp_path))
    with pytest.raises(InterruptedError):
        export_mart(
            mart, FolderTarget(spark, tmp_path), replace=True, progress=interrupt_once
        )
    assert (tmp_path / "LATEST").read_text() == "000001"

    for _ in range(2):
        totals_df = export_mart(
            mart, FolderTarget(spark, tmp_path), progress=interrupt_once
        )
    assert sorted(started_tables) == sorted([*MART_TABLES, "fact_installment"])
    assert collect_as_dict(totals_df, "table_name", "row_count") == {
        t: mart[t].count() for t in MART_TABLES
    }
    version_dir = tmp_path / (tmp_path / "LATEST").read_text()
    for name in MART_TABLES:
        assert_same_rows(pq.read_table(version_dir / f"{name}.parquet"), mart[name])


def test_export_computes_installment_digest_once_each_for_source_and_target(
    spark, mart, earlier, tmp_path, monkeypatch
):
    digest_counts = Counter()

    def digests_spy(tables):
        digest_counts.update(table.name for table in tables)
        return digests(tables)

    monkeypatch.setattr(export, "digests", digests_spy)
    for source_mart in (earlier, mart, mart):
        digest_counts.clear()
        totals_df = export_mart(
            source_mart, FolderTarget(spark, tmp_path), replace=True
        )
        assert (digest_counts["fact_installment"], totals_df.inputFiles()) == (2, [])


def test_totals_after_overwrite_handle_duplicates_nulls_and_empty_tables(
    spark, mart, tmp_path
):
    # Synthetic edge cases: an empty fact table, null amounts, then duplicated installments.
    disbursements_df = mart["fact_disbursement"]
    installments_df = mart["fact_installment"]
    base_mart = mart.with_tables(
        fact_loan_snapshot=mart["fact_loan_snapshot"].limit(0),
        fact_disbursement=disbursements_df.withColumn(
            "disbursed", F.lit(None).cast(MONEY)
        ),
    )
    duplicates_mart = base_mart.with_tables(
        fact_installment=installments_df.union(installments_df)
    )

    export_mart(base_mart, FolderTarget(spark, tmp_path))
    totals_df = export_mart(
        duplicates_mart, FolderTarget(spark, tmp_path), replace=True
    )
    actual = collect_as_dict(totals_df, "table_name", "row_count amount")
    assert [actual[fact.name] for fact in FACTS] == [
        (0, None),
        (4, Decimal("0.0002")),
        (1, None),
    ]
    assert list(actual) == list(MART_TABLES) and actual["dim_product"] == (3, None)
    assert totals_df.dtypes[1:] == [
        ("row_count", "bigint"),
        ("amount", "decimal(38,4)"),
    ]
    with pytest.raises(FileExistsError, match="earlier delivery"):
        export_mart(base_mart, FolderTarget(spark, tmp_path))


def test_csv_export_preserves_decimals_unicode_and_nulls(spark, mart, tmp_path):
    target = FolderTarget(spark, tmp_path, "csv")
    export_mart(mart, target)
    for table in MART_TABLES.values():
        assert_same_rows(target.read(table), mart[table])


def test_database_export_truncates_facts_first_and_loads_dimensions_first(
    spark, mart, earlier, database, caplog
):
    caplog.set_level(logging.INFO, "loanbook")
    target = DatabaseTarget(spark, CONNECTION, prefix="credit.")
    export_mart(earlier, target)
    database.log.clear()
    export_mart(mart, target, replace=True)

    modes, names = zip(*database.log)
    assert set(modes[:10]) == {"overwrite"} and set(names[:3]) == {
        fact.name for fact in FACTS
    }
    assert list(names[10:]) == [
        name for name in MART_TABLES if not mart[name].isEmpty()
    ]
    assert_same_rows(database.tables["dim_product"], mart["dim_product"])
    assert "dim_product" in caplog.text and CONNECTION["password"] not in caplog.text


def test_partial_database_write_is_detected_and_repaired_on_retry(
    spark, mart, database
):
    target = DatabaseTarget(spark, CONNECTION, prefix="credit.")
    database.lose_rows_of = "fact_installment"
    with pytest.raises(
        ReconciliationError, match=r"fact_installment \(1 rows against 2\)"
    ):
        export_mart(mart, target)
    database.lose_rows_of = None
    export_mart(mart, target)
    assert_same_rows(database.tables["fact_installment"], mart["fact_installment"])


def test_installment_write_avoids_extra_shuffle_and_uses_zstd(
    spark, odd_folder, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def parquet_spy(writer, path: str, **options) -> None:
        if "/fact_installment/" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    stored_mart = refresh_mart(spark, odd_folder, tmp_path / "mart")
    export_mart(stored_mart, FolderTarget(spark, tmp_path / "delivery"))

    (plan,) = plans
    assert "Exchange hashpartitioning" not in plan
    partition_dirs = list(tmp_path.glob("mart/fact_installment/*/due_month=*"))
    assert {
        len(list(partition_dir.glob("part-*"))) for partition_dir in partition_dirs
    } == {1}
    for pattern in (
        "mart/fact_installment/*/*/part-*",
        "delivery/*/fact_installment.*/part-*",
    ):
        row_groups = [
            pq.read_metadata(path).row_group(0) for path in tmp_path.glob(pattern)
        ]
        assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}
