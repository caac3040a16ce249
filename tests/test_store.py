"""Tests for atomic writes to the table store."""

from __future__ import annotations

import re

import pytest

from loanbook.operators.frames import create_local_df, union_by_name
from loanbook.store import ConcurrentWriteError, Field, Table, TableStore

SALES = Table(
    "sales",
    (Field("day", "int"), Field("seen", "timestamp_ntz")),
    grain=("day",),
    partition_by="month",
    partition_sql="day div 100",
)


@pytest.fixture
def sales(spark):
    return lambda *days: create_local_df(
        spark, [(day, None) for day in days], SALES.ddl
    )


@pytest.fixture
def store(spark, tmp_path, sales):
    store = TableStore(spark, tmp_path / "with space")
    store.replace(SALES, sales(101, 102, 201, 301))
    store.publish()
    return store


def read_published_days(store: TableStore) -> list[int]:
    return sorted(
        row.day for row in TableStore(store.spark, store.location).read(SALES).collect()
    )


def get_superseded_paths(store: TableStore) -> list[str]:
    paths = (
        path.removeprefix(f"{store.location}/") for path in store.superseded_loads()
    )
    return [re.sub("load=[0-9a-f]+", "load", path) for path in paths]


def test_writes_are_visible_only_after_publish(store, sales):
    snapshot_df = store.read(SALES)
    store.replace(SALES, sales(401))
    assert read_published_days(store) == [101, 102, 201, 301]
    store.publish()
    assert read_published_days(store) == [401]
    assert snapshot_df.count() == 4
    assert get_superseded_paths(store) == ["sales/load", "_releases/0000000001.json"]


def test_partition_overwrite_preserves_files_of_other_partitions(store, sales):
    original_files = store.read(SALES, [3]).inputFiles()
    store.replace(SALES, sales(105), partitions=[1, 2])
    store.publish()
    assert read_published_days(store) == [105, 301]
    assert store.read(SALES, [3]).inputFiles() == original_files
    superseded_paths = [
        "sales/load/month=1",
        "sales/load/month=2",
        "_releases/0000000001.json",
    ]
    assert get_superseded_paths(store) == superseded_paths


def test_replace_rejects_rows_outside_listed_partitions(store, sales):
    with pytest.raises(ValueError, match="unlisted partitions"):
        store.replace(SALES, sales(105, 205), partitions=[1])


def test_merge_reads_only_affected_partitions(store, sales):
    def combine(existing_df, updates_df):
        assert [row.day for row in existing_df.collect()] == [201]
        return union_by_name([existing_df, updates_df])

    assert sorted(store.merge(SALES, sales(202, 501), combine)) == [2, 5]
    assert store.merge(SALES, sales(), combine) == []
    store.publish()
    assert read_published_days(store) == [101, 102, 201, 202, 301, 501]


def test_empty_table_preserves_schema(store, sales):
    store.replace(SALES, sales())
    assert store.read(SALES).dtypes == [("day", "int"), ("seen", "timestamp_ntz")]
    assert store.read(SALES).isEmpty()


def test_store_reads_latest_release(store):
    for i in range(12):
        store.notes["number"] = i
        store.publish()
        assert TableStore(store.spark, store.location).notes == {"number": i}


def test_publish_from_stale_writer_raises_concurrent_write_error(store):
    concurrent_writer = TableStore(store.spark, store.location)
    concurrent_writer.clear(SALES)
    store.publish()
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.publish()
    assert len(read_published_days(store)) == 4
