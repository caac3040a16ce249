"""Compare a job's output with its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

from collections.abc import Sequence
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanbook.sources.schemas import SOURCE_SCHEMAS


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SOURCE_SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Sequence[str] = (),
) -> None:
    """Assert that schemas and rows match, ignoring order. Only floats get a tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    schemas = [
        {field.name: field.type for field in table.schema if field.name not in ignore}
        for table in tables
    ]
    assert schemas[0] == schemas[1], set(schemas[0].items()) ^ set(schemas[1].items())
    columns = sorted(
        schemas[0], key=lambda name: pa.types.is_floating(schemas[0][name])
    )
    actual_rows, expected_rows = (
        table.select(columns)
        .sort_by([(name, "ascending") for name in columns])
        .to_pylist()
        for table in tables
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            _values_match(left[c], right[c]) for c in columns
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
