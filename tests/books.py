"""Build small loan books from rows. Dates may be ISO strings, and amounts numbers or strings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanbook import LoanBook, Settings
from loanbook.functions.money import MONEY
from loanbook.sources.schemas import SOURCE_SCHEMAS

_ARROW_TYPES = {
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    MONEY: (pa.decimal128(19, 4), Decimal),
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    schema = SOURCE_SCHEMAS[table_name]
    columns = {}
    for (name, dtype), values in zip_longest(
        schema.items(), zip_longest(*rows), fillvalue=[None] * len(rows)
    ):
        arrow_type, parse = _ARROW_TYPES[dtype]
        columns[name] = pa.array(
            [v if v is None else parse(str(v)) for v in values], arrow_type
        )
    return pa.table(columns)


def make_book(
    spark: SparkSession, settings: Settings | None = None, **tables
) -> LoanBook:
    """Build a `LoanBook` from the given tables. Omitted tables are empty."""

    def load_table(name: str) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(name, tables.get(name, [])))

    return LoanBook(spark, load_table, settings or Settings())


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> Path:
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def collect_as_dict(df: DataFrame, key_cols: str, value_cols: str) -> dict:
    """Collect `df` into a dict that maps key columns to value columns.

    Column names are space-separated. A single column gives a scalar rather than a tuple.
    """

    def get_values(row, columns: str):
        values = tuple(row[name] for name in columns.split())
        return values if len(values) > 1 else values[0]

    rows = df.collect()
    mapping = {get_values(row, key_cols): get_values(row, value_cols) for row in rows}
    assert len(mapping) == len(rows), f"{key_cols} is not unique"
    return mapping


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
