"""The loan book: a lender's source tables together with its business rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cache
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.schemas import SourceError, normalize_codes, enforce_schema

# Read text formats as strings and then cast, so amounts never lose precision as doubles.
_TEXT_FORMAT_OPTIONS = {
    "csv": {"header": "true", "mode": "FAILFAST"},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}


class LoanBook:
    """Provides source tables by name, with schemas enforced and codes normalized.

    Each table is loaded and validated lazily on first access, e.g. `book["loans"]`.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._open_table = cache(load_table)

    def __getitem__(self, table: str) -> DataFrame:
        return normalize_codes(table, self.raw(table))

    def raw(self, table: str) -> DataFrame:
        """Return the table's declared columns without normalizing codes."""
        return self._open_table(table)

    def with_tables(self, **tables: DataFrame) -> LoanBook:
        """Return a copy with the given tables overridden, e.g. to use a provisional ledger."""

        def load_table(name: str) -> DataFrame:
            return (
                enforce_schema(name, tables[name]) if name in tables else self.raw(name)
            )

        return LoanBook(self.spark, load_table, self.settings)

    def with_settings(self, **overrides) -> LoanBook:
        """Return a copy with the given settings overridden."""
        return LoanBook(self.spark, self.raw, replace(self.settings, **overrides))


BookSource = LoanBook | str | PathLike


def read_files(
    spark: SparkSession,
    folder: str | PathLike,
    settings: Settings = DEFAULT_SETTINGS,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> LoanBook:
    """Read a loan book from one file or directory per table, e.g. `<folder>/loans.parquet`.

    Args:
        file_format: "parquet", "orc", "csv", "json" or any other format that Spark can load.
        options: Options passed to the Spark reader.
    """
    reader_options = {**_TEXT_FORMAT_OPTIONS.get(file_format, {}), **(options or {})}

    def load_table(name: str) -> DataFrame:
        path = f"{fspath(folder).rstrip('/')}/{name}.{file_format}"
        df = spark.read.load(path, format=file_format, **reader_options)
        return enforce_schema(name, df, from_text=file_format in _TEXT_FORMAT_OPTIONS)

    return LoanBook(spark, load_table, settings)


def from_frames(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
) -> LoanBook:
    """Build a loan book from DataFrames, such as catalog tables. Unused tables may be omitted."""

    def load_table(name: str) -> DataFrame:
        if name not in tables:
            raise SourceError(f"{name}: no such table was given")
        return enforce_schema(name, tables[name])

    return LoanBook(spark, load_table, settings)


def open_book(spark: SparkSession, source: BookSource) -> LoanBook:
    """Return `source` if it is a LoanBook, else read its Parquet tables with default settings."""
    return source if isinstance(source, LoanBook) else read_files(spark, source)
