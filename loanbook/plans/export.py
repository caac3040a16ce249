"""Export the mart's ten tables to a reporting tool's database or folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from loanbook.files import VersionedExport
from loanbook.mart import schema
from loanbook.mart.star import StoredMart
from loanbook.operators.frames import create_local_df
from loanbook.plans.control_totals import (
    TableDigest,
    compute_content_totals,
    digests,
    verify_digests_match,
)
from loanbook.plans.loader import ProgressCallback, log_progress
from loanbook.store import Table

# Parent tables come before the tables that reference them.
_TABLES = tuple(schema.MART_TABLES.values())

# One mismatch triggers a replacement, so installments, by far the largest table, are compared last.
_COMPARISON_STAGES = (
    [table for table in _TABLES if table != schema.FACT_INSTALLMENT],
    [schema.FACT_INSTALLMENT],
)


class ExportTarget(Protocol):
    """A destination for a mart export."""

    def read(self, table: Table) -> DataFrame | None:
        """Read the table with its declared schema, or return None if it has not been written."""

    def start_over(self, tables: Iterable[Table]) -> None:
        """Reset the tables for a new export, in the given order."""

    def write(self, table: Table, rows: DataFrame) -> None:
        """Write a table that has not been exported yet."""

    def finish(self) -> None:
        """Publish the verified export to readers."""


class FolderTarget:
    """A file target. Each export is a numbered folder, and the `LATEST` file names the current one.

    Readers therefore see the previous export until the new one is complete and verified.
    """

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, file_format: str = "parquet"
    ) -> None:
        self._editions = VersionedExport(spark, folder, file_format)

    def read(self, table: Table) -> DataFrame | None:
        return self._editions.read(table.name, table.ddl)

    def start_over(self, tables: Iterable[Table]) -> None:
        self._editions.begin_next()

    def write(self, table: Table, rows: DataFrame) -> None:
        self._editions.write(table.name, rows)

    def finish(self) -> None:
        self._editions.finish()


class DatabaseTarget:
    """A JDBC target that writes to tables named `<prefix><table>`.

    Missing tables are created. Existing ones are truncated, so they keep their column types, grants
    and indexes; create them yourself if the database's default text type is not Unicode.

    Args:
        options: JDBC options. `url` is required; `numPartitions` limits the connections. Options
            are passed to Spark and never logged or stored.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], prefix: str = ""
    ) -> None:
        self._spark = spark
        self._options = options
        self._prefix = prefix

    def read(self, table: Table) -> DataFrame | None:
        self.write(table, create_local_df(self._spark, [], table.ddl))
        df = table.typed(self._spark.read.load(**self._settings(table)))
        return None if df.isEmpty() else df

    def start_over(self, tables: Iterable[Table]) -> None:
        for table in tables:
            empty_df = create_local_df(self._spark, [], table.ddl)
            empty_df.write.save(
                mode="overwrite", truncate="true", **self._settings(table)
            )

    def write(self, table: Table, rows: DataFrame) -> None:
        rows.write.save(mode="append", **self._settings(table))

    def finish(self) -> None:
        """Do nothing: database tables are visible as they are written."""

    def _settings(self, table: Table) -> dict[str, str]:
        return {**self._options, "format": "jdbc", "dbtable": self._prefix + table.name}


def export_mart(
    mart: StoredMart,
    target: ExportTarget,
    replace: bool = False,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Sync the mart to `target` and return each table's row count and amount, read from the target.

    Tables that already match in the target are skipped, so an interrupted export resumes where it
    stopped and a repeated export writes nothing.

    Raises:
        FileExistsError: if `replace` is False and the target has rows that are not in the mart.
        ReconciliationError: if the written data does not match the mart.
    """
    mart_dfs = {table: mart[table] for table in _TABLES}
    target_digests = _reuse_or_reset_target(mart_dfs, target, replace)
    pending_dfs = {
        table: df for table, df in mart_dfs.items() if table not in target_digests
    }
    for table, df in pending_dfs.items():
        progress(table.name, "started")
        target.write(table, df)
        progress(table.name, "finished")

    target_digests |= dict.fromkeys(pending_dfs, TableDigest()) | digests(
        _read_target_tables(target, pending_dfs)
    )
    verify_digests_match(digests(pending_dfs), target_digests)
    target.finish()
    return compute_content_totals(
        mart.spark, {table: target_digests[table] for table in _TABLES}
    )


def _reuse_or_reset_target(
    mart: Mapping[Table, DataFrame], target: ExportTarget, replace: bool
) -> dict[Table, TableDigest]:
    """Return the target's table digests if all match the mart; otherwise reset it and return {}."""
    target_dfs, actual, mismatched = _read_target_tables(target, _TABLES), {}, []
    for tables in _COMPARISON_STAGES:
        expected = digests(
            {table: mart[table] for table in tables if table in target_dfs}
        )
        actual |= digests({table: target_dfs[table] for table in expected})
        mismatched += [table for table in expected if actual[table] != expected[table]]
        if mismatched and replace:
            break
    if not mismatched:
        return actual
    if not replace and not all(
        target_dfs[t].exceptAll(mart[t]).isEmpty() for t in mismatched
    ):
        raise FileExistsError("the target holds an earlier delivery; ask to replace it")
    target.start_over(reversed(_TABLES))
    return {}


def _read_target_tables(
    target: ExportTarget, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    return {table: df for table in tables if (df := target.read(table)) is not None}
