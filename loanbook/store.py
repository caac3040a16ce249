"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place is unsafe for three reasons: a failed job leaves a partial table, a
merge would delete the files it is reading, and readers could see new dimensions with old facts.
Each write therefore goes to a new load directory, and becomes visible only once `publish` records
it in the next release manifest:

    <location>/<table>/load=<id>/[<partition column>=<value>/]part-*.parquet
    <location>/_releases/<number>.json

This module never deletes files. `superseded_loads` lists unreferenced paths for a retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from math import ceil
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.files import PARQUET_CODEC, FileStore
from loanbook.operators.frames import ROWS_PER_TASK, create_local_df

_UNPARTITIONED = ""

# Number of rows a write task can sort by partition in about 0.5 GB of memory.
_ROWS_PER_WRITER = 3_000_000


@dataclass(frozen=True)
class Field:
    """A stored column and its constraints.

    Attributes:
        required: Whether the column is non-nullable.
        width: Maximum length in characters, excluding trailing spaces.
        parent: For a foreign key, the dimension in which its non-null values must exist.
        from_input: Whether its length depends on the source data or settings, not on this library.
    """

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    parent: str | None = None
    from_input: bool = False


@dataclass(frozen=True)
class Table:
    """The schema and physical layout of a stored table.

    Attributes:
        grain: Business key columns that identify a row.
        surrogate: Surrogate key column, used as the primary key instead of the grain.
        partition_by: Partition column. Must be low-cardinality and non-null.
        partition_sql: SQL expression for the partition column, if it is not one of the fields.
        cluster_by: Sort columns within each partition's files, so that filters can skip pages.
    """

    name: str
    fields: tuple[Field, ...]
    grain: tuple[str, ...]
    surrogate: str | None = None
    partition_by: str | None = None
    partition_sql: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from `rows` and cast them to their declared types."""
        return rows.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published to the same location since this one opened it."""


class TableStore:
    """One job's view of a location: the latest release, plus its own unpublished writes.

    `notes` holds lightweight metadata committed atomically with the tables, such as merged batches.
    Different tables may be written from different threads. Only one job may publish at a time.
    """

    def __init__(self, spark: SparkSession, location: str | PathLike) -> None:
        self.spark = spark
        self.location = fspath(location).rstrip("/")
        self._files = FileStore(spark, self.location)
        self._release = self._latest_release()
        manifest = (
            json.loads(self._files.read(_release_path(self._release)))
            if self._release
            else {}
        )
        self._loads: dict[str, dict[str, str]] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._loads

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self._loads.get(table.name, {}))

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given partitions, with its declared schema."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.location} has no table {table.name}")
        loads = self._loads[table.name]
        selected = (
            loads.keys()
            if partitions is None
            else loads.keys() & set(map(str, partitions))
        )
        if not selected:
            return create_local_df(self.spark, [], table.ddl)
        root = f"{self.location}/{table.name}"
        paths = [
            f"{root}/{loads[value]}"
            + (f"/{table.partition_by}={value}" if value else "")
            for value in sorted(selected)
        ]
        schema = table.ddl + (
            f", {table.partition_by} int" if table.partition_sql else ""
        )
        reader = self.spark.read.schema(f"{schema}, load string").option(
            "basePath", root
        )
        return reader.parquet(*paths).selectExpr(*table.columns)

    def folder(self, table: Table, partition: int | None = None) -> str:
        """Return the data directory of an unpartitioned table or of a single partition.

        For an empty partition, the returned path does not exist.
        """
        root = f"{self.location}/{table.name}"
        loads = self._loads[table.name]
        if partition is None:
            return f"{root}/{loads[_UNPARTITIONED]}"
        return f"{root}/{loads.get(str(partition), 'load=none')}/{table.partition_by}={partition}"

    def clear(self, table: Table) -> None:
        """Create the table, or truncate it if it exists."""
        self._loads[table.name] = {}

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`.

        A listed partition with no matching rows is left empty.

        Args:
            rebalance: Set to False if the rows are already evenly distributed. They are then
                counted instead of shuffled, and each task writes one file per table partition
                that it has rows for.
        """
        new_loads = self._write(table, rows, rebalance)
        retained_loads = {}
        if partitions is not None:
            replaced = set(map(str, partitions))
            if unexpected := new_loads.keys() - replaced:
                raise ValueError(
                    f"rows for unlisted partitions of {table.name}: {sorted(unexpected)}"
                )
            existing_loads = self._loads.get(table.name, {})
            retained_loads = {
                value: load
                for value, load in existing_loads.items()
                if value not in replaced
            }
        self._loads[table.name] = {**retained_loads, **new_loads}

    def add_partition(self, table: Table, rows: DataFrame, value: int) -> None:
        """Write `rows` as a new partition without shuffling or sorting."""
        load = f"load={uuid.uuid4().hex}"
        partition_col = table.partition_by
        load_dir = f"{table.name}/{load}"
        writer = table.typed(
            rows.withColumn(partition_col, F.lit(value))
        ).write.partitionBy(partition_col)
        writer.parquet(f"{self.location}/{load_dir}", compression=PARQUET_CODEC)
        if self._files.exists(f"{load_dir}/{partition_col}={value}"):
            self._loads[table.name][str(value)] = load

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list:
        """Overwrite only the partitions affected by `changes` with `merge_fn(stored, changes)`.

        `changes` is evaluated twice. Returns the values of the rewritten partitions.
        """
        partitions_df = changes.selectExpr(
            table.partition_sql or table.partition_by
        ).distinct()
        affected = [value for (value,) in partitions_df.collect()]
        if affected:
            self.replace(table, merge_fn(self.read(table, affected), changes), affected)
        return affected

    def publish(self) -> None:
        """Atomically commit all pending writes as a new release."""
        temp_path = f"_releases/.draft-{uuid.uuid4().hex}"
        self._files.write(
            temp_path,
            json.dumps({"tables": self._loads, "notes": self.notes}, indent=1),
        )
        manifest_path = _release_path(self._release + 1)
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise ConcurrentWriteError(
                f"{self.location} changed while this job was running"
            )
        self._release += 1

    def superseded_loads(self) -> list[str]:
        """Return the paths that this release does not reference.

        These are replaced loads and partitions, loads from unfinished jobs, and older manifests.
        """
        unused_paths = []
        for name, loads in sorted(self._loads.items()):
            for load in self._files.names(f"{name}/load=*"):
                if load not in loads.values():
                    unused_paths.append(f"{name}/{load}")
                    continue
                for partition in self._files.names(f"{name}/{load}/*=*"):
                    if loads.get(partition.partition("=")[2]) != load:
                        unused_paths.append(f"{name}/{load}/{partition}")
        manifests = (f"_releases/{name}" for name in self._files.names("_releases/*"))
        unused_paths += [
            manifest
            for manifest in manifests
            if manifest < _release_path(self._release)
        ]
        return [f"{self.location}/{path}" for path in unused_paths]

    def _write(self, table: Table, rows: DataFrame, rebalance: bool) -> dict[str, str]:
        """Write a new load and return a mapping from each partition written to the load's name."""
        load = f"load={uuid.uuid4().hex}"
        load_dir = f"{table.name}/{load}"
        typed_df = table.typed(rows)
        if not table.partition_by:
            typed_df.write.parquet(
                f"{self.location}/{load_dir}", compression=PARQUET_CODEC
            )
            return {_UNPARTITIONED: load}
        if table.partition_sql:
            typed_df = typed_df.selectExpr(
                "*", f"int({table.partition_sql}) AS {table.partition_by}"
            )
        # Rebalancing compacts small partitions into few files and splits large ones across tasks.
        layout_cols = (table.partition_by, *table.cluster_by)
        output_df = (
            typed_df.hint("rebalance", *layout_cols)
            if rebalance
            else typed_df.coalesce(_get_num_write_tasks(rows))
        )
        writer = output_df.sortWithinPartitions(*layout_cols).write.option(
            "compression", PARQUET_CODEC
        )
        writer.parquet(f"{self.location}/{load_dir}", partitionBy=table.partition_by)
        prefix = f"{table.partition_by}="
        partition_dirs = self._files.names(f"{load_dir}/{prefix}*")
        return {name.removeprefix(prefix): load for name in partition_dirs}

    def _latest_release(self) -> int:
        latest_manifest = self._files.last("_releases/*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0


def _get_num_write_tasks(rows: DataFrame) -> int:
    """Choose a low task count to limit files, exceeding the core count only to cap sort memory."""
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, ceil(row_count / ROWS_PER_TASK)),
        ceil(row_count / _ROWS_PER_WRITER),
    )


def _release_path(number: int) -> str:
    return f"_releases/{number:010d}.json"
