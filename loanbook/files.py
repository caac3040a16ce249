"""Small-file I/O and directory listing through the Hadoop file system that Spark writes to."""

from __future__ import annotations

import uuid
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

_LATEST = "LATEST"

# Zstandard compresses the long, similar ids in the fact tables much better than Snappy.
PARQUET_CODEC = "zstd"

# The CSV options round-trip strings unchanged and distinguish null from the empty string.
_FORMAT_OPTIONS = {
    "parquet": {"compression": PARQUET_CODEC},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class FileStore:
    """File system operations on paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(root)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, fetching only that name from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        stream = self._system.create(self._path(name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        return self._system.rename(self._path(src), self._path(dst))

    def _matches(self, pattern: str):
        """Return the file statuses matching a glob pattern. Hadoop sorts them by name."""
        return self._system.globStatus(self._path(pattern))

    def _path(self, name: str):
        return self._new_path(self._root, name)


class VersionedExport:
    """Plain table files for external consumers, replaced as a set without deleting any files.

        <folder>/000001/<table>.<format>/part-*
        <folder>/000002/<table>.<format>/part-*
        <folder>/LATEST        contains "000002", the latest completed version

    Methods operate on the newest version, even if it is incomplete. A table becomes visible in that
    version only once it is fully written.
    """

    def __init__(
        self, spark: SparkSession, folder: str | PathLike, file_format: str
    ) -> None:
        self._spark = spark
        self._root = fspath(folder).rstrip("/")
        self._files = FileStore(spark, self._root)
        self._format = file_format
        self._options = {"format": file_format, **_FORMAT_OPTIONS.get(file_format, {})}
        self._edition = self._files.last("[0-9]" * 6) or "000001"

    def begin_next(self) -> None:
        if self._files.exists(self._edition):
            self._edition = f"{int(self._edition) + 1:06d}"

    def read(self, table: str, ddl: str) -> DataFrame | None:
        table_path = self._name(table)
        if not self._files.exists(table_path):
            return None
        return self._spark.read.load(
            f"{self._root}/{table_path}", schema=ddl, **self._options
        )

    def write(self, table: str, df: DataFrame) -> None:
        table_path = self._name(table)
        staging_path = f"{self._edition}/_draft-{uuid.uuid4().hex}"
        df.write.save(f"{self._root}/{staging_path}", **self._options)
        if self._files.exists(table_path) or not self._files.rename(
            staging_path, table_path
        ):
            raise FileExistsError(f"{self._root}/{table_path} could not be created")

    def finish(self) -> None:
        self._files.write(_LATEST, self._edition)

    def _name(self, table: str) -> str:
        return f"{self._edition}/{table}.{self._format}"
