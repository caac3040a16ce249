"""Read the source tables directly from the core-banking database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.book import LoanBook
from loanbook.sources.schemas import EVENT_DATE_COLS, enforce_schema

_PARTITION_DATE_COLS = {**EVENT_DATE_COLS, "members": "join_date"}


@dataclass(frozen=True)
class DatabaseTable:
    """Maps a source table to its physical table in the database.

    Attributes:
        name: Qualified table name in the database.
        columns: Mapping from declared column name to database column name, where they differ.
        options: Table-specific JDBC options, which override the shared ones.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def read_database(
    spark: SparkSession,
    options: Mapping[str, str],
    tables: Mapping[str, DatabaseTable] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    connections: int = 16,
) -> LoanBook:
    """Read a loan book over JDBC, selecting only declared columns so names (PII) are not fetched.

    Large tables are partitioned by date range and read over parallel `connections`. The bounds are
    the calendar start and the cutoff, so outlier dates cannot skew the ranges. The first and last
    partitions are open-ended and the first includes nulls, so every row is read exactly once.

    Args:
        options: JDBC options shared by all tables; must include `url`. They are passed to Spark
            and never logged or stored.
        tables: Mappings for tables whose database names differ from their declared names.
    """

    def get_partition_options(name: str, table: DatabaseTable) -> dict[str, str]:
        if name not in _PARTITION_DATE_COLS:
            return {}
        return {
            "partitionColumn": table.columns.get(
                _PARTITION_DATE_COLS[name], _PARTITION_DATE_COLS[name]
            ),
            "lowerBound": str(settings.calendar_start),
            "upperBound": str(settings.cutoff),
            "numPartitions": str(connections),
            "fetchsize": "10000",
        }

    def load_table(name: str) -> DataFrame:
        table = (tables or {}).get(name, DatabaseTable(name))
        jdbc_options = {
            **get_partition_options(name, table),
            **options,
            **table.options,
            "dbtable": table.name,
        }
        renames = {
            db_col: declared_col for declared_col, db_col in table.columns.items()
        }
        return enforce_schema(
            name,
            spark.read.load(format="jdbc", **jdbc_options).withColumnsRenamed(renames),
        )

    return LoanBook(spark, load_table, settings)
