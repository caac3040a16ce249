"""Integrity checks for a mart, reported as one row per constraint.

Given sources, the checks run on freshly built rows, before any are rejected or stored. Given a
stored mart, they audit the stored data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.mart.schema import FACTS, MART_TABLES
from loanbook.mart.star import Mart, MartSource, open_mart
from loanbook.mart.validation import text_length
from loanbook.operators.frames import create_local_df, union_by_name
from loanbook.operators.levels import GROUPING_MASK_COL, Levels
from loanbook.store import Field, Table


def check_unique_keys(spark: SparkSession, source: MartSource) -> DataFrame:
    """Count duplicated values in each of the ten primary keys and the two unique natural keys.

    Surrogate keys that a draft mart has not assigned yet are skipped.
    """
    mart = open_mart(spark, source)
    return union_by_name(
        _select_columns(mart, table, key)
        .groupBy(*key)
        .count()
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{','.join(key)}' AS key_columns",
            "coalesce(sum(count), 0) AS row_count",
            "count_if(count > 1) AS repeated_keys",
        )
        for table in MART_TABLES.values()
        for key in _unique_keys(table)
        if mart.missing_ids.isdisjoint(key)
    )


def check_foreign_keys(spark: SparkSession, source: MartSource) -> DataFrame:
    """Count the rows with no matching dimension row for each of the 18 foreign keys.

    A null foreign key is not a violation. Each table is read once and reduced to its distinct
    foreign key values before the lookup.
    """
    mart = open_mart(spark, source)
    children = {
        table: mart.links(table) for table in MART_TABLES.values() if mart.links(table)
    }
    parents = {
        parent: key for links in children.values() for parent, (_, key) in links.items()
    }
    parent_keys_df = union_by_name(
        mart[parent].selectExpr(
            f"'{parent.name}' AS parent_name", f"string({key}) AS key"
        )
        for parent, key in parents.items()
    )
    counts_df = (
        union_by_name(_count_foreign_keys(mart, table) for table in children)
        .join(
            parent_keys_df.distinct().selectExpr("*", "true AS found"),
            ["parent_name", "key"],
            "left",
        )
        .selectExpr("*", "key IS NOT NULL AND found IS NULL AS broken")
    )
    zero_counts_df = create_local_df(
        spark,
        [
            (table.name, parent.name, 0)
            for table, links in children.items()
            for parent in links
        ],
        "table_name string, parent_name string, count bigint",
    )
    return (
        union_by_name([counts_df, zero_counts_df])
        .groupBy("table_name", "parent_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(key IS NULL, count, 0)) AS null_keys"),
            F.expr("sum(if(broken, count, 0)) AS violations"),
            F.expr("count_if(broken) AS missing_keys"),
        )
    )


def check_columns(
    spark: SparkSession, source: MartSource, list_all: bool = False
) -> DataFrame:
    """Count nulls and over-length values in columns that are required or have a declared width.

    All such columns are checked, in one pass per table. Columns whose length depends on the input
    are always reported; the others only if they violate a constraint or `list_all` is set.
    """
    mart = open_mart(spark, source)
    report = union_by_name(
        _build_column_report(mart, table) for table in MART_TABLES.values()
    )
    if not list_all:
        report = report.where(
            "from_input OR too_long > 0 OR (required AND null_count > 0)"
        )
    return report.drop("from_input")


def _unique_keys(table: Table) -> list[tuple[str, ...]]:
    if not table.surrogate:
        return [table.grain]
    return [(table.surrogate,)] if table in FACTS else [(table.surrogate,), table.grain]


def _count_foreign_keys(mart: Mart, table: Table) -> DataFrame:
    """Count the table's rows per referenced dimension (`parent_name`) and foreign `key` value."""
    foreign_keys = {parent.name: fk for parent, (fk, _) in mart.links(table).items()}
    columns = list(foreign_keys.values())
    levels = Levels.of(columns, ([column] for column in columns))
    return (
        levels.spread(_select_columns(mart, table, columns))
        .groupBy(GROUPING_MASK_COL, *columns)
        .count()
        .withColumns(levels.label(foreign_keys, ("parent_name", "key")))
        .selectExpr(f"'{table.name}' AS table_name", "parent_name", "key", "count")
    )


def _build_column_report(mart: Mart, table: Table) -> DataFrame:
    fields = [
        f
        for f in table.fields
        if (f.required or f.width) and f.name not in mart.missing_ids
    ]
    checks_sql = ", ".join(map(_column_checks_sql, fields))
    return (
        _select_columns(mart, table, [field.name for field in fields])
        .selectExpr(f"array({checks_sql}) AS findings")
        .selectExpr(f"'{table.name}' AS table_name", "inline(findings)")
    )


def _column_checks_sql(field: Field) -> str:
    length = text_length(field.name) if field.width else "int(NULL)"
    width = field.width or "int(NULL)"
    return f"""struct(
        '{field.name}' AS column_name,
        {width} AS max_width,
        {field.required} AS required,
        count_if({field.name} IS NULL) AS null_count,
        count_if({length} > {width}) AS too_long,
        max({length}) AS longest,
        {field.from_input} AS from_input
    )"""


def _select_columns(mart: Mart, table: Table, columns: Iterable[str]) -> DataFrame:
    """Select columns from a table, letting a draft mart skip computing unused fact columns."""
    return (
        mart.star(table, *columns) if table in FACTS else mart[table].select(*columns)
    )
