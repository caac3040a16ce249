"""Profile the source tables and check them for duplicates and orphaned foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.ledger.scope import all_loans
from loanbook.operators.frames import union_by_name, estimate_num_partitions
from loanbook.sources.book import BookSource, LoanBook, open_book
from loanbook.sources.schemas import SOURCE_SCHEMAS, normalized_column_sql

# Columns that identify a row in tables with no enforced primary key.
NATURAL_KEYS = {
    "individuals": ["member_code"],
    "companies": ["member_code"],
    "member_groups": ["member_code"],
    "applications": ["application_ref"],
    "loan_schedule": ["loan_id", "due_date"],
    "repayments": ["loan_id", "due_date"],
}

# Maps each parent table to its key column and the child tables that reference it.
SOURCE_FOREIGN_KEYS = {
    "loans": ("loan_id", ["loan_schedule", "repayments"]),
    "applications": ("application_ref", ["loans"]),
    "officers": ("officer_code", ["applications"]),
    "products": ("product_code", ["applications"]),
    "members": (
        "member_code",
        ["applications", "individuals", "companies", "member_groups"],
    ),
    "branches": ("branch_code", ["officers", "loans"]),
}

# Salting spreads the rows of a single key across at most this many tasks.
_SALT_BUCKETS_PER_KEY = 1024


def source_scan(spark: SparkSession, source: BookSource) -> DataFrame:
    """Count rows, nulls, distinct values and cleaned codes for each declared source column.

    Raises:
        SourceError: if a column is missing or has an incompatible type.
    """
    book = open_book(spark, source)
    return union_by_name(_profile_table(book, table) for table in SOURCE_SCHEMAS)


def source_duplicate_audit(spark: SparkSession, source: BookSource) -> DataFrame:
    """Count duplicate and conflicting rows in unkeyed tables, which would cause join fan-out."""
    book = open_book(spark, source)
    return union_by_name(
        _count_duplicates(table, book[table], key_cols)
        for table, key_cols in NATURAL_KEYS.items()
    )


def source_orphan_audit(spark: SparkSession, source: BookSource) -> DataFrame:
    """Count the rows for each orphaned foreign key, which loads drop, null out or reject."""
    book = open_book(spark, source)

    def select_keys(table: str, parent: str, key_col: str) -> DataFrame:
        df = all_loans(book) if table == "loans" else book[table]
        return df.where(f"{key_col} IS NOT NULL").selectExpr(
            f"'{table}' AS table_name",
            f"'{parent}' AS parent_name",
            f"{key_col} AS missing_key",
        )

    child_keys = union_by_name(
        select_keys(child, parent, key_col)
        for parent, (key_col, children) in SOURCE_FOREIGN_KEYS.items()
        for child in children
    )
    parent_keys = union_by_name(
        select_keys(parent, parent, key_col)
        for parent, (key_col, _) in SOURCE_FOREIGN_KEYS.items()
    )
    join_keys = ["parent_name", "missing_key"]
    return (
        child_keys.groupBy("table_name", *join_keys)
        .agg(F.expr("count(*) AS row_count"))
        .join(parent_keys.select(join_keys).distinct(), join_keys, "left_anti")
        .select("table_name", *join_keys, "row_count")
    )


def _profile_table(book: LoanBook, table: str) -> DataFrame:
    column_stats_sql = ", ".join(f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_count,
            count(DISTINCT {normalized_column_sql(table, column)}) AS distinct_count,
            count_if({column} != {normalized_column_sql(table, column)}) AS cleaned_count
        )""" for column in SOURCE_SCHEMAS[table])
    return (
        book.raw(table)
        .selectExpr(f"array({column_stats_sql}) AS findings")
        .selectExpr(f"'{table}' AS table_name", "inline(findings)")
    )


def _count_duplicates(table: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Compute duplicate statistics for one table using a salted aggregation.

    Nearly all rows are distinct, so the data is split into fixed-size partitions before grouping.
    Identical rows get the same salt. A hot key's salt buckets are counted separately, then summed.
    """
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    num_partitions = estimate_num_partitions(df)
    return (
        df.withColumn(
            "slice", F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS_PER_KEY))
        )
        .repartition(num_partitions, *key_cols, "slice")
        .groupBy(*df.columns, "slice")
        .count()
        .groupBy(*key_cols, "slice")
        .agg(F.expr("sum(count) AS copies"), F.expr("count(*) AS variants"))
        .repartition(num_partitions, *key_cols)
        .groupBy(key_cols)
        .agg(F.expr("sum(copies) AS copies"), F.expr("sum(variants) AS variants"))
        .selectExpr(
            f"'{table}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            f"coalesce(sum(copies) FILTER (WHERE NOT ({key_not_null})), 0) AS null_key_rows",
            f"count_if({key_not_null}) AS distinct_keys",
            f"count_if({key_not_null} AND copies > 1) AS repeated_keys",
            f"count_if({key_not_null} AND variants > 1) AS conflicting_keys",
            f"coalesce(sum(copies - variants) FILTER (WHERE {key_not_null}), 0) AS surplus_rows",
            f"coalesce(max(copies) FILTER (WHERE {key_not_null}), 0) AS largest_key_rows",
        )
    )
