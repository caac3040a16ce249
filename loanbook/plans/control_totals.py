"""Control totals computed from stored tables, used to reconcile a load with its sources."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.money import TOTAL, total
from loanbook.mart import schema
from loanbook.operators.frames import create_local_df, union_by_name
from loanbook.store import Table, TableStore

# Each fact table's amount column for reporting, and the one summed for load control totals.
REPORTED_AMOUNTS = {
    schema.FACT_LOAN_SNAPSHOT: "outstanding",
    schema.FACT_INSTALLMENT: "principal_collected",
    schema.FACT_DISBURSEMENT: "disbursed",
}
_LOADED_AMOUNTS = {**REPORTED_AMOUNTS, schema.FACT_INSTALLMENT: "principal_due"}


class ReconciliationError(RuntimeError):
    """Raised when a copied table does not match its source."""


class TableDigest(NamedTuple):
    """An order-independent fingerprint of a table's rows."""

    rows: int = 0
    checksum: Decimal | None = None
    amount: Decimal | None = None


def digests(tables: Mapping[Table, DataFrame]) -> dict[Table, TableDigest]:
    """Compute each table's row count, sum of row hashes and, for facts, total reported amount."""
    if not tables:
        return {}
    # `xxhash64` skips nulls, so also hash a null flag per column to capture which ones are null.
    hashes_df = union_by_name(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.xxhash64(*table.columns, *map(F.isnull, table.columns)).alias("row_hash"),
            F.expr(REPORTED_AMOUNTS.get(table, "int(NULL)")).alias("amount"),
        )
        for table, df in tables.items()
    )
    totals_df = hashes_df.groupBy("table_name").agg(
        F.count("*"), F.sum(F.col("row_hash").cast("decimal(28,0)")), total("amount")
    )
    digests_by_name = {
        name: TableDigest(*values) for name, *values in totals_df.collect()
    }
    return {table: digests_by_name.get(table.name, TableDigest()) for table in tables}


def verify_digests_match(
    expected: Mapping[Table, TableDigest], actual: Mapping[Table, TableDigest]
) -> None:
    mismatches = [
        f"{table.name} ({actual[table].rows} rows against {digest.rows})"
        for table, digest in expected.items()
        if actual[table] != digest
    ]
    if mismatches:
        raise ReconciliationError(
            f"the copy differs from its original in {', '.join(mismatches)}"
        )


def compute_content_totals(
    spark: SparkSession, table_digests: Mapping[Table, TableDigest]
) -> DataFrame:
    """Return each mart table's row count and, for facts, total reported amount."""
    rows = [
        (table.name, digest.rows, digest.amount)
        for table, digest in table_digests.items()
    ]
    ddl = f"table_name string NOT NULL, row_count bigint NOT NULL, amount {TOTAL}"
    return create_local_df(spark, rows, ddl)


def compute_table_totals(store: TableStore) -> DataFrame:
    """Return each mart table's stored and rejected row counts and, for facts, control total."""
    dimension_dfs = (
        store.read(table).selectExpr(f"'{table.name}' AS table_name")
        for table in (*schema.SEEDED_DIMENSIONS, *schema.LOADED_DIMENSIONS)
    )
    stored_df = union_by_name([_union_fact_tables(store), *dimension_dfs]).selectExpr(
        "*", "true AS is_stored"
    )
    rejected_df = store.read(schema.QUARANTINE).selectExpr(
        "table_name", "false AS is_stored"
    )
    table_names_df = create_local_df(
        store.spark, zip(schema.MART_TABLES), "table_name string"
    )
    return (
        union_by_name([stored_df, rejected_df, table_names_df])
        .groupBy("table_name")
        .agg(
            F.expr("count_if(is_stored) AS row_count"),
            F.expr("count_if(NOT is_stored) AS rejected_count"),
            total("amount").alias("amount"),
        )
    )


def compute_yearly_totals(store: TableStore) -> DataFrame:
    """Return row count, control total, and unknown officer and client counts per fact and year."""
    return (
        _union_fact_tables(store)
        .groupBy("table_name", "year")
        .agg(
            F.expr("count(*) AS row_count"),
            total("amount").alias("amount"),
            F.expr("count_if(officer_id IS NULL) AS no_officer"),
            F.expr("sum(int(lacks_client)) AS no_client"),
        )
    )


def branch_totals(store: TableStore) -> DataFrame:
    """Return row count, distinct loan count and control total per fact and branch."""
    return (
        _union_fact_tables(store)
        .groupBy("table_name", "branch_code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT loan_id) AS loan_count"),
            total("amount").alias("amount"),
        )
    )


def compute_class_totals(store: TableStore) -> DataFrame:
    """Return active loan count and outstanding principal per snapshot, branch and arrears class."""
    return (
        store.read(schema.FACT_LOAN_SNAPSHOT)
        .groupBy("snapshot_id", "branch_code", "class_id")
        .agg(
            F.expr("count(*) AS active_loans"),
            total("outstanding").alias("outstanding"),
        )
    )


def _union_fact_tables(store: TableStore) -> DataFrame:
    return union_by_name(
        store.read(fact).selectExpr(
            f"'{fact.name}' AS table_name",
            "loan_id",
            "branch_code",
            "officer_id",
            f"int({schema.FACT_DATE_KEYS[fact]} div 10000) AS year",
            f"{amount_col} AS amount",
            *(
                ["client_id IS NULL AS lacks_client"]
                if "client_id" in fact.columns
                else []
            ),
        )
        for fact, amount_col in _LOADED_AMOUNTS.items()
    )
