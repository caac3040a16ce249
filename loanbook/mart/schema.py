"""Mart table definitions, including primary keys, column widths and foreign keys."""

from __future__ import annotations

from loanbook.functions.money import MONEY
from loanbook.store import Field, Table

DIM_CALENDAR = Table(
    "dim_calendar",
    (
        Field("date_id", "int", required=True),
        Field("date", "date", required=True),
        Field("year", "int", required=True),
        Field("quarter", "int", required=True),
        Field("month", "int", required=True),
        Field("month_name", required=True, width=15),
        Field("year_month", required=True, width=7),
        Field("day", "int", required=True),
    ),
    grain=("date_id",),
)

DIM_BRANCH = Table(
    "dim_branch",
    (
        Field("branch_code", required=True, width=3, from_input=True),
        Field("branch_name", width=100, from_input=True),
        Field("city", width=40),
    ),
    grain=("branch_code",),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_code", required=True, width=3, from_input=True),
        Field("product_name", width=60, from_input=True),
        Field("segment", width=10),
    ),
    grain=("product_code",),
)

DIM_OFFICER = Table(
    "dim_officer",
    (
        Field("officer_code", required=True, width=6, from_input=True),
        Field("officer_id", "bigint", required=True),
        Field("officer_label", required=True, width=20),
        Field("officer_branch_code", width=3, parent="dim_branch", from_input=True),
        Field("officer_status", width=10),
        Field("officer_role", width=15),
    ),
    grain=("officer_code",),
    surrogate="officer_id",
)

DIM_CLIENT = Table(
    "dim_client",
    (
        Field("member_code", required=True, width=10, from_input=True),
        Field("client_id", "bigint", required=True),
        Field("client_type", width=15),
        Field("gender", width=15),
        Field("join_date", "date"),
        Field("join_year", "int"),
    ),
    grain=("member_code",),
    surrogate="client_id",
)

DIM_ARREARS_CLASS = Table(
    "dim_arrears_class",
    (
        Field("class_id", "int", required=True),
        Field("class_label", required=True, width=20),
        Field("class_order", "int", required=True),
        Field("is_par30", "boolean", required=True),
        Field("is_par90", "boolean", required=True),
        Field("is_par120", "boolean", required=True),
    ),
    grain=("class_id",),
)

DIM_SNAPSHOT = Table(
    "dim_snapshot",
    (
        Field("snapshot_id", "int", required=True),
        Field("snapshot_date", "date", required=True),
        Field("snapshot_label", required=True, width=20),
        Field("snapshot_year", "int", required=True),
    ),
    grain=("snapshot_id",),
)

_SNAPSHOT_FIELD = Field("snapshot_id", "int", required=True, parent="dim_snapshot")
_LOAN_FIELD = Field("loan_id", required=True, width=15, from_input=True)
_START_DATE_FIELD = Field("start_date_id", "int", parent="dim_calendar")
_BRANCH_FIELD = Field("branch_code", width=3, parent="dim_branch")
_OFFICER_FIELD = Field("officer_id", "bigint", parent="dim_officer")
_PRODUCT_FIELD = Field("product_code", width=3, parent="dim_product", from_input=True)
_CLIENT_FIELD = Field("client_id", "bigint", parent="dim_client")

FACT_LOAN_SNAPSHOT = Table(
    "fact_loan_snapshot",
    (
        _SNAPSHOT_FIELD,
        _LOAN_FIELD,
        _START_DATE_FIELD,
        _BRANCH_FIELD,
        _OFFICER_FIELD,
        _PRODUCT_FIELD,
        _CLIENT_FIELD,
        Field("class_id", "int", parent="dim_arrears_class"),
        Field("principal", MONEY),
        Field("outstanding", MONEY),
        Field("dpd", "int"),
    ),
    grain=("snapshot_id", "loan_id"),
    partition_by="snapshot_id",
)

FACT_INSTALLMENT = Table(
    "fact_installment",
    (
        _LOAN_FIELD,
        Field("due_date_id", "int", parent="dim_calendar"),
        Field("installment_id", "bigint", required=True),
        _BRANCH_FIELD,
        _OFFICER_FIELD,
        _PRODUCT_FIELD,
        Field("principal_due", MONEY),
        Field("principal_collected", MONEY),
    ),
    grain=("loan_id", "due_date_id"),
    surrogate="installment_id",
    partition_by="due_month",
    partition_sql="due_date_id div 100",
)

FACT_DISBURSEMENT = Table(
    "fact_disbursement",
    (
        _LOAN_FIELD,
        _SNAPSHOT_FIELD,
        _START_DATE_FIELD,
        _BRANCH_FIELD,
        _OFFICER_FIELD,
        _PRODUCT_FIELD,
        _CLIENT_FIELD,
        Field("disbursed", MONEY),
        Field("final_status", width=2),
        Field("is_written_off", "boolean"),
    ),
    grain=("loan_id",),
    partition_by="snapshot_id",
)

# Rejected rows, each with the full record serialized as JSON.
QUARANTINE = Table(
    "quarantine",
    (
        Field("table_name"),
        Field("row_key"),
        Field("date_id", "int"),
        Field("reason"),
        Field("record"),
    ),
    grain=("table_name", "row_key", "date_id"),
    partition_by="table_name",
)

# The seeded dimensions are written when the mart is created; the others on every dimension load.
SEEDED_DIMENSIONS = (DIM_ARREARS_CLASS, DIM_SNAPSHOT)
LOADED_DIMENSIONS = (DIM_CALENDAR, DIM_BRANCH, DIM_PRODUCT, DIM_OFFICER, DIM_CLIENT)
FACTS = (FACT_LOAN_SNAPSHOT, FACT_INSTALLMENT, FACT_DISBURSEMENT)
MART_TABLES = {
    table.name: table for table in (*SEEDED_DIMENSIONS, *LOADED_DIMENSIONS, *FACTS)
}

# The column holding each fact's business date key.
FACT_DATE_KEYS = {
    FACT_LOAN_SNAPSHOT: "snapshot_id",
    FACT_INSTALLMENT: "due_date_id",
    FACT_DISBURSEMENT: "snapshot_id",
}


def links(table: Table, by_code: bool) -> dict[Table, tuple[str, str]]:
    """Map each dimension that `table` references to its (foreign key, dimension key) columns.

    Until they are stored, facts reference officers and clients by natural key (`by_code`) rather
    than by surrogate key.
    """
    join_keys = {}
    for field in table.fields:
        if field.parent:
            parent = MART_TABLES[field.parent]
            (natural_key,) = parent.grain
            if parent.surrogate and by_code:
                join_keys[parent] = (natural_key, natural_key)
            else:
                join_keys[parent] = (field.name, parent.surrogate or natural_key)
    return join_keys
