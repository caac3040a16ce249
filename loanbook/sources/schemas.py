"""Declared schemas of the core-banking tables.

The schemas act as a column allow-list. Names of people, companies and places are not declared, so
no job can read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from loanbook.functions.money import MONEY

SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "branches": {"branch_code": "string"},
    "products": {"product_code": "string", "product_name": "string"},
    "officers": {
        "officer_code": "string",
        "branch_code": "string",
        "departure_date": "date",
    },
    "members": {"member_code": "string", "join_date": "date"},
    "individuals": {"member_code": "string", "sex": "string"},
    "companies": {"member_code": "string"},
    "member_groups": {"member_code": "string"},
    "loans": {
        "loan_id": "string",
        "application_ref": "string",
        "start_date": "date",
        "settled_date": "date",
        "principal": MONEY,
        "status": "string",
    },
    "applications": {
        "application_ref": "string",
        "officer_code": "string",
        "product_code": "string",
        "member_code": "string",
        "validated_at": "timestamp_ntz",
    },
    "loan_schedule": {"loan_id": "string", "due_date": "date", "principal_due": MONEY},
    "repayments": {
        "loan_id": "string",
        "due_date": "date",
        "paid_date": "date",
        "principal_paid": MONEY,
        "posted_at": "timestamp_ntz",
    },
}

# Event date column of each transactional table. These tables grow with lending volume.
EVENT_DATE_COLS = {
    "loans": "start_date",
    "applications": "validated_at",
    "loan_schedule": "due_date",
    "repayments": "paid_date",
}

_FREE_TEXT_COLS = {"product_name"}

# Reject floating-point amounts: checking whether an installment is paid needs an exact comparison.
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_COMPATIBLE_TYPES = {
    "string": (StringType, CharType, VarcharType),
    "date": _TEMPORAL_TYPES,
    "timestamp_ntz": _TEMPORAL_TYPES,
    MONEY: (DecimalType, IntegralType),
}


class SourceError(ValueError):
    """Raised when a source table or column is missing, or a column has an incompatible type."""


def source_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_SCHEMAS[table].items())


def code_columns(table: str) -> list[str]:
    """Return the columns that the source system compares ignoring case and trailing spaces."""
    schema = SOURCE_SCHEMAS[table]
    return [
        name
        for name, dtype in schema.items()
        if dtype == "string" and name not in _FREE_TEXT_COLS
    ]


def normalized_column_sql(table: str, column: str) -> str:
    """Return SQL that upper-cases and right-trims a code column. Other columns are unchanged."""
    return f"upper(rtrim({column}))" if column in code_columns(table) else column


def normalize_codes(table: str, df: DataFrame) -> DataFrame:
    """Normalize codes in a batch or streaming DataFrame, without filtering or deduplicating."""
    columns = SOURCE_SCHEMAS[table]
    return df.selectExpr(
        *(f"{normalized_column_sql(table, name)} AS {name}" for name in columns)
    )


def enforce_schema(table: str, df: DataFrame, from_text: bool = False) -> DataFrame:
    """Validate, select and cast the table's declared columns, truncating business dates to the day.

    The schema is enforced here rather than passed to the reader, which would silently fill a
    missing column with nulls.

    Args:
        from_text: Also accept strings for dates and amounts, for untyped formats.

    Raises:
        SourceError: If any columns are missing or incompatible. The message lists all of them.
    """
    expected_types = SOURCE_SCHEMAS[table]
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    errors = []
    for name, dtype in expected_types.items():
        allowed_types = _COMPATIBLE_TYPES[dtype] + ((StringType,) if from_text else ())
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], allowed_types):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, expected {dtype}"
            )
    if errors:
        raise SourceError(f"{table}: {'; '.join(errors)}")
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in expected_types.items()
    )
    return df.selectExpr(*casts)
