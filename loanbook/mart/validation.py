"""Row-level validation. Parquet enforces no constraints, so every load runs these checks first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import first_match
from loanbook.mart import schema
from loanbook.operators.lookup import lookup_join
from loanbook.store import Field, Table

# Dimensions whose foreign keys are enforced on facts, mapped to the rejection reason, in the order
# they are checked. An unknown officer or client only results in a null id.
ENFORCED_DIMENSIONS = {
    schema.DIM_CALENDAR: "calendar",
    schema.DIM_BRANCH: "branch",
    schema.DIM_PRODUCT: "product",
}


def text_length(column: str) -> str:
    """Return SQL for the length used in width checks: characters, excluding trailing spaces."""
    return f"char_length(rtrim({column}))"


def validate_dimension(dimension: Table, df: DataFrame) -> DataFrame:
    """Add a `reason` column holding the rejection reason, or null for valid rows."""
    fields = [field for field in dimension.fields if field.name != dimension.surrogate]
    return df.withColumn("reason", first_match(_value_rules(fields)).cast("string"))


def validate_fact(
    fact: Table, df: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a rejection `reason` column, given the valid rows of `ENFORCED_DIMENSIONS` in `parents`.

    Foreign keys skip the width check: an over-length code cannot exist in its dimension.
    """
    rules = _value_rules(
        [f for f in fact.fields if not f.parent and f.name != fact.surrogate]
    )
    joined_df = df
    links = schema.links(fact, by_code=True)
    for dimension, reason in ENFORCED_DIMENSIONS.items():
        fk, key = links[dimension]
        parent_keys_df = parents[dimension].selectExpr(
            f"{key} AS {fk}", f"true AS _in_{reason}"
        )
        joined_df = lookup_join(joined_df, parent_keys_df, fk)
        rules.append((f"{fk} IS NOT NULL AND _in_{reason} IS NULL", reason))
    return joined_df.select(*df.columns, first_match(rules).alias("reason"))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NULL").drop("reason")


def refused(table: Table, validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows in the quarantine table's schema."""
    row_key = "loan_id" if table in schema.FACT_DATE_KEYS else table.grain[0]
    columns_sql = ", ".join(name for name in validated_df.columns if name != "reason")
    return validated_df.where("reason IS NOT NULL").select(
        F.lit(table.name).alias("table_name"),
        F.expr(f"string({row_key}) AS row_key"),
        F.expr(f"{schema.FACT_DATE_KEYS.get(table, 0)} AS date_id"),
        "reason",
        F.expr(f"to_json(struct({columns_sql})) AS record"),
    )


def _value_rules(fields: list[Field]) -> list[tuple[str, str]]:
    width_rules = [
        (f"{text_length(f.name)} > {f.width}", "width") for f in fields if f.width
    ]
    not_null_rules = [(f"{f.name} IS NULL", "required") for f in fields if f.required]
    return width_rules + not_null_rules
