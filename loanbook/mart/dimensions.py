"""Builders for the seven dimension tables. None contains personal, company or place names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import codes
from loanbook.functions.arrears import FIRST_CLASS_AT_RISK, class_labels
from loanbook.functions.dates import MONTH_NAMES, date_key, to_date_key, year_month
from loanbook.mart.schema import DIM_ARREARS_CLASS, DIM_CLIENT, DIM_SNAPSHOT
from loanbook.operators.frames import create_local_df, union_by_name
from loanbook.operators.lookup import nullify_orphan_keys
from loanbook.operators.numbering import add_rank_by_code, add_surrogate_keys
from loanbook.sources.book import BookSource, LoanBook, open_book

# Member detail ("card") tables mapped to their client type, in order of precedence.
_CARD_TYPES = {
    "individuals": codes.INDIVIDUAL,
    "companies": codes.COMPANY,
    "member_groups": codes.GROUP,
}


def dim_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build one row per day from `start_date` to `end_date` inclusive, with French month names."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS date").select(
        date_key("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.element_at(F.lit(list(MONTH_NAMES)), F.month("date")).alias("month_name"),
        year_month("date").alias("year_month"),
        F.day("date").alias("day"),
    )


def dim_snapshot(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Build the snapshot dimension, with one row per reporting date."""
    rows = [(to_date_key(day), day, f"Au {day:%d/%m/%Y}", day.year) for day in dates]
    return create_local_df(spark, rows, DIM_SNAPSHOT.ddl)


def dim_arrears_class(spark: SparkSession, thresholds: Sequence[int]) -> DataFrame:
    """Build the five ordered arrears classes, with a flag for each PAR indicator."""
    rows = [
        (
            class_id,
            label,
            class_id,
            *(class_id >= first for first in FIRST_CLASS_AT_RISK.values()),
        )
        for class_id, label in enumerate(class_labels(thresholds), start=1)
    ]
    return create_local_df(spark, rows, DIM_ARREARS_CLASS.ddl)


def dim_branch(spark: SparkSession, source: BookSource) -> DataFrame:
    """Build the branch dimension, anonymized with the configured labels and a null city.

    A branch's real name and city would identify the lender. A branch without a configured label
    falls back to its code.
    """
    book = open_book(spark, source)
    labels = create_local_df(
        spark, book.settings.branch_labels.items(), "branch_code string, label string"
    )
    return (
        book["branches"]
        .join(labels, "branch_code", "left")
        .selectExpr(
            "branch_code",
            "coalesce(label, branch_code) AS branch_name",
            "string(NULL) AS city",
        )
    )


def dim_product(spark: SparkSession, source: BookSource) -> DataFrame:
    """Build the product dimension, deriving each segment from keywords in the product name."""
    book = open_book(spark, source)
    segment = codes.product_segment("product_name", book.settings.segment_keywords)
    return book["products"].withColumn("segment", segment)


def dim_officer(spark: SparkSession, source: BookSource) -> DataFrame:
    """Build the pseudonymized loan officer dimension, with home branch, status and role.

    The pseudonym is the officer's rank by code (GEST-007), so adding a code renumbers the later
    ones. An unknown home branch is set to null.
    """
    book = open_book(spark, source)
    ranked_df = add_rank_by_code(book["officers"], "officer_code", "officer_id")
    return nullify_orphan_keys(ranked_df, book["branches"], "branch_code").select(
        "officer_code",
        "officer_id",
        F.format_string("GEST-%03d", "officer_id").alias("officer_label"),
        F.col("branch_code").alias("officer_branch_code"),
        codes.officer_status("departure_date").alias("officer_status"),
        codes.officer_role("officer_code", book.settings.recovery_officers).alias(
            "officer_role"
        ),
    )


def client_profiles(book: LoanBook) -> DataFrame:
    """Build the client dimension without surrogate keys: one row per member with a detail record.

    A member can have several detail records with conflicting types and sex codes. The type with
    the highest precedence and the lowest sex code are used. Members and details are unioned and
    aggregated once, which avoids the fan-out that duplicate records would cause in a join.
    """
    detail_dfs = (
        book[table].selectExpr("*", f"{precedence} AS precedence")
        for precedence, table in enumerate(_CARD_TYPES, start=1)
    )
    client_type = F.element_at(F.lit(list(_CARD_TYPES.values())), F.col("precedence"))
    return (
        union_by_name(
            [book["members"].selectExpr("*", "true AS is_member"), *detail_dfs]
        )
        .groupBy("member_code")
        .agg(
            F.expr("max(is_member) AS is_member"),
            F.expr("max(join_date) AS join_date"),
            F.expr("min(precedence) AS precedence"),
            F.expr("min(sex) AS sex"),
        )
        .where("is_member AND precedence IS NOT NULL")
        .select(
            "member_code",
            client_type.alias("client_type"),
            codes.client_gender(client_type, "sex").alias("gender"),
            "join_date",
            F.year("join_date").alias("join_year"),
        )
    )


def dim_client(spark: SparkSession, source: BookSource) -> DataFrame:
    """Build the client dimension: type, gender and join date, with ids from 1 and no names."""
    profiles = client_profiles(open_book(spark, source))
    return add_surrogate_keys(profiles, DIM_CLIENT.grain, "client_id").select(
        DIM_CLIENT.columns
    )
