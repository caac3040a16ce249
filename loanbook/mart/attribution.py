"""Attribute each loan to a branch, officer, product and borrower."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.ledger.scope import all_loans
from loanbook.mart.dimensions import client_profiles
from loanbook.operators.frames import union_by_name
from loanbook.operators.lookup import nullify_orphan_keys, lookup_join
from loanbook.sources.book import BookSource, LoanBook, open_book

VERSION_CODES = ("officer_code", "product_code", "member_code")


def latest_version() -> Column:
    """Aggregate to the latest validated version, as a struct with its codes and `validated_at`.

    Unvalidated versions rank last. Ties are broken by ascending codes, nulls last, so the result
    does not depend on row order.
    """
    recency_sort_keys = (
        "isnull(validated_at), TIMESTAMP_NTZ '1970-01-01' - validated_at"
    )
    code_sort_keys = ", ".join(f"isnull({code}), {code}" for code in VERSION_CODES)
    return F.expr(f"min(struct({recency_sort_keys}, {code_sort_keys}, validated_at))")


def latest_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate applications to their latest version, adding the version count as `versions`."""
    version_fields = (f"version.{name}" for name in (*VERSION_CODES, "validated_at"))
    return (
        applications.where("application_ref IS NOT NULL")
        .groupBy("application_ref")
        .agg(latest_version().alias("version"), F.expr("count(*) AS versions"))
        .selectExpr("application_ref", *version_fields, "versions")
    )


def with_application(book: LoanBook, loans: DataFrame) -> DataFrame:
    """Add the codes from each loan's latest application, without checking referential integrity."""
    latest_codes = latest_applications(book["applications"]).drop(
        "validated_at", "versions"
    )
    return lookup_join(loans, latest_codes, "application_ref")


def with_application_at_start(book: LoanBook, loans: DataFrame) -> DataFrame:
    """Add the codes from the latest validated version as of each loan's start date.

    Versions and start dates are unioned into one timeline per application, with at most one row per
    day. This avoids a many-to-many join between versions and loans. Reads `loans` twice.
    """
    versions = book["applications"].withColumn("start_date", F.to_date("validated_at"))
    running_window = Window.partitionBy("application_ref").orderBy("start_date")
    validated_version = F.expr("if(version.validated_at IS NOT NULL, version, NULL)")
    effective_versions = (
        union_by_name([versions, loans.select("application_ref", "start_date")])
        .where("application_ref IS NOT NULL AND start_date IS NOT NULL")
        .groupBy("application_ref", "start_date")
        .agg(latest_version().alias("version"))
        .withColumn(
            "version", F.last(validated_version, ignorenulls=True).over(running_window)
        )
        .select(
            "application_ref",
            "start_date",
            *(f"version.{code}" for code in VERSION_CODES),
        )
    )
    return lookup_join(loans, effective_versions, "application_ref", "start_date")


def with_attribution(
    book: LoanBook, loans: DataFrame, checked: Collection[str] = VERSION_CODES
) -> DataFrame:
    """Add `officer_code`, `product_code` and `member_code`.

    Orphan officer and client keys are set to null if their column is listed in `checked`. Orphan
    product codes are always kept.
    """
    loans = with_application(book, loans)
    if "officer_code" in checked:
        loans = nullify_orphan_keys(loans, book["officers"], "officer_code")
    if "member_code" in checked:
        loans = nullify_orphan_keys(loans, client_profiles(book), "member_code")
    return loans


def loan_attribution(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return each loan's branch, plus the officer, product and borrower on its latest application.

    The latest version also applies to earlier snapshots, so a loan reassigned to a recovery officer
    is attributed to that officer throughout. Loans without an application are kept with null codes.
    """
    book = open_book(spark, source)
    return with_attribution(book, all_loans(book)).select(
        "loan_id", "branch_code", *VERSION_CODES
    )
