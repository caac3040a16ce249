"""Loan transfers between officers, and recovery performance on loans transferred in arrears."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.money import ratio, total
from loanbook.ledger.positions import positions_as_of_dates
from loanbook.ledger.scope import disbursed_loans
from loanbook.mart.dimensions import dim_officer
from loanbook.operators.frames import union_by_name
from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint
from loanbook.sources.book import BookSource, LoanBook, open_book

_TRANSFER_COLS = [
    "loan_id",
    "transferred_at",
    "branch_code",
    "from_officer",
    "to_officer",
    "to_role",
]


def loan_transfers(
    spark: SparkSession, source: BookSource, until: date | None = None
) -> DataFrame:
    """Return each officer transfer of a live loan, with its balance and days past due that day.

    This separates inherited risk from an officer's own. A transfer is a validated version of the
    loan's application whose known officer differs from the previous version's. It must fall after
    the loan's start date and on or before `until`, which defaults to the cutoff. Loans that were
    later written off are included.
    """
    book = open_book(spark, source)
    until = until or book.settings.cutoff
    transfers = _get_live_loan_transfers(book, until)
    positions = positions_as_of_dates(book, transfers, until)
    return lookup_join(transfers, positions, "loan_id", "day").select(
        *_TRANSFER_COLS, "outstanding", "dpd"
    )


def recovery_performance(
    spark: SparkSession, source: BookSource, until: date | None = None
) -> DataFrame:
    """Summarize recoveries on loans in PAR 30 at transfer, per receiving officer and transfer year.

    A recovery officer's own PAR is near 100% by construction, so it is not a useful metric. A case
    runs from the day after its transfer through the next transfer date, or `until`, so no payment
    is double-counted. A case is cleared if its remaining balance is at most the tolerance.
    """
    book = open_book(spark, source)
    settings = book.settings
    until = until or book.settings.cutoff
    transfers = _get_live_loan_transfers(book, until)
    as_of_dates = union_by_name([transfers, transfers.withColumn("day", F.lit(until))])
    next_balance = F.lead("outstanding").over(
        Window.partitionBy("loan_id").orderBy("day")
    )
    positions = (
        positions_as_of_dates(book, as_of_dates, until)
        .withColumn("next_balance", F.coalesce(next_balance, "outstanding"))
        .join(
            transfers.groupBy("loan_id", "day").agg(
                F.max("transferred_at").alias("last_of_day")
            ),
            ["loan_id", "day"],
        )
    )
    return (
        lookup_join(transfers, positions, "loan_id", "day")
        .where(f"dpd > {settings.arrears_thresholds[0]} AND outstanding > 0")
        .selectExpr(
            "*",
            "if(transferred_at = last_of_day, next_balance, outstanding) AS remaining",
        )
        .groupBy(
            F.year("transferred_at").alias("year"),
            F.col("to_officer").alias("officer_label"),
            F.col("to_role").alias("officer_role"),
        )
        .agg(
            F.expr("count(*) AS cases"),
            total("outstanding").alias("inherited_amount"),
            total("outstanding - remaining").alias("recovered_amount"),
            ratio(total("outstanding - remaining"), total("outstanding")).alias(
                "recovery_rate"
            ),
            F.count_if(F.col("remaining") <= settings.tolerance).alias("cleared_cases"),
        )
    )


def _get_live_loan_transfers(book: LoanBook, until: date) -> DataFrame:
    """Return officer transfers of live loans, with the transfer date in `day`."""
    return checkpoint(
        _find_officer_changes(book, until)
        .join(disbursed_loans(book), "application_ref")
        .where("day > start_date AND (settled_date IS NULL OR settled_date > day)")
        .select(*_TRANSFER_COLS, "day")
    )


def _find_officer_changes(book: LoanBook, until: date) -> DataFrame:
    """Find application versions that change the officer, breaking timestamp ties by lowest code.

    Versions are sorted within each day, and days are sorted separately, so no task has to sort all
    versions of an application.
    """
    officers = dim_officer(book.spark, book).selectExpr(
        "officer_code", "struct(officer_code, officer_label, officer_role) AS officer"
    )
    versions = checkpoint(
        book["applications"]
        .withColumn("day", F.to_date("validated_at"))
        .where(F.isnotnull("application_ref") & (F.col("day") <= until))
        .join(officers, "officer_code")
        .groupBy("application_ref", "day", "validated_at")
        .agg(F.min("officer").alias("officer"))
    )
    start_of_day_officers = (
        versions.groupBy("application_ref", "day")
        .agg(F.max_by("officer", "validated_at").alias("evening"))
        .selectExpr(
            "*",
            "lag(evening) OVER (PARTITION BY application_ref ORDER BY day) AS morning",
        )
    )
    intraday_window = Window.partitionBy("application_ref", "day").orderBy(
        "validated_at"
    )
    return (
        versions.join(start_of_day_officers, ["application_ref", "day"])
        .withColumn(
            "previous", F.coalesce(F.lag("officer").over(intraday_window), "morning")
        )
        .where("officer != previous")
        .selectExpr(
            "application_ref",
            "day",
            "validated_at AS transferred_at",
            "previous.officer_label AS from_officer",
            "officer.officer_label AS to_officer",
            "officer.officer_role AS to_role",
        )
    )
