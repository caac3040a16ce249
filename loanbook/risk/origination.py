"""Origination quality metrics by vintage, originating officer and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.money import ratio, total, total_or_zero
from loanbook.ledger.entries import installment_totals, ledger_entries
from loanbook.ledger.positions import unpaid_since
from loanbook.ledger.scope import disbursed_loans, filter_to_production_periods
from loanbook.mart.attribution import with_attribution, with_application_at_start
from loanbook.mart.dimensions import dim_officer
from loanbook.operators.lookup import nullify_orphan_keys
from loanbook.settings import WRITTEN_OFF
from loanbook.sources.book import BookSource, open_book


def originator_vintage(spark: SparkSession, source: BookSource) -> DataFrame:
    """Aggregate loan production and write-offs per period and originating officer.

    The mart attributes a loan to its latest officer, so a transfer to recovery removes a bad loan
    from the originator's results. This report attributes it to the originator instead. Loans with
    an unknown originator form one group, and count as transferred once assigned to a known officer.
    """
    book = open_book(spark, source)
    production = filter_to_production_periods(disbursed_loans(book), book.settings)
    loans_at_origination = with_application_at_start(book, production)
    originated_loans = nullify_orphan_keys(
        loans_at_origination, book["officers"], "officer_code"
    ).selectExpr(
        "snapshot_id",
        "application_ref",
        "principal",
        "status",
        "officer_code AS originator",
    )
    officer_labels = dim_officer(spark, book).selectExpr(
        "officer_code AS originator", "officer_label"
    )
    is_transferred = F.expr("officer_code IS DISTINCT FROM originator")
    is_in_recovery = F.col("officer_code").isin(list(book.settings.recovery_officers))
    is_written_off = F.col("status") == WRITTEN_OFF
    return (
        with_attribution(book, originated_loans, checked=["officer_code"])
        .join(officer_labels, "originator", "left")
        .groupBy("snapshot_id", "officer_label")
        .agg(
            F.expr("count(*) AS originated_loans"),
            total("principal").alias("originated_amount"),
            F.count_if(is_transferred).alias("transferred_loans"),
            F.count_if(is_transferred & is_in_recovery).alias("sent_to_recovery"),
            total_or_zero("principal", is_written_off).alias("lost_production"),
            total_or_zero("principal", is_written_off & is_transferred).alias(
                "lost_after_transfer"
            ),
        )
        .withColumn(
            "production_loss_ratio", ratio("lost_production", "originated_amount")
        )
    )


def first_payment_default(
    spark: SparkSession, source: BookSource, grace_days: int = 30
) -> DataFrame:
    """Summarize loans with a first installment unpaid after `grace_days`, per period and branch.

    This is the earliest sign of poor screening or fraud, long before a write-off. A loan is
    included only if its grace period ended by the cutoff. Installments without principal are ignored.
    """
    book = open_book(spark, source)
    settings = book.settings
    paid_conditions = {
        "paid_in_time": f"datediff(paid_date, due_date) <= {grace_days:d}"
    }
    entries_past_grace = ledger_entries(book, settings.cutoff).where(
        F.col("due_date") <= F.date_sub(F.lit(settings.cutoff), grace_days)
    )
    first_installments = (
        installment_totals(entries_past_grace, paid_conditions)
        .where("due_units > 0")
        .groupBy("loan_id")
        .agg(
            F.expr(
                f"min(due_date) <=> min({unpaid_since('paid_in_time', settings)}) AS missed"
            )
        )
    )
    return (
        filter_to_production_periods(disbursed_loans(book), settings)
        .join(first_installments, "loan_id")
        .groupBy("snapshot_id", "branch_code")
        .agg(
            F.expr("count(*) AS observed_loans"),
            F.count_if("missed").alias("defaulted_loans"),
            total_or_zero("principal", "missed").alias("defaulted_amount"),
        )
        .withColumn("default_rate", ratio("defaulted_loans", "observed_loans"))
    )
