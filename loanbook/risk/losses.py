"""Write-off losses and loan loss provisions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.arrears import CLASS_COUNT
from loanbook.functions.money import ratio, total, total_or_zero
from loanbook.ledger.entries import ledger_entries, with_loan_totals
from loanbook.ledger.scope import all_loans, filter_by_status
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import MartSource, open_mart
from loanbook.risk.movement import align_with_prior_year, get_prior_year_snapshot_ids
from loanbook.settings import WRITTEN_OFF
from loanbook.sources.book import BookSource, open_book

# Provision rate per arrears class, as a fraction of the loan's exposure.
PROVISION_RATES = tuple(map(Decimal, ("0.01", "0.05", "0.25", "0.50", "1")))


def write_off_losses(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return unpaid principal on written-off loans as of the cutoff, per start year and branch."""
    book = open_book(spark, source)
    written_off_loans = filter_by_status(all_loans(book), [WRITTEN_OFF])
    return (
        with_loan_totals(written_off_loans, ledger_entries(book, book.settings.cutoff))
        .groupBy(F.year("start_date").alias("start_year"), "branch_code")
        .agg(
            F.expr("count(*) AS written_off_loans"),
            total_or_zero("principal").alias("original_principal"),
            total("scheduled").alias("scheduled"),
            total("paid").alias("repaid"),
        )
        .withColumn("unpaid", F.expr("scheduled - repaid"))
        .withColumn("loss_severity", ratio("unpaid", "scheduled"))
    )


def loan_loss_provisions(
    spark: SparkSession,
    source: MartSource,
    rates: Sequence[Decimal | float] = PROVISION_RATES,
) -> DataFrame:
    """Return each branch's required provision and, if a prior-year snapshot exists, annual charge.

    A loan's provision is its positive balance times its class's rate, rounded to a whole franc.
    """
    if len(rates) != CLASS_COUNT:
        raise ValueError(f"give one rate for each of the {CLASS_COUNT} arrears classes")
    mart = open_mart(spark, source)
    class_rate = F.element_at(
        F.lit([Decimal(str(rate)) for rate in rates]), F.col("class_id")
    )
    exposure = F.expr("greatest(outstanding, 0)")
    branch_totals = (
        mart.star(
            FACT_LOAN_SNAPSHOT, "snapshot_id", "branch_code", "class_id", "outstanding"
        )
        .groupBy("snapshot_id", "branch_code")
        .agg(
            total(exposure).alias("exposure"),
            total(F.round(exposure * class_rate)).alias("provision"),
        )
    )
    amount_cols = ["exposure", "provision"]
    aligned = align_with_prior_year(
        branch_totals, mart.settings, ["branch_code"], amount_cols
    )
    has_prior_year = F.col("snapshot_id").isin(
        list(get_prior_year_snapshot_ids(mart.settings))
    )
    provision = F.zeroifnull("closing_provision")
    return aligned.select(
        "snapshot_id",
        "branch_code",
        F.zeroifnull("closing_exposure").alias("exposure"),
        provision.alias("provision"),
        ratio("closing_provision", "closing_exposure").alias("provision_rate"),
        F.when(has_prior_year, provision - F.zeroifnull("opening_provision")).alias(
            "charge"
        ),
    )
