"""Builders for the three facts: loan snapshot (a stock), installments and disbursements (flows).

The `*_rows` builders take all loans, already attributed. They pass through whichever officer and
client columns the loans have: codes for analysis directly on the sources, or ids for a load. A job
that builds several facts passes each the same `ledger_totals`, so the ledger is aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import date_key
from loanbook.functions.money import from_units
from loanbook.ledger.installments import due_in_window, installments, ledger_totals
from loanbook.ledger.positions import loan_positions
from loanbook.ledger.scope import (
    all_loans,
    filter_by_status,
    filter_to_production_periods,
)
from loanbook.mart.attribution import with_attribution
from loanbook.mart.schema import (
    FACT_DISBURSEMENT,
    FACT_INSTALLMENT,
    FACT_LOAN_SNAPSHOT,
    links,
)
from loanbook.operators.numbering import checkpoint_with_ids
from loanbook.settings import WRITTEN_OFF
from loanbook.sources.book import BookSource, LoanBook, open_book
from loanbook.store import Table


def snapshot_rows(
    book: LoanBook, loans: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    active_loans = filter_by_status(loans, book.settings.stock_statuses)
    positions = loan_positions(book, active_loans, book.settings.snapshot_dates, totals)
    df = positions.withColumn("start_date_id", date_key("start_date"))
    return _select_declared_columns(FACT_LOAN_SNAPSHOT, df)


def installment_rows(
    book: LoanBook, loans: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    disbursed = filter_by_status(loans, book.settings.flow_statuses)
    return _select_declared_columns(
        FACT_INSTALLMENT, installments(book, disbursed, totals=totals)
    )


def ledger_totals_with_keys(book: LoanBook, loans: DataFrame) -> DataFrame:
    """Return all `ledger_totals`, with the installment fact's keys on `is_installment` rows."""
    disbursed = filter_by_status(loans, book.settings.flow_statuses)
    loan_keys = _select_declared_columns(FACT_INSTALLMENT, disbursed).withColumn(
        "is_disbursed", F.lit(True)
    )
    is_installment_sql = (
        f"(is_disbursed AND is_scheduled AND {due_in_window(book.settings)}) IS TRUE"
    )
    return (
        ledger_totals(book, loans)
        .join(loan_keys, "loan_id", "left")
        .withColumn("is_installment", F.expr(is_installment_sql))
        .withColumn(
            "due_date_id", F.when(F.col("is_installment"), date_key("due_date"))
        )
        .drop("is_disbursed", "is_scheduled")
    )


def select_installments(totals: DataFrame) -> DataFrame:
    """Filter `ledger_totals_with_keys` to installments and convert amounts to the money type."""
    unit_columns = {
        "principal_due": "due_units",
        "principal_collected": "principal_collected",
    }
    amounts = {name: from_units(column) for name, column in unit_columns.items()}
    return totals.where("is_installment").withColumns(amounts)


def disbursement_rows(book: LoanBook, loans: DataFrame) -> DataFrame:
    disbursed = filter_by_status(loans, book.settings.flow_statuses)
    df = filter_to_production_periods(disbursed, book.settings).withColumns(
        {
            "start_date_id": date_key("start_date"),
            "disbursed": F.col("principal"),
            "final_status": F.col("status"),
            "is_written_off": F.col("status") == WRITTEN_OFF,
        }
    )
    return _select_declared_columns(FACT_DISBURSEMENT, df)


FACT_BUILDERS = {
    FACT_LOAN_SNAPSHOT: snapshot_rows,
    FACT_INSTALLMENT: installment_rows,
    FACT_DISBURSEMENT: lambda book, loans, totals=None: disbursement_rows(book, loans),
}


def fact_loan_snapshot(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return the balance, days past due and arrears class per active loan and reporting date.

    Balances are recomputed from the schedule and the payments, not taken from stored fields.
    """
    book = open_book(spark, source)
    return snapshot_rows(book, with_attribution(book, all_loans(book)))


def fact_installment(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return principal due and collected per loan and due date, including written-off loans."""
    book = open_book(spark, source)
    df = installment_rows(book, with_attribution(book, all_loans(book)))
    keyed_df = checkpoint_with_ids(
        df, FACT_INSTALLMENT.grain, FACT_INSTALLMENT.surrogate
    )
    return _select_declared_columns(FACT_INSTALLMENT, keyed_df)


def fact_disbursement(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return the loans disbursed from 1 January to each reporting date, with their final status.

    This cannot be derived from the snapshot, which omits a loan disbursed in February and settled
    in June, for example.
    """
    book = open_book(spark, source)
    return disbursement_rows(book, with_attribution(book, all_loans(book)))


def _select_declared_columns(fact: Table, df: DataFrame) -> DataFrame:
    """Select the fact's columns present in `df`, in schema order, using codes for missing ids."""
    natural_keys = {
        parent.name: code for parent, (code, _) in links(fact, by_code=True).items()
    }
    available = set(df.columns)
    names = (
        f.name if f.name in available else natural_keys.get(f.parent)
        for f in fact.fields
    )
    return df.selectExpr(*(name for name in names if name in available))
