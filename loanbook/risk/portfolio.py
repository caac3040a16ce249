"""Portfolio at risk (PAR), computed directly from loans, schedules and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.arrears import FIRST_CLASS_AT_RISK, at_risk, par_ratio
from loanbook.functions.money import from_units, ratio, total, total_or_zero
from loanbook.ledger.installments import installment_progress
from loanbook.ledger.positions import is_unpaid, loan_positions
from loanbook.ledger.scope import (
    disbursed_loans,
    filter_live_on_any_date,
    explode_live_dates,
    stock_loans,
)
from loanbook.settings import WRITTEN_OFF
from loanbook.sources.book import BookSource, open_book


def branch_portfolio_at_risk(spark: SparkSession, source: BookSource) -> DataFrame:
    """Compute outstanding principal and PAR 30, 90 and 120 per branch and snapshot.

    Does not require a mart. A ratio is null, not 0, when no loan is past its threshold.
    """
    book = open_book(spark, source)
    return (
        loan_positions(book, stock_loans(book), book.settings.snapshot_dates)
        .groupBy("snapshot_id", "branch_code")
        .agg(
            F.expr("count(*) AS active_loans"),
            total("outstanding").alias("outstanding"),
            *map(par_ratio, FIRST_CLASS_AT_RISK),
        )
    )


def par_with_write_offs(spark: SparkSession, source: BookSource) -> DataFrame:
    """Compute historical PAR 30 with and without loans that were later written off.

    Snapshots exclude these loans, which understates past PAR 30. The adjusted ratio includes them
    on every snapshot date when they were live.
    """
    book = open_book(spark, source)
    is_written_off = F.col("status") == WRITTEN_OFF
    is_at_risk = at_risk()
    return (
        loan_positions(book, disbursed_loans(book), book.settings.snapshot_dates)
        .groupBy("snapshot_id", "branch_code")
        .agg(
            total_or_zero("outstanding", ~is_written_off).alias("outstanding"),
            total_or_zero("outstanding", ~is_written_off & is_at_risk).alias(
                "par30_amount"
            ),
            F.count_if(is_written_off).alias("written_off_loans"),
            total_or_zero("outstanding", is_written_off).alias(
                "written_off_outstanding"
            ),
            total_or_zero("outstanding", is_written_off & is_at_risk).alias(
                "written_off_par30"
            ),
        )
        .withColumns(
            {
                "par30_ratio": ratio("par30_amount", "outstanding"),
                "par30_ratio_adjusted": ratio(
                    "par30_amount + written_off_par30",
                    "outstanding + written_off_outstanding",
                ),
            }
        )
    )


def overdue_installments(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return the overdue installments of every loan in arrears, as a collections worklist."""
    book = open_book(spark, source)
    settings = book.settings
    dates = book.settings.snapshot_dates
    overdue_conditions = (
        f"due_date <= DATE '{day}' AND {is_unpaid(f'units_paid_by[{index}]', settings)}"
        for index, day in enumerate(dates)
    )
    overdue_on_any_date = (
        installment_progress(book, dates)
        .where(F.col("due_date") <= dates[-1])
        .where(" OR ".join(overdue_conditions))
    )
    live_installments = overdue_on_any_date.join(
        filter_live_on_any_date(stock_loans(book), dates), "loan_id"
    )
    oldest_due_date = F.min("due_date").over(
        Window.partitionBy("loan_id", "snapshot_id")
    )
    return (
        explode_live_dates(live_installments, dates)
        .withColumn("paid_units", F.expr("units_paid_by[date_index]"))
        .where(f"due_date <= snapshot_date AND {is_unpaid('paid_units', settings)}")
        .select(
            "snapshot_id",
            "loan_id",
            "due_date",
            from_units("due_units").alias("principal_due"),
            from_units("paid_units").alias("principal_paid"),
            from_units("due_units - paid_units").alias("balance"),
            F.datediff("snapshot_date", "due_date").alias("days_late"),
            (F.col("due_date") == oldest_due_date).alias("is_oldest"),
        )
    )
