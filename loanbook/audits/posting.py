"""Audit the impact of late-posted and unposted payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.arrears import at_risk
from loanbook.functions.dates import (
    month_end,
    month_number,
    to_month_number,
    year_month,
)
from loanbook.functions.money import from_units, ratio, total, total_or_zero
from loanbook.ledger.entries import ledger_entries, paid_by_condition
from loanbook.ledger.positions import live_balances, position_columns
from loanbook.ledger.scope import disbursed_loans, stock_loans
from loanbook.operators.frames import create_local_df, union_by_name
from loanbook.sources.book import BookSource, open_book

_BASELINE_MONTHS = 12


def posting_completeness(
    spark: SparkSession, source: BookSource, threshold: float = 0.8
) -> DataFrame:
    """Flag months whose payments appear incompletely posted, to help choose a safe cutoff.

    Reporting on such a month would inflate PAR. A month is flagged when its coverage (cash received
    divided by principal due) is below `threshold` times that of the previous twelve months. The
    result includes every month of the years in the installment window, even after the cutoff.
    """
    book = open_book(spark, source)
    start_date = date(book.settings.installments_from.year, 1, 1)
    end_date = date(book.settings.cutoff.year, 12, 31)
    months = range(to_month_number(start_date), to_month_number(end_date) + 1)
    monthly_totals = (
        ledger_entries(book)
        .withColumn("day", F.expr("if(is_scheduled, due_date, paid_date)"))
        .where(
            F.col("day").between(start_date.replace(year=start_date.year - 1), end_date)
        )
        .groupBy("loan_id", month_number("day").alias("month"))
        .agg(F.expr("sum(due_units) AS due"), F.expr("sum(paid_units) AS paid"))
        .join(disbursed_loans(book), "loan_id", "left_semi")
        .groupBy("month")
        .agg(
            total(from_units("due")).alias("due"),
            total(from_units("paid")).alias("paid"),
        )
    )
    # Each month's totals contribute to that month and to the baselines of the next twelve.
    contributions = monthly_totals.selectExpr(
        "*", f"explode(sequence(month, month + {_BASELINE_MONTHS})) AS reported"
    )
    is_current = F.expr("month = reported")
    is_baseline = F.expr("month < reported")
    # Round so that floating-point error cannot flag a month that is exactly at the threshold.
    margin = F.round(F.col("coverage") - F.col("baseline") * threshold, 12)
    return (
        union_by_name(
            [contributions, create_local_df(spark, zip(months), "reported int")]
        )
        .where(F.col("reported").between(months[0], months[-1]))
        .groupBy(year_month(month_end("reported")).alias("year_month"))
        .agg(
            total_or_zero("due", is_current).alias("principal_due"),
            total_or_zero("paid", is_current).alias("principal_paid"),
            ratio(total_or_zero("paid", is_current), total("due", is_current)).alias(
                "coverage"
            ),
            ratio(total_or_zero("paid", is_baseline), total("due", is_baseline)).alias(
                "baseline"
            ),
        )
        .withColumn("looks_incomplete", F.coalesce(margin < 0, F.lit(False)))
    )


def late_posting_restatement(spark: SparkSession, source: BookSource) -> DataFrame:
    """Compare each branch's restated balance and PAR 30 with the values known on the snapshot date.

    The difference comes from payments made by that date but posted later. Both versions are
    computed in a single pass over the ledger.
    """
    book = open_book(spark, source)
    settings = book.settings
    dates = book.settings.snapshot_dates
    paid_conditions = [paid_by_condition(day) for day in dates] + [
        f"{paid_by_condition(day)} AND (posted_at IS NULL OR date(posted_at) <= DATE '{day}')"
        for day in dates
    ]
    return (
        live_balances(book, stock_loans(book), dates, paid_conditions)
        .withColumns(
            position_columns("date_index", settings)
            | position_columns(f"date_index + {len(dates)}", settings, suffix="_first")
        )
        .groupBy("snapshot_id", "branch_code")
        .agg(
            total("outstanding").alias("outstanding"),
            total("outstanding_first").alias("outstanding_first"),
            total_or_zero("outstanding", at_risk()).alias("par30_amount"),
            total_or_zero(
                "outstanding_first", at_risk(class_id="class_id_first")
            ).alias("par30_amount_first"),
            F.expr(
                "count_if(outstanding != outstanding_first OR dpd != dpd_first)"
            ).alias("restated_loans"),
            F.expr("count_if(class_id != class_id_first) AS reclassified_loans"),
        )
    )
