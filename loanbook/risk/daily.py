"""Daily portfolio balances per branch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.money import from_units, ratio, total
from loanbook.ledger.entries import ledger_entries
from loanbook.ledger.scope import stock_loans
from loanbook.operators.frames import union_by_name
from loanbook.sources.book import BookSource, LoanBook, open_book

_MOVING_AVERAGE_DAYS = 30


def daily_outstanding(
    spark: SparkSession,
    source: BookSource,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return daily live loan counts, outstanding principal and its 30-day average per branch.

    Deltas are aggregated per branch and day before taking a running total, which avoids exploding
    to one row per loan and day. The range defaults to the reporting years up to the latest snapshot.
    """
    book = open_book(spark, source)
    first_date = first_date or book.settings.history_start
    last_date = last_date or book.settings.latest_snapshot
    over_branch = "OVER (PARTITION BY branch_code ORDER BY day)"
    # Forward-fill each balance until the next change. Days before the first change are zero-filled.
    daily_balances = (
        _compute_daily_branch_deltas(book, first_date, last_date)
        .selectExpr(
            "branch_code",
            "day",
            f"sum(loans) {over_branch} AS loans",
            f"sum(amount) {over_branch} AS amount",
            f"if(row_number() {over_branch} = 1, DATE '{first_date}', day) AS since",
            f"coalesce(lead(day) {over_branch} - 1, DATE '{last_date}') AS through",
        )
        .selectExpr("*", "explode(sequence(since, through)) AS balance_date")
        .selectExpr(
            "balance_date",
            "branch_code",
            "if(balance_date < day, 0, loans) AS active_loans",
            "if(balance_date < day, 0, amount) AS outstanding",
        )
    )
    rolling_window = (
        Window.partitionBy("branch_code")
        .orderBy("balance_date")
        .rowsBetween(1 - _MOVING_AVERAGE_DAYS, 0)
    )
    moving_avg = ratio(
        F.sum("outstanding").over(rolling_window), F.count("*").over(rolling_window)
    )
    return daily_balances.withColumn("average_30d", moving_avg)


def _compute_daily_branch_deltas(
    book: LoanBook, first_date: date, last_date: date
) -> DataFrame:
    """Compute the net change in `loans` and `amount` per branch and day.

    All of a loan's deltas are reversed on its settlement date.
    """
    live_loans = (
        stock_loans(book)
        .where(F.col("start_date") <= last_date)
        .withColumn("first_day", F.greatest("start_date", F.lit(first_date)))
        .where("settled_date IS NULL OR settled_date > first_day")
    )
    daily_loan_deltas = (
        union_by_name(
            [
                ledger_entries(book, last_date),
                live_loans.selectExpr("loan_id", "1 AS loans"),
            ]
        )
        .groupBy("loan_id", F.greatest("paid_date", F.lit(first_date)).alias("day"))
        .agg(
            F.expr("count(loans) AS loans"),
            F.expr("sum(coalesce(due_units, -paid_units, 0)) AS units"),
        )
    )
    return (
        daily_loan_deltas.join(live_loans, "loan_id")
        .withColumn("counts_from", F.greatest("day", "first_day"))
        .where("settled_date IS NULL OR counts_from < settled_date")
        .selectExpr(
            "*", "stack(2, counts_from, 1, settled_date, -1) AS (changed_on, sign)"
        )
        .where(F.col("changed_on") <= last_date)
        .groupBy("branch_code", F.col("changed_on").alias("day"))
        .agg(
            F.expr("sum(sign * loans) AS loans"),
            total(from_units("sign * units")).alias("amount"),
        )
    )
