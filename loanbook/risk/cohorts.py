"""Cohort curves, which compare loans or installments from different periods at the same age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.arrears import at_risk
from loanbook.functions.dates import month_end, month_number, year_month
from loanbook.functions.money import ratio, total, total_or_zero
from loanbook.ledger.history import monthly_positions
from loanbook.ledger.installments import installments
from loanbook.ledger.scope import disbursed_loans, filter_to_production_periods
from loanbook.sources.book import BookSource, open_book


def vintage_curves(spark: SparkSession, source: BookSource) -> DataFrame:
    """Compute PAR 30 per monthly disbursement cohort by months on book, including written-off loans.

    `ever_par30_loans` counts the loans that were in PAR 30 at this or any earlier month-end.
    """
    book = open_book(spark, source)
    months = book.settings.history_months
    loans = (
        filter_to_production_periods(disbursed_loans(book), book.settings)
        .withColumn("cohort", month_number("start_date"))
        .where(F.col("cohort") <= months[-1])
    )
    first_par30_month = F.min("month").over(Window.partitionBy("loan_id"))
    par30_totals = (
        monthly_positions(book, loans, months, keep=["cohort"])
        .where(at_risk())
        .withColumn("is_first", F.col("month") == first_par30_month)
        .groupBy("cohort", "month")
        .agg(
            total("outstanding").alias("at_risk"),
            F.count_if("is_first").alias("newly_late"),
        )
    )
    cohort_months = (
        loans.groupBy("cohort")
        .agg(
            F.expr("count(*) AS cohort_loans"),
            total_or_zero("principal").alias("disbursed_amount"),
        )
        .selectExpr("*", f"explode(sequence(cohort, {months[-1]})) AS month")
    )
    par30_amount = F.zeroifnull("at_risk")
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    return (
        cohort_months.join(par30_totals, ["cohort", "month"], "left")
        .withColumn(
            "ever_par30_loans",
            F.sum(F.zeroifnull("newly_late")).over(cumulative_window),
        )
        .select(
            year_month(month_end("cohort")).alias("cohort"),
            F.expr("month - cohort AS months_on_book"),
            "cohort_loans",
            "disbursed_amount",
            par30_amount.alias("par30_amount"),
            ratio(par30_amount, "disbursed_amount").alias("par30_share"),
            "ever_par30_loans",
        )
    )


def collection_curves(
    spark: SparkSession,
    source: BookSource,
    horizons: Sequence[int] = (0, 30, 90, 120, 365),
) -> DataFrame:
    """Compute the share of each due month's principal that was collected within each horizon.

    Horizons are in days after the due date. The plain repayment rate is biased towards older
    months, which have had longer to collect. Here a month is reported at a horizon only if all its
    installments have reached that age by the cutoff.
    """
    book = open_book(spark, source)
    conditions = {
        f"within_{days}": f"datediff(paid_date, due_date) <= {days}"
        for days in horizons
    }
    stack_args = ", ".join(
        f"{days}, {name}" for days, name in zip(horizons, conditions)
    )
    return (
        installments(book, disbursed_loans(book), also_collected=conditions)
        .groupBy(F.last_day("due_date").alias("month_end"))
        .agg(
            *(
                total_or_zero(name).alias(name)
                for name in ("principal_due", *conditions)
            )
        )
        .selectExpr(
            "*",
            f"stack({len(conditions)}, {stack_args}) AS (horizon_days, principal_collected)",
        )
        .where(F.date_add("month_end", F.col("horizon_days")) <= book.settings.cutoff)
        .select(
            year_month("month_end").alias("year_month"),
            "horizon_days",
            "principal_due",
            "principal_collected",
            ratio("principal_collected", "principal_due").alias("collected_share"),
        )
    )
