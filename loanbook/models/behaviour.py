"""Next-quarter predictions based on each loan's payment history.

Both models train on earlier quarter-ends, pairing point-in-time features with the outcome observed
one quarter later, and then predict at the scoring date. The actual next-quarter outcome is returned
for backtesting and is never used as a model input.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.arrears import arrears_class, days_past_due
from loanbook.functions.columns import band_index
from loanbook.functions.dates import month_end_before, year_month
from loanbook.functions.money import TOTAL, from_units, ratio, total, total_or_zero
from loanbook.ledger.installments import installment_progress
from loanbook.ledger.positions import is_unpaid
from loanbook.ledger.scope import (
    disbursed_loans,
    filter_live_on_any_date,
    explode_live_dates,
)
from loanbook.models.training import fit_and_score
from loanbook.scratch import checkpoint
from loanbook.sources.book import BookSource, LoanBook, open_book

_MONTHS_PER_QUARTER = 3

# Early-warning features, as (aggregate over a loan's installments, band boundaries).
# `delay` is the number of days an installment was, or still is, overdue. An installment is
# `at_stake` if leaving it unpaid would put the loan in PAR 30 by the next quarter-end.
_PAYMENT_FEATURES = {
    "installments_seen": ("count(delay)", (0, 1, 3, 6, 12)),
    "usual_delay": ("avg(if(delay > 60, 60, delay))", (0, 1, 3, 6, 12, 24)),
    "worst_delay": ("max(delay)", (0, 3, 7, 14, 30, 60)),
    "installments_at_stake": ("count_if(at_stake)", (0, 1, 2, 4)),
    "step_up": (
        "try_divide(max(if(at_stake, due_units, NULL)), avg(due_units))",
        (1.25, 1.5),
    ),
}
_DPD_LIMITS = (0, 3, 7, 14, 21)

# Band boundaries for the days between an installment's due date and the end of its quarter.
_DAYS_LEFT_LIMITS = (7, 30, 60)

# Smoothing prior: a collection rate based on this many installments has the same weight as the
# overall rate.
_PRIOR_INSTALLMENTS = 10


def arrears_early_warning(
    spark: SparkSession,
    source: BookSource,
    as_of: date | None = None,
    training_quarters: int = 3,
) -> DataFrame:
    """Predict the probability that each healthy loan is in PAR 30 one quarter later.

    `as_of` must be a month-end and defaults to one quarter before the cutoff. Loans that were later
    written off are included to avoid survivorship bias.
    """
    book = open_book(spark, source)
    dates = _quarter_ends(book, as_of, training_quarters)
    threshold = book.settings.arrears_thresholds[0]
    payment_features = (
        band_index(expr, bounds).alias(name)
        for name, (expr, bounds) in _PAYMENT_FEATURES.items()
    )
    next_dpd = F.lead("dpd", default=0).over(
        Window.partitionBy("loan_id").orderBy("date_index")
    )
    healthy_df = checkpoint(
        _get_installments_as_of(book, dates)
        .selectExpr(
            "*",
            """if(
                due_date <= snapshot_date,
                greatest(datediff(if(is_unpaid, snapshot_date, last_paid_date), due_date), 0),
                NULL
            ) AS delay""",
            f"is_unpaid AND datediff(next_date, due_date) > {threshold} AS at_stake",
        )
        .groupBy("loan_id", "date_index", "snapshot_date")
        .agg(
            days_past_due("snapshot_date", "min(unpaid_since)").alias("dpd"),
            *payment_features,
        )
        .withColumns(
            {
                "went_late": next_dpd > threshold,
                "dpd_band": band_index("dpd", _DPD_LIMITS),
            }
        )
        .where(f"dpd <= {threshold} AND date_index <= {training_quarters}")
    )
    is_training = F.col("date_index") < training_quarters
    feature_cols = ["dpd_band", *_PAYMENT_FEATURES]
    scored_df = fit_and_score(
        healthy_df.where(~is_training),
        healthy_df.where(is_training),
        feature_cols,
        "went_late",
    )
    return scored_df.select("loan_id", "dpd", "went_late", "score")


def collections_forecast(
    spark: SparkSession,
    source: BookSource,
    as_of: date | None = None,
    training_quarters: int = 2,
) -> DataFrame:
    """Forecast collections of next quarter's scheduled principal by branch and due month.

    Covers loans active on `as_of`, which must be a month-end and defaults to one quarter before the
    cutoff. Prepaid amounts count in full. The remainder is forecast at the historical collection
    rate for the same arrears class and days-left band, smoothed towards the overall rate for small
    samples.
    """
    book = open_book(spark, source)
    collections_df = _aggregate_quarterly_collections(
        book, _quarter_ends(book, as_of, training_quarters)
    )
    is_training = F.col("date_index") < training_quarters
    collections_df = checkpoint(collections_df.withColumn("is_past", is_training))

    observed_rate = F.greatest(
        ratio("sum(collected - prepaid)", "sum(open)"), F.lit(0.0)
    )
    training_df = collections_df.where("is_past AND open > 0")
    training_count, overall_rate = training_df.select(
        F.count("*"), observed_rate
    ).first()
    overall_rate = overall_rate if training_count else 1.0
    weight = F.sum("installments") / (F.sum("installments") + _PRIOR_INSTALLMENTS)
    rate_keys = ["class_id", "days_left"]
    rates_df = training_df.groupBy(rate_keys).agg(
        (weight * observed_rate + (1 - weight) * overall_rate).alias("rate")
    )

    # Sum decimals rather than doubles so the result does not depend on row order.
    expected = (
        F.col("prepaid") + F.col("open") * F.coalesce("rate", F.lit(overall_rate))
    ).cast(TOTAL)
    return (
        collections_df.where("NOT is_past")
        .join(rates_df, rate_keys, "left")
        .groupBy("branch_code", year_month("due_month").alias("year_month"))
        .agg(
            F.sum("installments").alias("installments"),
            total("due").alias("principal_due"),
            total("collected").alias("principal_collected"),
            F.greatest(F.sum(expected).cast("double"), F.lit(0.0)).alias("forecast"),
        )
    )


def _quarter_ends(
    book: LoanBook, as_of: date | None, training_quarters: int
) -> list[date]:
    """Return the training dates, the scoring date and the end of the forecast quarter, in order."""
    as_of = as_of or month_end_before(book.settings.cutoff, _MONTHS_PER_QUARTER)
    if as_of != month_end_before(as_of, 0):
        raise ValueError(f"as_of must be a month-end, not {as_of}")
    return [
        month_end_before(as_of, _MONTHS_PER_QUARTER * lag)
        for lag in range(training_quarters, -2, -1)
    ]


def _get_installments_as_of(book: LoanBook, dates: list[date]) -> DataFrame:
    """Return each active loan's installments as of each date.

    A loan with no installments gets one row per date, with null installment columns.
    """
    loans_df = filter_live_on_any_date(disbursed_loans(book), dates[:-1])
    return (
        explode_live_dates(
            loans_df.join(installment_progress(book, dates), "loan_id", "left"), dates
        )
        .selectExpr(
            "*",
            f"last_day(add_months(snapshot_date, {_MONTHS_PER_QUARTER})) AS next_date",
            "last_paid_by[date_index] AS last_paid_date",
            f"{is_unpaid('units_paid_by[date_index]', book.settings)} AS is_unpaid",
        )
        .selectExpr("*", "if(is_unpaid, due_date, NULL) AS unpaid_since")
    )


def _aggregate_quarterly_collections(book: LoanBook, dates: list[date]) -> DataFrame:
    """Aggregate the installments due in the quarter after each date.

    Groups by date, branch, due month, arrears class and days-left band.
    """
    oldest_unpaid = F.min("unpaid_since").over(
        Window.partitionBy("loan_id", "date_index")
    )
    amount_exprs = {
        "due": "due_units",
        "prepaid": "units_paid_by[date_index]",
        "open": "greatest(due_units - units_paid_by[date_index], 0)",
        "collected": "units_paid_by[date_index + 1]",
    }
    return (
        _get_installments_as_of(book, dates)
        .where(f"date_index < {len(dates) - 1} AND due_date <= next_date")
        .where("is_unpaid OR due_date > snapshot_date")
        .withColumn("dpd", days_past_due("snapshot_date", oldest_unpaid))
        .where("due_date > snapshot_date")
        .groupBy(
            "date_index",
            "branch_code",
            F.trunc("due_date", "month").alias("due_month"),
            arrears_class("dpd", book.settings.arrears_thresholds).alias("class_id"),
            band_index("datediff(next_date, due_date)", _DAYS_LEFT_LIMITS).alias(
                "days_left"
            ),
        )
        .agg(
            F.expr("count(*) AS installments"),
            *(
                total_or_zero(from_units(units)).alias(name)
                for name, units in amount_exprs.items()
            ),
        )
    )
