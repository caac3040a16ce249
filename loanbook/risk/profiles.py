"""Live portfolio profiles: risk by loan age, and distributions of balances and days past due."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.arrears import par_ratio
from loanbook.functions.columns import day_band_label, first_match
from loanbook.functions.dates import date_from_key
from loanbook.functions.money import total
from loanbook.mart.schema import FACT_LOAN_SNAPSHOT
from loanbook.mart.star import MartSource, open_mart
from loanbook.operators.levels import add_overall_group


def risk_by_loan_age(
    spark: SparkSession,
    source: MartSource,
    age_limits: Sequence[int] = (90, 180, 365, 730),
    new_member_days: int = 365,
) -> DataFrame:
    """Compute PAR by loan age in days and by the borrower's membership tenure at origination."""
    loans = open_mart(spark, source).star(
        FACT_LOAN_SNAPSHOT,
        "snapshot_id",
        "start_date_id",
        "join_date",
        "outstanding",
        "class_id",
    )
    start_date = date_from_key("start_date_id")
    age = F.datediff(date_from_key("snapshot_id"), start_date)
    tenure = F.datediff(start_date, "join_date")
    tenure_band = first_match(
        [(tenure <= new_member_days, "new"), (tenure > new_member_days, "established")],
        "unknown",
    )
    return loans.groupBy(
        "snapshot_id",
        day_band_label(age, age_limits).alias("age_band"),
        tenure_band.alias("tenure_band"),
    ).agg(
        F.expr("count(*) AS active_loans"),
        total("outstanding").alias("outstanding"),
        par_ratio("par30"),
        par_ratio("par120"),
    )


def approx_balance_quantiles(
    spark: SparkSession,
    source: MartSource,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of balances and of nonzero days past due, per branch and overall.

    Uses mergeable sketches to avoid sorting a whole branch in one partition. Each quantile is an
    observed value, with a relative rank error of at most about 1 / `accuracy`.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    loans = open_mart(spark, source).star(
        FACT_LOAN_SNAPSHOT, "snapshot_id", "branch_code", "outstanding", "dpd"
    )
    return (
        add_overall_group(loans, "branch_code")
        .selectExpr(
            "snapshot_id",
            "branch_code",
            "stack(2, 'outstanding', double(outstanding), 'dpd', double(nullif(dpd, 0)))"
            " AS (metric, value)",
        )
        .where("value IS NOT NULL")
        .groupBy("snapshot_id", "branch_code", "metric")
        .agg(
            F.expr("count(*) AS value_count"),
            F.percentile_approx("value", fractions, accuracy).alias("quantiles"),
        )
        .select(
            "snapshot_id",
            "branch_code",
            "metric",
            F.explode(F.lit(list(percentiles))).alias("percent"),
            "value_count",
            F.map_from_arrays(F.lit(list(percentiles)), "quantiles").alias("value"),
        )
        .withColumn("value", F.expr("value[percent]"))
    )
