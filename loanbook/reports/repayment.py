"""Repayment rates. Payments received by the cutoff are attributed to the month they were due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.mart.star import MartSource, open_mart
from loanbook.measures.catalog import (
    COLLECTION_MEASURES,
    PRINCIPAL_DUE,
    ytd_measures,
    ytd_months,
)
from loanbook.measures.evaluation import evaluate
from loanbook.operators.levels import ALL, Levels
from loanbook.reports.slices import SLICE_COLS, add_slice_labels, build_slice_levels

_TIME_AXES = ("year", "quarter", "month", "year_month")


def repayment_rate_monthly(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compare principal collected with principal due for each slice, per due month and in total."""
    levels = build_slice_levels(["year_month"], [])
    rates = evaluate(open_mart(spark, source), COLLECTION_MEASURES, levels)
    month_label = F.when(levels.keeps("year_month"), F.col("year_month")).otherwise(ALL)
    slices = add_slice_labels(rates, levels)
    return slices.select(
        *SLICE_COLS, month_label.alias("year_month"), *COLLECTION_MEASURES
    )


def repayment_rate_ytd(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute each year's January-to-September repayment rate alongside the prior-year rate."""
    mart = open_mart(spark, source)
    measures = ytd_measures(mart.settings)
    levels = build_slice_levels(["year"])
    rates = evaluate(mart, measures, levels, where={"month": ytd_months(mart.settings)})
    lag_window = Window.partitionBy(*SLICE_COLS).orderBy("year").rangeBetween(-1, -1)
    prior_rate = (
        F.max("repayment_rate_ytd")
        .over(lag_window)
        .alias("repayment_rate_ytd_prior_year")
    )
    return add_slice_labels(rates, levels).select(
        *SLICE_COLS, "year", *measures, prior_rate
    )


def ytd_by_time_axis(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute the January-to-September collection measures along each calendar axis.

    They are null for the fourth quarter and its `year_month` values. On the `month` axis, the
    measures' own month filter overrides the row's filter, so every row repeats the total.
    """
    mart = open_mart(spark, source)
    measures = {"principal_due": PRINCIPAL_DUE, **ytd_measures(mart.settings)}
    levels = Levels.of(_TIME_AXES, [[], *([axis] for axis in _TIME_AXES)])
    labels = levels.label(
        dict(zip(_TIME_AXES, _TIME_AXES)), ("axis", "axis_value"), "total"
    )
    return (
        evaluate(mart, measures, levels).withColumns(labels).select(*labels, *measures)
    )
