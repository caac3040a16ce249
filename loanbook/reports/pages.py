"""Report pages, computed per snapshot for the whole portfolio, each branch and each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.mart.schema import DIM_SNAPSHOT
from loanbook.mart.star import Mart, MartSource, open_mart
from loanbook.measures import catalog
from loanbook.measures.evaluation import Measures, evaluate
from loanbook.reports.slices import SLICE_COLS, add_slice_labels, build_slice_levels


def activity_report(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute portfolio size, borrowers and year-over-year growth.

    A slice that had loans in the prior year but has none now shows -100% growth.
    """
    return _build_report_page(open_mart(spark, source), catalog.ACTIVITY_MEASURES)


def quality_report(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute portfolio at risk at 30, 90 and 120 days, the healthy share and prior-year PAR 30."""
    return _build_report_page(open_mart(spark, source), catalog.QUALITY_MEASURES)


def clientele_report(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute officer count and caseload, women's share, and top-10 loan concentration."""
    return _build_report_page(open_mart(spark, source), catalog.CLIENTELE_MEASURES)


def production_report(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute each period's disbursements and their subsequent write-offs."""
    return _build_report_page(open_mart(spark, source), catalog.PRODUCTION_MEASURES)


def report_cards(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the KPI card labels: healthy share, growth arrow and growth colour."""
    return _build_report_page(
        open_mart(spark, source), ["healthy_label", "growth_label", "growth_color"]
    )


def summary_sentences(spark: SparkSession, source: MartSource) -> DataFrame:
    """Return the French summary sentences for the activity, quality and clientele pages."""
    summary_measures = ["activity_summary", "quality_summary", "clientele_summary"]
    return _build_report_page(open_mart(spark, source), summary_measures)


def headline_measures(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute every numeric measure for the whole portfolio, one row per snapshot and measure.

    The result contains only aggregates, so it can be shared with users who lack loan-level access.
    """
    mart = open_mart(spark, source)
    measures = catalog.numeric_measures(mart.settings)
    return (
        mart[DIM_SNAPSHOT]
        .join(evaluate(mart, measures, by=["snapshot_id"]), "snapshot_id", "left")
        .selectExpr("snapshot_id", *(f"double({name}) AS {name}" for name in measures))
        .unpivot("snapshot_id", None, "measure", "value")
    )


def _build_report_page(mart: Mart, measures: Measures) -> DataFrame:
    levels = build_slice_levels(["snapshot_id"])
    slices = add_slice_labels(evaluate(mart, measures, levels), levels)
    return slices.selectExpr("snapshot_id", *SLICE_COLS, *measures)
