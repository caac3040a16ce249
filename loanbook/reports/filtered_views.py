"""Report views that demonstrate three non-obvious filter behaviours."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.codes import WOMAN
from loanbook.functions.dates import to_date_key
from loanbook.mart.star import MartSource, open_mart
from loanbook.measures.catalog import WOMEN_OUTSTANDING, build_measure_catalog
from loanbook.measures.evaluation import Filters, compare_selections, evaluate
from loanbook.settings import Settings


def single_snapshot_guard(
    spark: SparkSession,
    source: MartSource,
    selections: Mapping[str, Filters] | None = None,
) -> DataFrame:
    """Compare stock, production and collections per branch across several snapshot selections.

    Stock and production are null unless exactly one snapshot is selected, since a sum across dates
    would be silently wrong. Collections are a flow measure and ignore the selection.
    """
    mart = open_mart(spark, source)
    measures = ["outstanding", "active_loans", "disbursed_amount", "principal_due"]
    selections = selections or _build_default_selections(mart.settings)
    return compare_selections(mart, measures, selections, by=["branch_code"])


def filter_replacement(spark: SparkSession, source: MartSource) -> DataFrame:
    """Compute women's share and PAR grouped by snapshot, gender and the PAR 90 flag.

    A measure's own filter overrides the row's filter on the same attribute. On the row for men,
    women's share is therefore women's outstanding divided by men's, and may exceed 1.
    """
    mart = open_mart(spark, source)
    catalog = {
        **build_measure_catalog(mart.settings),
        "women_outstanding": WOMEN_OUTSTANDING,
    }
    amount_measures = [
        "outstanding",
        "women_outstanding",
        "par90_amount",
        "par30_amount",
    ]
    measures = {
        name: catalog[name] for name in [*amount_measures, "women_share", "par90_ratio"]
    }
    return evaluate(mart, measures, by=["snapshot_id", "gender", "is_par90"])


def cross_fact_filters(
    spark: SparkSession, source: MartSource, where: Filters | None = None
) -> DataFrame:
    """Compute stock, production and collections per branch under one set of filters.

    Each fact table is filtered only by the dimensions it references. The default filters select
    women's healthy micro loans in the latest reporting year.
    """
    mart = open_mart(spark, source)
    if where is None:
        latest_snapshot = mart.settings.latest_snapshot
        where = {
            "snapshot_id": to_date_key(latest_snapshot),
            "year": latest_snapshot.year,
            "segment": "MICRO",
            "gender": WOMAN,
            "class_id": [1, 2],
        }
    measures = ["active_loans", "outstanding", "disbursed_loans", "disbursed_amount"]
    measures += ["principal_due", "principal_collected", "repayment_rate"]
    return evaluate(mart, measures, ["branch_code"], where)


def _build_default_selections(settings: Settings) -> dict[str, Filters]:
    """Build filters for all snapshots, the last two years, the last year and an out-of-range one."""
    last_year = settings.latest_snapshot.year
    pre_start_year = settings.snapshot_dates[0].year - 1
    return {
        "any": {},
        f"from_{last_year - 1}": {"snapshot_year": [last_year - 1, last_year]},
        f"only_{last_year}": {"snapshot_year": last_year},
        f"only_{pre_start_year}": {"snapshot_year": pre_start_year},
    }
