"""Business definitions and caveats for each measure."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.frames import create_local_df


class MeasureDescription(NamedTuple):
    meaning: str
    limits: str


_SNAPSHOT_CAVEAT = (
    "Holds for one reporting date. Loans since written off are missing at every date."
)
_PAR_CAVEAT = "Null if no loan is that late. Write-offs lower it, at past dates too."
_PRIOR_YEAR_CAVEAT = "Null unless the year before has exactly one reporting date."
_COLLECTIONS_CAVEAT = (
    "Ignores the reporting date and the client. Includes written-off loans."
)
_YTD_CAVEAT = "A fixed filter on the comparable months, January to September, and not a running total."
_TEXT_CAVEAT = "French text for display, rounded to one decimal."

GLOSSARY = {
    "outstanding": MeasureDescription(
        "Principal still owed on live loans, in francs.", _SNAPSHOT_CAVEAT
    ),
    "original_principal": MeasureDescription(
        "Amount at which the live loans were granted.", "Not the lending of the period."
    ),
    "active_loans": MeasureDescription(
        "Number of live loans.", "Includes loans that owe nothing."
    ),
    "borrowers": MeasureDescription(
        "Number of different clients with a live loan.",
        "All unknown clients count as one. It does not add up across branches or products.",
    ),
    "avg_outstanding_per_loan": MeasureDescription(
        "Outstanding principal per live loan.",
        "A few large loans can dominate this mean.",
    ),
    "outstanding_prior_year": MeasureDescription(
        "Outstanding principal a year earlier.", _PRIOR_YEAR_CAVEAT
    ),
    "outstanding_change": MeasureDescription(
        "Outstanding principal minus that of a year earlier.",
        "A missing side counts as 0.",
    ),
    "outstanding_growth": MeasureDescription(
        "Change in outstanding principal as a share of that of a year earlier.",
        _PRIOR_YEAR_CAVEAT,
    ),
    **{
        f"par{days}_amount": MeasureDescription(
            f"Whole balance of the loans more than {days} days late.", _PAR_CAVEAT
        )
        for days in (30, 90, 120)
    },
    **{
        f"par{days}_ratio": MeasureDescription(
            f"Share of outstanding principal in loans more than {days} days late.",
            _PAR_CAVEAT,
        )
        for days in (30, 90, 120)
    },
    "healthy_amount": MeasureDescription(
        "Outstanding principal outside PAR 30.",
        "A loan up to 30 days late counts as healthy.",
    ),
    "healthy_ratio": MeasureDescription(
        "Share of outstanding principal outside PAR 30.", "Fast growth flatters it."
    ),
    "par30_ratio_prior_year": MeasureDescription(
        "The PAR 30 ratio a year earlier.", _PRIOR_YEAR_CAVEAT
    ),
    "officer_count": MeasureDescription(
        "Number of different officers with a live loan.",
        "All unknown officers count as one.",
    ),
    "avg_outstanding_per_officer": MeasureDescription(
        "Outstanding principal per officer.",
        "A loan counts for its latest officer at all dates.",
    ),
    "women_share": MeasureDescription(
        "Share of outstanding principal lent to women.",
        "Companies and groups count in the whole, but never as women.",
    ),
    "top10_concentration": MeasureDescription(
        "Share of outstanding principal in the ten largest loans.",
        "Loans tied with the tenth count too. It is about loans, not borrowers.",
    ),
    "disbursed_loans": MeasureDescription(
        "Number of loans made from January to the reporting date.",
        "Includes loans since settled or written off.",
    ),
    "disbursed_amount": MeasureDescription(
        "Amount lent from January to the reporting date.",
        "The rest of the year is left out.",
    ),
    "lost_production": MeasureDescription(
        "Amount lent in the period on loans since written off.",
        "Not just the unpaid rest.",
    ),
    "production_loss_ratio": MeasureDescription(
        "Share of the period's lending that was since written off.",
        "Comparable within one period only: older loans have had longer to go bad.",
    ),
    "principal_due": MeasureDescription("Principal falling due.", _COLLECTIONS_CAVEAT),
    "principal_collected": MeasureDescription(
        "Principal paid by the cutoff on the installments falling due.",
        "Counts in the month it was due, however late it came.",
    ),
    "repayment_rate": MeasureDescription(
        "Principal collected as a share of principal due.",
        "Recent months have had less time to be paid. Overpayments can take it above 1.",
    ),
    "principal_due_ytd": MeasureDescription(
        "Principal due in the comparable months.", _YTD_CAVEAT
    ),
    "principal_collected_ytd": MeasureDescription(
        "Principal collected for the comparable months.", _YTD_CAVEAT
    ),
    "repayment_rate_ytd": MeasureDescription(
        "The repayment rate of the comparable months.", _YTD_CAVEAT
    ),
    "healthy_label": MeasureDescription(
        "The healthy share, as a card's text.", _TEXT_CAVEAT
    ),
    "growth_label": MeasureDescription(
        "Growth on the prior year, with an arrow.", _TEXT_CAVEAT
    ),
    "growth_color": MeasureDescription(
        "Green for growth and red for a fall, as a colour code.",
        "Says nothing about quality.",
    ),
    "activity_summary": MeasureDescription(
        "A sentence on the portfolio's size and growth.", _TEXT_CAVEAT
    ),
    "quality_summary": MeasureDescription(
        "A sentence on PAR 30 and its direction.", _TEXT_CAVEAT
    ),
    "clientele_summary": MeasureDescription(
        "A sentence on the officers and women's share.", _TEXT_CAVEAT
    ),
}


def describe(measure: str) -> MeasureDescription:
    """Return a measure's definition and caveats, assuming the default thresholds and months."""
    if measure not in GLOSSARY:
        raise ValueError(f"unknown measure: {measure}")
    return GLOSSARY[measure]


def glossary(spark: SparkSession) -> DataFrame:
    """Return all measures and their descriptions as a DataFrame."""
    rows = [(name, *description) for name, description in GLOSSARY.items()]
    return create_local_df(spark, rows, "measure string, meaning string, limits string")
