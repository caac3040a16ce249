"""The report's 37 measures. Sums and counts over no rows are null, as are ratios based on them."""

from __future__ import annotations

from loanbook.functions.codes import WOMAN
from loanbook.functions.money import difference, ratio
from loanbook.mart.schema import (
    DIM_CLIENT,
    DIM_OFFICER,
    FACT_DISBURSEMENT,
    FACT_INSTALLMENT,
    FACT_LOAN_SNAPSHOT,
)
from loanbook.measures.definitions import (
    Count,
    DistinctCount,
    Formula,
    Measure,
    PriorYear,
    Sum,
    TopSum,
)
from loanbook.measures.wording import TextFormatter
from loanbook.settings import Settings

OUTSTANDING = Sum(FACT_LOAN_SNAPSHOT, "outstanding")
ACTIVE_LOANS = Count(FACT_LOAN_SNAPSHOT)
OFFICER_COUNT = DistinctCount(FACT_LOAN_SNAPSHOT, DIM_OFFICER)
PAR30 = Sum(FACT_LOAN_SNAPSHOT, "outstanding", only=("is_par30", True))
PAR90 = Sum(FACT_LOAN_SNAPSHOT, "outstanding", only=("is_par90", True))
PAR120 = Sum(FACT_LOAN_SNAPSHOT, "outstanding", only=("is_par120", True))
WOMEN_OUTSTANDING = Sum(FACT_LOAN_SNAPSHOT, "outstanding", only=("gender", WOMAN))
HEALTHY_OUTSTANDING = Formula(difference, (OUTSTANDING, PAR30))
PRIOR_OUTSTANDING = PriorYear(OUTSTANDING)
OUTSTANDING_CHANGE = Formula(difference, (OUTSTANDING, PRIOR_OUTSTANDING))
PRIOR_PAR30_RATIO = Formula(ratio, (PriorYear(PAR30), PRIOR_OUTSTANDING))
DISBURSED = Sum(FACT_DISBURSEMENT, "disbursed")
WRITTEN_OFF_DISBURSED = Sum(
    FACT_DISBURSEMENT, "disbursed", only=("is_written_off", True)
)
PRINCIPAL_DUE = Sum(FACT_INSTALLMENT, "principal_due")
PRINCIPAL_COLLECTED = Sum(FACT_INSTALLMENT, "principal_collected")

ACTIVITY_MEASURES: dict[str, Measure] = {
    "outstanding": OUTSTANDING,
    # Principal at origination of the active loans, not the amount disbursed during the period.
    "original_principal": Sum(FACT_LOAN_SNAPSHOT, "principal"),
    "active_loans": ACTIVE_LOANS,
    "borrowers": DistinctCount(FACT_LOAN_SNAPSHOT, DIM_CLIENT),
    "avg_outstanding_per_loan": Formula(ratio, (OUTSTANDING, ACTIVE_LOANS)),
    "outstanding_prior_year": PRIOR_OUTSTANDING,
    "outstanding_change": OUTSTANDING_CHANGE,
    "outstanding_growth": Formula(ratio, (OUTSTANDING_CHANGE, PRIOR_OUTSTANDING)),
}

QUALITY_MEASURES: dict[str, Measure] = {
    "outstanding": OUTSTANDING,
    # A loan's entire balance is at risk once any installment is overdue beyond the threshold.
    "par30_amount": PAR30,
    "par90_amount": PAR90,
    "par120_amount": PAR120,
    "par30_ratio": Formula(ratio, (PAR30, OUTSTANDING)),
    "par90_ratio": Formula(ratio, (PAR90, OUTSTANDING)),
    "par120_ratio": Formula(ratio, (PAR120, OUTSTANDING)),
    "healthy_amount": HEALTHY_OUTSTANDING,
    "healthy_ratio": Formula(ratio, (HEALTHY_OUTSTANDING, OUTSTANDING)),
    "par30_ratio_prior_year": PRIOR_PAR30_RATIO,
}

CLIENTELE_MEASURES: dict[str, Measure] = {
    "outstanding": OUTSTANDING,
    "officer_count": OFFICER_COUNT,
    "avg_outstanding_per_officer": Formula(ratio, (OUTSTANDING, OFFICER_COUNT)),
    "women_share": Formula(ratio, (WOMEN_OUTSTANDING, OUTSTANDING)),
    "top10_concentration": Formula(
        ratio, (TopSum(FACT_LOAN_SNAPSHOT, "outstanding", 10), OUTSTANDING)
    ),
}

PRODUCTION_MEASURES: dict[str, Measure] = {
    "disbursed_loans": Count(FACT_DISBURSEMENT),
    "disbursed_amount": DISBURSED,
    # The full disbursed amount, not the unpaid balance.
    "lost_production": WRITTEN_OFF_DISBURSED,
    # Only comparable within one period: older loans have had more time to default.
    "production_loss_ratio": Formula(ratio, (WRITTEN_OFF_DISBURSED, DISBURSED)),
}

COLLECTION_MEASURES: dict[str, Measure] = {
    "principal_due": PRINCIPAL_DUE,
    "principal_collected": PRINCIPAL_COLLECTED,
    "repayment_rate": Formula(ratio, (PRINCIPAL_COLLECTED, PRINCIPAL_DUE)),
}


def ytd_months(settings: Settings) -> range:
    return range(1, settings.ytd_last_month + 1)


def ytd_measures(settings: Settings) -> dict[str, Measure]:
    """Return the YTD collection measures. These use a fixed month filter, not a running total."""
    ytd_filter = ("month", ytd_months(settings))
    due = Sum(FACT_INSTALLMENT, "principal_due", only=ytd_filter)
    collected = Sum(FACT_INSTALLMENT, "principal_collected", only=ytd_filter)
    return {
        "principal_due_ytd": due,
        "principal_collected_ytd": collected,
        "repayment_rate_ytd": Formula(ratio, (collected, due)),
    }


def text_measures(settings: Settings) -> dict[str, Measure]:
    formatter = TextFormatter(settings.decimal_separator)
    growth_inputs = (OUTSTANDING_CHANGE, PRIOR_OUTSTANDING)
    return {
        "healthy_label": Formula(
            formatter.healthy_label, (HEALTHY_OUTSTANDING, OUTSTANDING)
        ),
        "growth_label": Formula(formatter.growth_label, growth_inputs),
        "growth_color": Formula(formatter.growth_color, growth_inputs),
        "activity_summary": Formula(
            formatter.activity_summary, (OUTSTANDING, *growth_inputs)
        ),
        "quality_summary": Formula(
            formatter.quality_summary, (PAR30, OUTSTANDING, PRIOR_PAR30_RATIO)
        ),
        "clientele_summary": Formula(
            formatter.clientele_summary, (OFFICER_COUNT, WOMEN_OUTSTANDING, OUTSTANDING)
        ),
    }


def numeric_measures(settings: Settings) -> dict[str, Measure]:
    return {
        **ACTIVITY_MEASURES,
        **QUALITY_MEASURES,
        **CLIENTELE_MEASURES,
        **PRODUCTION_MEASURES,
        **COLLECTION_MEASURES,
        **ytd_measures(settings),
    }


def build_measure_catalog(settings: Settings) -> dict[str, Measure]:
    """Return all measures, keyed by name."""
    return {**numeric_measures(settings), **text_measures(settings)}
