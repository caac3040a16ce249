"""Column expressions for the report's French card labels and summary sentences."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.money import ratio
from loanbook.functions.text import (
    format_template,
    format_one_decimal,
    format_percentage,
)

# Report text templates and colours. Each pair is ordered (rising or unchanged, falling).
ARROWS = ("▲", "▼")
COLORS = ("#2F7D5B", "#B23A28")
GROWTH_WORDS = ("hausse", "baisse")
RISK_WORDS = ("se degrade", "s'ameliore")
HEALTHY_CARD = "%s sain"
GROWTH_CARD = "%s %s vs N-1"
ACTIVITY_SENTENCE = "Portefeuille de %s Md FCFA%s."
ACTIVITY_TREND = ", en %s de %s vs l'annee precedente"
QUALITY_SENTENCE = "PAR 30 a %s%s."
QUALITY_TREND = " ; la qualite du portefeuille %s par rapport a l'annee precedente"
CLIENTELE_SENTENCE = (
    "Encours porte par %s gestionnaires ; %s de l'encours est detenu par des femmes."
)

_BILLION = "CAST(1e9 AS decimal(10,0))"


@dataclass(frozen=True)
class TextFormatter:
    """Formats measures as text. Output is never null and omits trends without a prior year."""

    separator: str

    def healthy_label(self, healthy: Column, outstanding: Column) -> Column:
        return format_template(
            HEALTHY_CARD, format_percentage(healthy, outstanding, self.separator)
        )

    def growth_label(self, change: Column, prior: Column) -> Column:
        return F.coalesce(self._growth(GROWTH_CARD, ARROWS, change, prior), F.lit(""))

    def growth_color(self, change: Column, prior: Column) -> Column:
        return _select_by_trend(COLORS, falling=ratio(change, prior) < 0)

    def activity_summary(
        self, outstanding: Column, change: Column, prior: Column
    ) -> Column:
        billions = format_one_decimal(outstanding, F.expr(_BILLION), self.separator)
        trend = self._growth(ACTIVITY_TREND, GROWTH_WORDS, change, prior)
        return format_template(ACTIVITY_SENTENCE, billions, trend)

    def quality_summary(
        self, par30: Column, outstanding: Column, prior_ratio: Column
    ) -> Column:
        falling = F.coalesce(ratio(par30, outstanding), F.lit(0)) < prior_ratio
        trend = F.when(
            prior_ratio.isNotNull(),
            format_template(QUALITY_TREND, _select_by_trend(RISK_WORDS, falling)),
        )
        return format_template(
            QUALITY_SENTENCE,
            format_percentage(par30, outstanding, self.separator),
            trend,
        )

    def clientele_summary(
        self, officer_count: Column, women_outstanding: Column, outstanding: Column
    ) -> Column:
        return format_template(
            CLIENTELE_SENTENCE,
            officer_count,
            format_percentage(women_outstanding, outstanding, self.separator),
        )

    def _growth(
        self, template: str, directions: tuple[str, str], change: Column, prior: Column
    ) -> Column:
        direction = _select_by_trend(directions, falling=ratio(change, prior) < 0)
        pct_change = format_percentage(F.abs(change), F.abs(prior), self.separator)
        return F.when(
            prior.isNotNull(), format_template(template, direction, pct_change)
        )


def _select_by_trend(choices: tuple[str, str], falling: Column) -> Column:
    return F.when(falling, choices[1]).otherwise(choices[0])
