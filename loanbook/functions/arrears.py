"""Days past due and the five arrears classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnLike, as_column, first_match
from loanbook.functions.money import ratio, total

CLASS_COUNT = 5

# The lowest arrears class included in each portfolio-at-risk (PAR) indicator.
FIRST_CLASS_AT_RISK = {"par30": 3, "par90": 4, "par120": 5}


def days_past_due(as_of_date: ColumnLike, oldest_unpaid_date: ColumnLike) -> Column:
    """Return the days since the oldest unpaid due date, or 0 if it is null or in the future."""
    return F.greatest(
        F.datediff(as_column(as_of_date), as_column(oldest_unpaid_date)), F.lit(0)
    )


def arrears_class(dpd: ColumnLike, thresholds: Sequence[int]) -> Column:
    """Map days past due to an arrears class.

    Class 1 is current. Each threshold is the inclusive upper bound of a subsequent class, and the
    last class is unbounded.
    """
    dpd = as_column(dpd)
    upper_bounds = enumerate((0, *thresholds), start=1)
    return first_match(
        ((dpd <= bound, class_id) for class_id, bound in upper_bounds), CLASS_COUNT
    )


def class_labels(thresholds: Sequence[int]) -> list[str]:
    """Return the arrears class labels in order, such as "A jour", "1-30 j" and ">120 j"."""
    ranges = [f"{low + 1}-{high} j" for low, high in zip((0, *thresholds), thresholds)]
    return ["A jour", *ranges, f">{thresholds[-1]} j"]


def at_risk(indicator: str = "par30", class_id: str = "class_id") -> Column:
    """Return whether a loan is overdue enough for its full balance to count in a PAR indicator."""
    return F.expr(f"{class_id} >= {FIRST_CLASS_AT_RISK[indicator]}")


def par_ratio(indicator: str) -> Column:
    """Build an aggregate for the share of `outstanding` at risk, aliased as e.g. `par30_ratio`.

    The result is null if no loans are at risk.
    """
    share = ratio(total("outstanding", at_risk(indicator)), total("outstanding"))
    return share.alias(f"{indicator}_ratio")
