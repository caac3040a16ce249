"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def first_match(
    cases: Iterable[tuple[ColumnLike, Any]], otherwise: Any = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (F if case_expr is None else case_expr).when(
            as_column(condition), value
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def band_index(value: ColumnLike, thresholds: Sequence[float]) -> Column:
    """Return how many of the ascending thresholds a value exceeds, or null for a null value."""
    value = as_column(value)
    cases = [
        (value > threshold, index)
        for index, threshold in enumerate(thresholds, start=1)
    ]
    return first_match([*reversed(cases), (value.isNotNull(), 0)])


def day_band_label(days: ColumnLike, thresholds: Sequence[int]) -> Column:
    """Label a day count by band. Thresholds of 90 and 180 give "0-90", "91-180" and ">180"."""
    days = as_column(days)
    bands = (
        (days <= high, f"{low + 1}-{high}")
        for low, high in zip((-1, *thresholds), thresholds)
    )
    return first_match(bands, f">{thresholds[-1]}")
