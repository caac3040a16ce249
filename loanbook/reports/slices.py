"""The report's standard slices: the whole portfolio, each branch and each product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanbook.operators.levels import Levels

SLICE_COLS = ("slice_type", "slice_value")
_SLICE_TYPES = {"branch": "branch_code", "product": "product_code"}


def build_slice_levels(*axes: Sequence[str]) -> Levels:
    """Build grouping sets that combine each attribute list in `axes` with each standard slice."""
    attributes = [
        *dict.fromkeys(name for axis in axes for name in axis),
        *_SLICE_TYPES.values(),
    ]
    slice_groupings = [[], *([attribute] for attribute in _SLICE_TYPES.values())]
    return Levels.of(
        attributes, ([*axis, *cols] for axis in axes for cols in slice_groupings)
    )


def add_slice_labels(df: DataFrame, levels: Levels) -> DataFrame:
    """Add `slice_type` and `slice_value` to rows at the levels built by `build_slice_levels`."""
    return df.withColumns(levels.label(_SLICE_TYPES, SLICE_COLS))
