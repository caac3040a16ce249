"""Measure types: fact table aggregates, their prior-year values, and formulas over both."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.store import Table

# A value (None for null), a collection of values, or a function from a column to a condition.
# Filters apply to one attribute instead of being arbitrary expressions, so that a measure can
# override them.
Filter = Any


def build_filter_condition(attribute: str, filter_spec: Filter) -> Column:
    column = F.col(attribute)
    if callable(filter_spec):
        return filter_spec(column)
    values = (
        filter_spec
        if isinstance(filter_spec, list | tuple | set | frozenset | range)
        else [filter_spec]
    )
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


@dataclass(frozen=True)
class Sum:
    """Sum of a fact table column.

    `only` is an (attribute, filter) pair. It overrides any filter or grouping on that attribute,
    while all others still apply. For example, when grouped by gender, women's outstanding principal
    has the same value on the men's row as on the women's row.
    """

    fact: Table
    column: str
    only: tuple[str, Filter] | None = None


@dataclass(frozen=True)
class Count:
    """Row count of a fact table."""

    fact: Table


@dataclass(frozen=True)
class DistinctCount:
    """Count of distinct dimension members in a fact table. All unknown members count as one."""

    fact: Table
    dimension: Table


@dataclass(frozen=True)
class TopSum:
    """Sum of the `n` largest values in a fact table column, including ties."""

    fact: Table
    column: str
    n: int


Aggregate = Sum | Count | DistinctCount | TopSum


@dataclass(frozen=True)
class PriorYear:
    """An aggregate evaluated at the prior-year snapshot. Only snapshot filters are overridden."""

    of: Aggregate


@dataclass(frozen=True)
class Formula:
    """A column expression over other measures. `compute` receives one column per input."""

    compute: Callable[..., Column]
    inputs: tuple[Measure, ...]


Measure = Aggregate | PriorYear | Formula


def iter_leaf_measures(measure: Measure) -> Iterator[Aggregate | PriorYear]:
    """Recursively yield the aggregates and prior-year values that a measure depends on."""
    if isinstance(measure, Formula):
        for input_measure in measure.inputs:
            yield from iter_leaf_measures(input_measure)
    else:
        yield measure


def get_overridden_attribute(aggregate: Aggregate) -> str | None:
    """Return the attribute whose filter and grouping the aggregate overrides, if any."""
    return aggregate.only[0] if isinstance(aggregate, Sum) and aggregate.only else None
