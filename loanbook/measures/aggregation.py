"""Aggregation of a single fact table by grouping level, snapshot and slice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.money import total
from loanbook.mart.schema import DIM_CALENDAR
from loanbook.mart.star import Mart
from loanbook.measures.definitions import (
    Aggregate,
    Count,
    DistinctCount,
    Filter,
    TopSum,
    build_filter_condition,
    get_overridden_attribute,
)
from loanbook.measures.snapshots import NO_SNAPSHOT, SOURCE_SNAPSHOT_COL
from loanbook.operators.frames import union_by_name
from loanbook.operators.levels import GROUPING_MASK_COL, Levels
from loanbook.operators.ranking import get_top_n_values
from loanbook.scratch import checkpoint
from loanbook.store import Table


def aggregate_inputs(
    mart: Mart,
    fact: Table,
    aggregates: Mapping[str, Aggregate],
    slicers: Sequence[str],
    filters: Mapping[str, Filter],
    snapshot_ids: Sequence[int],
) -> DataFrame:
    """Filter the fact and select its grouping columns and one input column per aggregate.

    Filters on dimensions that the fact does not reference are ignored. When an aggregate overrides
    a filter, the rows it needs are kept, and their values are set to null for the aggregates that
    the filter still applies to.
    """
    attributes = mart.attributes(fact)
    predicates = {
        name: build_filter_condition(name, spec)
        for name, spec in filters.items()
        if name in attributes
    }
    overrides = {
        a: build_filter_condition(*a.only)
        for a in aggregates.values()
        if get_overridden_attribute(a)
    }
    overridden_attrs = {get_overridden_attribute(aggregate) for aggregate in overrides}
    has_snapshot = "snapshot_id" in fact.columns

    columns = {
        *slicers,
        *predicates,
        *overridden_attrs,
        *(_source_column(mart, a) for a in aggregates.values()),
    }
    if has_snapshot:
        df = mart.star(fact, "snapshot_id", *sorted(columns), snapshot_ids=snapshot_ids)
    else:
        common_predicates = {
            name: predicate
            for name, predicate in predicates.items()
            if name not in overridden_attrs
        }
        df = mart.star(fact, *sorted({*columns, "due_date_id"})).where(
            _due_date_predicate(mart, common_predicates)
        )
    for attribute, predicate in predicates.items():
        attr_overrides = (
            condition
            for a, condition in overrides.items()
            if get_overridden_attribute(a) == attribute
        )
        df = df.where(reduce(or_, attr_overrides, predicate))

    def build_input_column(aggregate: Aggregate) -> Column:
        residual_attrs = (overridden_attrs & predicates.keys()) - {
            get_overridden_attribute(aggregate)
        }
        conditions = [predicates[attribute] for attribute in sorted(residual_attrs)]
        conditions += [overrides[aggregate]] if aggregate in overrides else []
        value = _row_value(mart, aggregate)
        return F.when(reduce(and_, conditions), value) if conditions else value

    return df.select(
        F.expr(
            f"{'snapshot_id' if has_snapshot else NO_SNAPSHOT} AS {SOURCE_SNAPSHOT_COL}"
        ),
        *slicers,
        *(
            build_input_column(aggregate).alias(name)
            for name, aggregate in aggregates.items()
        ),
    )


def aggregate_levels(
    df: DataFrame,
    aggregates: Mapping[str, Aggregate],
    slicers: Sequence[str],
    levels: Levels,
) -> DataFrame:
    """Aggregate `df` at every grouping level. Each top-N sum is returned on separate rows.

    Distinct counts are not additive, so they are computed from the input rows at each level. Plain
    sums and top-N values are pre-aggregated at the finest grain, and only those results are
    replicated per level.
    """
    keys = [GROUPING_MASK_COL, SOURCE_SNAPSHOT_COL, *slicers]
    top_n_aggs = {name: a for name, a in aggregates.items() if isinstance(a, TopSum)}
    standard_aggs = {
        name: a for name, a in aggregates.items() if name not in top_n_aggs
    }
    if top_n_aggs and len(aggregates) > 1:
        df = checkpoint(df)

    def sum_top_n(name: str, n: int) -> DataFrame:
        top_n_df = levels.spread(
            get_top_n_values(df, [SOURCE_SNAPSHOT_COL, *slicers], name, n)
        )
        if levels.masks != (0,):
            top_n_df = get_top_n_values(top_n_df, keys, name, n, weight="holders")
        return top_n_df.groupBy(*keys).agg(total(f"{name} * holders").alias(name))

    result_dfs = [
        sum_top_n(name, aggregate.n) for name, aggregate in top_n_aggs.items()
    ]
    if standard_aggs:
        agg_exprs = [
            _aggregate_expr(aggregate, name).alias(name)
            for name, aggregate in standard_aggs.items()
        ]
        is_additive = not any(
            isinstance(aggregate, DistinctCount) for aggregate in standard_aggs.values()
        )
        if is_additive and len(levels.masks) > 1:
            df = df.groupBy(SOURCE_SNAPSHOT_COL, *slicers).agg(*agg_exprs)
        result_dfs.append(levels.spread(df).groupBy(*keys).agg(*agg_exprs))
    return union_by_name(result_dfs)


def _due_date_predicate(mart: Mart, filters: Mapping[str, Column]) -> Column:
    """Convert the calendar filters to a range predicate on the installment's `due_date_id`.

    Spark can push this predicate down to the scan, unlike a filter on the joined dimension.
    """
    calendar_predicates = [
        predicate for name, predicate in filters.items() if name in DIM_CALENDAR.columns
    ]
    if not calendar_predicates:
        return F.lit(True)
    days = mart[DIM_CALENDAR].where(reduce(and_, calendar_predicates))
    return F.col("due_date_id").between(
        *days.selectExpr("min(date_id)", "max(date_id)").first()
    )


def _source_column(mart: Mart, aggregate: Aggregate) -> str:
    match aggregate:
        case Count():
            return "loan_id"
        case DistinctCount(fact, dimension):
            fk, _ = mart.links(fact)[dimension]
            return fk
        case _:
            return aggregate.column


def _row_value(mart: Mart, aggregate: Aggregate) -> Column:
    match aggregate:
        case Count():
            return F.lit(1)
        case DistinctCount():
            # Wrap the key in a struct so that null counts as a distinct value.
            return F.struct(_source_column(mart, aggregate))
        case _:
            return F.col(aggregate.column)


def _aggregate_expr(aggregate: Aggregate, column: str) -> Column:
    match aggregate:
        case Count():
            return F.sum(column)
        case DistinctCount():
            return F.expr(f"nullif(count(DISTINCT {column}), 0)")
        case _:
            return total(column)
