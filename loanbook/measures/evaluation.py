"""Evaluate measures with arbitrary grouping attributes, filters and subtotals.

Each fact table is aggregated separately and the results are combined; fact tables are never joined
at row level. Prior-year values and filter overrides are computed from the aggregated results, so
neither requires another scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.mart.schema import FACTS
from loanbook.mart.star import Mart, MartSource, open_mart
from loanbook.measures.aggregation import aggregate_inputs, aggregate_levels
from loanbook.measures.catalog import build_measure_catalog
from loanbook.measures.definitions import (
    Aggregate,
    Count,
    Filter,
    Formula,
    Measure,
    PriorYear,
    build_filter_condition,
    iter_leaf_measures,
    get_overridden_attribute,
)
from loanbook.measures.snapshots import (
    CURRENT,
    PRIOR,
    ROLE_COL,
    SNAPSHOT_ATTRIBUTES,
    SOURCE_SNAPSHOT_COL,
    build_snapshot_routes,
)
from loanbook.operators.frames import union_by_name
from loanbook.operators.levels import GROUPING_MASK_COL, Levels
from loanbook.operators.lookup import join_null_safe
from loanbook.store import Table

Measures = Sequence[str] | Mapping[str, Measure]
Filters = Mapping[str, Filter]

_BRANCH_ROLLUP = Levels.rollup("branch_code", "segment", within=["snapshot_id"])


def evaluate(
    mart: Mart,
    measures: Measures,
    by: Sequence[str] | Levels = (),
    where: Filters | None = None,
) -> DataFrame:
    """Evaluate measures, returning one row per group that has fact rows for any of them.

    Args:
        measures: Names from the catalog, or a mapping from column names to definitions.
        by: Attributes to group by. Pass `Levels` for subtotals, which adds the column `total_mask`.
        where: A filter per attribute; see `Filter`.

    Loan snapshot and production measures are null unless exactly one snapshot is selected.
    A measure ignores dimensions unrelated to its fact table. For example, the repayment rate is
    unaffected by a gender filter and repeats on each row when grouped by gender.
    """
    levels = by if isinstance(by, Levels) else Levels(tuple(by))
    snapshot_filters = {
        a: spec for a, spec in (where or {}).items() if a in SNAPSHOT_ATTRIBUTES
    }
    other_filters = {
        a: spec for a, spec in (where or {}).items() if a not in snapshot_filters
    }
    evaluation = _Evaluation(
        mart, measures, levels, other_filters, {"": snapshot_filters}
    )
    return evaluation.result(
        [GROUPING_MASK_COL, *by.attributes] if isinstance(by, Levels) else by
    )


def compare_selections(
    mart: Mart,
    measures: Measures,
    selections: Mapping[str, Filters],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the same groups under named sets of snapshot filters, scanning each fact table once.

    Adds the columns `context` (the selection name) and `snapshots_selected`.
    """
    evaluation = _Evaluation(mart, measures, Levels(tuple(by)), {}, selections)
    return evaluation.result(["context", *by, "snapshots_selected"])


def measure_evaluator(
    spark: SparkSession,
    source: MartSource,
    measures: Measures | None = None,
    by: Sequence[str] | Levels = _BRANCH_ROLLUP,
    where: Filters | None = None,
) -> DataFrame:
    """Evaluate measures; by default all 37 per snapshot, branch and segment, with subtotals."""
    mart = open_mart(spark, source)
    return evaluate(mart, measures or build_measure_catalog(mart.settings), by, where)


class _Evaluation:
    """Query builder for one `evaluate` call, holding the column names shared between its steps."""

    def __init__(
        self,
        mart: Mart,
        measures: Measures,
        levels: Levels,
        filters: Filters,
        selections: Mapping[str, Filters],
    ) -> None:
        known_attributes = set().union(*map(mart.attributes, FACTS))
        if unknown := {*levels.attributes, *filters} - known_attributes:
            raise ValueError(f"unknown attributes: {sorted(unknown)}")
        self.mart = mart
        self.measures = _resolve_measures(mart, measures)
        self.levels = levels
        self.filters = filters
        self.slicers = tuple(
            a for a in levels.attributes if a not in SNAPSHOT_ATTRIBUTES
        )

        terms = dict.fromkeys(
            leaf for m in self.measures.values() for leaf in iter_leaf_measures(m)
        )
        if not any(
            self._carries_slicers(_get_base_aggregate(term).fact) for term in terms
        ):
            terms[Count(self._fact_with_slicers())] = None
        self.columns = {term: f"_term_{index}" for index, term in enumerate(terms)}
        self.inputs = {
            a: f"_input_{index}"
            for index, a in enumerate(map(_get_base_aggregate, terms))
        }
        include_prior_year = any(isinstance(term, PriorYear) for term in terms)
        self.routes = build_snapshot_routes(
            mart, levels, selections, include_prior_year
        )

    def result(self, label_cols: Sequence[str]) -> DataFrame:
        terms_by_grain = defaultdict(list)
        for term in self.columns:
            terms_by_grain[self._grain(_get_base_aggregate(term))].append(term)

        full_grain_terms = terms_by_grain.pop(self.slicers)
        result_df = self._replace_splits(
            self._values(self.slicers, full_grain_terms), full_grain_terms
        )
        for grain, terms in terms_by_grain.items():
            result_df = join_null_safe(
                result_df, self._values(grain, terms), self._keys(grain), "left"
            )
        measure_cols = (
            self._column(measure).alias(name) for name, measure in self.measures.items()
        )
        return result_df.select(*label_cols, *measure_cols)

    def _carries_slicers(self, fact: Table) -> bool:
        return self.mart.attributes(fact).issuperset(self.slicers)

    def _fact_with_slicers(self) -> Table:
        """Find a fact table with all grouping attributes, for when no measure's fact has them."""
        for fact in filter(self._carries_slicers, FACTS):
            return fact
        raise ValueError(f"no fact can be split by all of {list(self.slicers)}")

    def _grain(self, aggregate: Aggregate) -> tuple[str, ...]:
        """Return the attributes that an aggregate is grouped by."""
        if self._carries_slicers(aggregate.fact):
            return self.slicers
        applicable = self.mart.attributes(aggregate.fact) - {
            get_overridden_attribute(aggregate)
        }
        return tuple(attribute for attribute in self.slicers if attribute in applicable)

    def _keys(self, grain: Sequence[str]) -> list[str]:
        return [GROUPING_MASK_COL, *self.routes.labels, *grain]

    def _values(
        self, grain: Sequence[str], terms: list[Aggregate | PriorYear]
    ) -> DataFrame:
        """Compute one column per term, using the snapshot that applies to each result row."""
        aggregates_by_fact = defaultdict(dict)
        for aggregate in map(_get_base_aggregate, terms):
            aggregates_by_fact[aggregate.fact][self.inputs[aggregate]] = aggregate
        aggregated_dfs = []
        for fact, aggregates in aggregates_by_fact.items():
            inputs = aggregate_inputs(
                self.mart, fact, aggregates, grain, self.filters, self.routes.sources
            )
            aggregated_dfs.append(
                aggregate_levels(inputs, aggregates, grain, self.levels)
            )

        def build_term_column(term: Aggregate | PriorYear) -> Column:
            role = PRIOR if isinstance(term, PriorYear) else CURRENT
            input_col = self.inputs[_get_base_aggregate(term)]
            return F.expr(
                f"max(if({ROLE_COL} = '{role}', {input_col}, NULL)) AS {self.columns[term]}"
            )

        routed_df = union_by_name(aggregated_dfs).join(
            F.broadcast(self.routes.table), [GROUPING_MASK_COL, SOURCE_SNAPSHOT_COL]
        )
        return routed_df.groupBy(*self._keys(grain)).agg(*map(build_term_column, terms))

    def _replace_splits(
        self, df: DataFrame, terms: list[Aggregate | PriorYear]
    ) -> DataFrame:
        """Total each filtered sum across the grouping attribute that its filter overrides."""
        overrides = {
            self.columns[term]: attribute
            for term in terms
            if (attribute := get_overridden_attribute(_get_base_aggregate(term)))
            in self.slicers
        }
        for column, attribute in overrides.items():
            window = Window.partitionBy(
                *(k for k in self._keys(self.slicers) if k != attribute)
            )
            df = df.withColumn(column, F.sum(column).over(window))
        # Drop rows that bypassed the caller's filter only to contribute to these sums.
        for attribute in self.filters.keys() & set(overrides.values()):
            matches_filter = build_filter_condition(attribute, self.filters[attribute])
            df = df.where(matches_filter | ~self.levels.keeps(attribute))
        return df

    def _column(self, measure: Measure) -> Column:
        if isinstance(measure, Formula):
            return measure.compute(*map(self._column, measure.inputs))
        return F.col(self.columns[measure])


def _resolve_measures(mart: Mart, measures: Measures) -> dict[str, Measure]:
    if isinstance(measures, Mapping):
        return dict(measures)
    catalog = build_measure_catalog(mart.settings)
    if unknown := set(measures) - catalog.keys():
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    return {name: catalog[name] for name in measures}


def _get_base_aggregate(term: Aggregate | PriorYear) -> Aggregate:
    return term.of if isinstance(term, PriorYear) else term
