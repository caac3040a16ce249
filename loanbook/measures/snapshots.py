"""Resolve the source snapshot for each result row.

Balances are semi-additive: they must not be summed across reporting dates. Loan snapshot and
production measures therefore have a value only when the filters and the row's grouping attributes
select exactly one snapshot. This is determined from the snapshot dimension, regardless of which
fact rows exist.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from loanbook.functions.dates import to_date_key
from loanbook.mart.schema import DIM_SNAPSHOT
from loanbook.mart.star import Mart
from loanbook.measures.definitions import Filter, build_filter_condition
from loanbook.operators.frames import create_local_df
from loanbook.operators.levels import GROUPING_MASK_COL, Levels

SNAPSHOT_ATTRIBUTES = frozenset(DIM_SNAPSHOT.columns)

# The snapshot that an aggregate was computed from. Installments have no snapshot.
SOURCE_SNAPSHOT_COL = "_source_snapshot"
NO_SNAPSHOT = 0

# What a snapshot contributes to a result row: current values, prior-year values or only group keys.
ROLE_COL = "_role"
CURRENT = "current"
PRIOR = "prior"
LISTED = "listed"


@dataclass(frozen=True)
class SnapshotRoutes:
    """Mapping from aggregates, keyed by grouping level and source snapshot, to result rows.

    Attributes:
        table: Lookup table with `total_mask`, `SOURCE_SNAPSHOT_COL`, `ROLE_COL` and the `labels`
            columns. It has a few rows per reporting date.
        labels: The columns that identify a result row's snapshot selection.
        sources: IDs of the snapshots to read.
    """

    table: DataFrame
    labels: list[str]
    sources: list[int]


def build_snapshot_routes(
    mart: Mart,
    levels: Levels,
    selections: Mapping[str, Mapping[str, Filter]],
    include_prior_year: bool,
) -> SnapshotRoutes:
    """Build routes for named sets of snapshot filters. All selections produce the same groups."""
    fields = [field for field in DIM_SNAPSHOT.fields if field.name in levels.attributes]
    attributes = [field.name for field in fields]
    snapshots_by_selection = {
        name: _filter_snapshots(mart, filters) for name, filters in selections.items()
    }
    all_selected_ids = {
        row.snapshot_id for rows in snapshots_by_selection.values() for row in rows
    }

    routes = []
    for name, selected in snapshots_by_selection.items():
        other_ids = all_selected_ids - {row.snapshot_id for row in selected}
        for mask in levels.masks:
            group_cols = [
                attribute
                for attribute in attributes
                if not mask & levels.bit(attribute)
            ]
            for snapshots in _group_snapshots(selected, group_cols):
                values = [
                    snapshots[0][column] if column in group_cols else None
                    for column in attributes
                ]
                sources = [
                    *_iter_source_snapshots(mart, snapshots, include_prior_year),
                    *((s, LISTED) for s in other_ids),
                ]
                routes += [
                    (*source, mask, name, len(snapshots), *values) for source in sources
                ]

    schema_parts = [
        f"{SOURCE_SNAPSHOT_COL} int, {ROLE_COL} string, {GROUPING_MASK_COL} int, context string, snapshots_selected int"
    ]
    schema_parts += [f"{field.name} {field.type}" for field in fields]
    return SnapshotRoutes(
        table=create_local_df(mart.spark, routes, ", ".join(schema_parts)),
        labels=["context", "snapshots_selected", *attributes],
        sources=sorted({source for source, *_ in routes} - {NO_SNAPSHOT}),
    )


def _filter_snapshots(mart: Mart, filters: Mapping[str, Filter]) -> list[Row]:
    """Collect matching rows from the snapshot dimension, which has one row per configured date."""
    snapshots_df = mart[DIM_SNAPSHOT]
    for attribute, filter_spec in filters.items():
        snapshots_df = snapshots_df.where(
            build_filter_condition(attribute, filter_spec)
        )
    return snapshots_df.collect()


def _group_snapshots(
    snapshots: list[Row], attributes: Sequence[str]
) -> list[list[Row]]:
    if not attributes:
        return [snapshots]
    groups = defaultdict(list)
    for snapshot in snapshots:
        groups[tuple(snapshot[name] for name in attributes)].append(snapshot)
    return list(groups.values())


def _iter_source_snapshots(
    mart: Mart, snapshots: list[Row], include_prior_year: bool
) -> Iterator[tuple[int, str]]:
    yield NO_SNAPSHOT, CURRENT
    for snapshot in snapshots:
        yield snapshot.snapshot_id, CURRENT if len(snapshots) == 1 else LISTED
    years = {snapshot.snapshot_year for snapshot in snapshots}
    if include_prior_year and len(years) == 1:
        if prior_date := mart.settings.snapshot_of_year(years.pop() - 1):
            yield to_date_key(prior_date), PRIOR
