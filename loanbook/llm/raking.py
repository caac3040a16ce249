"""Iterative proportional fitting (raking) of sampling probabilities (Deming and Stephan, 1940).

A cell combines one value from each margin, such as a source, a language and a topic. Cell weights
are rescaled one margin at a time so that each value's expected token count matches its target,
until all margins converge. A cell's sampling probability is its weight, capped at 1.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrays import combine_chunks
from loanbook.operators.lookup import lookup_join
from loanbook.scratch import checkpoint

TOLERANCE = 1e-9

_MAX_ITERATIONS = 500

# With conflicting targets, the weights of fully sampled cells would otherwise grow without bound.
_MAX_WEIGHT = 1e12

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """A cell field to balance. Without `weights`, each value's weight is `tokens ** exponent`."""

    name: str
    weights: Mapping[str | None, float] | None
    exponent: float


def compute_cell_probabilities(
    cells: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    max_cells: int,
    tolerance: float,
) -> DataFrame:
    """Compute a `probability` for each `cell` so that `fraction` of all `tokens` is sampled.

    The token budget is allocated across a margin's values by weight. A value with fewer tokens than
    its allocation is sampled in full, and the shortfall is redistributed to the others.

    Up to `max_cells` cells are raked on the driver and returned with a broadcast hint. Larger
    inputs run the same algorithm as Spark jobs and stay distributed.
    """
    table = cells.select("*", "cell.*").limit(max_cells + 1).toArrow()
    if len(table) > max_cells:
        return _rake_distributed(checkpoint(cells), margins, fraction, tolerance)

    table = table.sort_by([(margin.name, "ascending") for margin in margins])
    tokens = table["tokens"].to_numpy().astype(float)
    targets = [
        _compute_targets(table[margin.name], tokens, margin, fraction)
        for margin in margins
    ]
    rates = pa.table(
        {"cell": table["cell"], "probability": rake(tokens, targets, tolerance)}
    )
    return F.broadcast(cells.sparkSession.createDataFrame(rates))


def rake(
    tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Fit cell sampling probabilities. Each margin is (value id per cell, target per value)."""
    weights = np.ones(len(tokens))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for value_ids, targets in margins:
            expected = np.bincount(
                value_ids, tokens * np.minimum(weights, 1), len(targets)
            )
            max_error = max(
                max_error, np.abs(expected - targets).sum() / max(targets.sum(), 1)
            )
            factors = np.divide(
                targets, expected, out=np.zeros(len(targets)), where=expected > 0
            )
            weights = np.minimum(weights * factors[value_ids], _MAX_WEIGHT)
        if max_error < tolerance:
            break
    _warn_if_targets_conflict(max_error)
    return np.minimum(weights, 1)


def _compute_targets(
    labels: pa.ChunkedArray, tokens: np.ndarray, margin: Margin, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a margin's values and compute the target token count for each."""
    encoded = combine_chunks(labels).dictionary_encode(null_encoding="encode")
    value_ids = encoded.indices.to_numpy()
    names = encoded.dictionary.to_pylist()
    available = np.bincount(value_ids, tokens, len(names))
    if margin.weights is None:
        weights = available**margin.exponent
    else:
        weights = np.array([margin.weights.get(name, 0) for name in names], float)

    budget = fraction * tokens.sum()
    is_capped = np.zeros(len(names), bool)
    while True:
        tokens_per_weight = (budget - available[is_capped].sum()) / (
            weights[~is_capped].sum() or 1
        )
        targets = np.where(is_capped, available, weights * tokens_per_weight)
        if (targets <= available).all():
            return value_ids, targets
        is_capped |= targets > available


def _rake_distributed(
    cells: DataFrame, margins: Sequence[Margin], fraction: float, tolerance: float
) -> DataFrame:
    """Rake in Spark. Each step sums with map-side aggregation and joins to one row per value."""
    targets = [
        _compute_targets_distributed(cells, margin, fraction) for margin in margins
    ]
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for margin, margin_targets in zip(margins, targets):
            keyed = cells.withColumn("value", _margin_join_key(margin))
            expected = keyed.groupBy("value").agg(
                F.expr("sum(tokens * least(weight, 1)) AS expected")
            )
            totals = checkpoint(expected.join(margin_targets, "value"))
            relative_error = totals.selectExpr(
                "sum(abs(expected - target)) / greatest(sum(target), 1)"
            )
            max_error = max(max_error, relative_error.first()[0])
            weight_expr = (
                f"least(weight * if(expected > 0, target / expected, 0), {_MAX_WEIGHT})"
            )
            cells = checkpoint(
                lookup_join(keyed, totals, "value").selectExpr(
                    "cell", "tokens", f"{weight_expr} AS weight"
                )
            )
        if max_error < tolerance:
            break
    _warn_if_targets_conflict(max_error)
    return cells.selectExpr("cell", "least(weight, 1) AS probability")


def _compute_targets_distributed(
    cells: DataFrame, margin: Margin, fraction: float
) -> DataFrame:
    """Compute the `target` token count for each `value` of a margin."""
    values = cells.groupBy(_margin_join_key(margin).alias("value")).agg(
        F.sum("tokens").alias("supply")
    )
    if margin.weights is None:
        values = values.withColumn("weight", F.pow("supply", margin.exponent))
    else:
        rows = [((name,), float(weight)) for name, weight in margin.weights.items()]
        weights_df = cells.sparkSession.createDataFrame(
            rows, "value struct<name string>, weight double"
        )
        values = lookup_join(values, weights_df, "value").fillna(0.0, "weight")
    values = checkpoint(values)
    tokens_per_weight = 0.0

    available = F.col("supply")
    weight = F.col("weight")
    while True:
        is_capped = weight * tokens_per_weight > available
        remaining_budget, uncapped_weight, next_to_cap = values.select(
            fraction * F.sum(available)
            - F.sum(F.when(is_capped, available).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.min(
                F.when(
                    ~is_capped & (weight > 0),
                    F.struct(available / weight, available, weight),
                )
            ),
        ).first()
        if uncapped_weight:
            tokens_per_weight = max(
                remaining_budget / uncapped_weight, tokens_per_weight
            )
        if (
            not uncapped_weight
            or next_to_cap.weight * tokens_per_weight <= next_to_cap.supply
        ):
            return values.select(
                "value", F.least(weight * tokens_per_weight, available).alias("target")
            )


def _margin_join_key(margin: Margin) -> Column:
    """Wrap a cell's margin value in a struct to make a null-safe join key."""
    return F.struct(F.col("cell")[margin.name].alias("name"))


def _warn_if_targets_conflict(max_error: float) -> None:
    if max_error > 0.01:
        _log.warning(
            "the targets conflict: a margin is off by %.1f%% of the sample",
            100 * max_error,
        )
