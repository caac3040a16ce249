"""Monthly arrears spells and roll rate projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.arrears import CLASS_COUNT, at_risk
from loanbook.functions.columns import first_match
from loanbook.ledger.history import monthly_positions
from loanbook.ledger.scope import stock_loans
from loanbook.sources.book import BookSource, open_book

# A loan's state is its arrears class, or GONE once it has exited the portfolio.
GONE = CLASS_COUNT + 1
_STATES = range(1, GONE + 1)


def arrears_spells(spark: SparkSession, source: BookSource) -> DataFrame:
    """Return each run of consecutive month-ends that a loan spends in PAR 30, with its outcome.

    The outcome is "open" if the run lasts to the final month-end, "cured" if the loan is still live
    at the next one, and otherwise "settled".
    """
    book = open_book(spark, source)
    months = book.settings.history_months
    # Gaps and islands: month minus row number is constant across consecutive months.
    spell_id = F.col("month") - F.row_number().over(
        Window.partitionBy("loan_id").orderBy("month")
    )
    outcome = first_match(
        [
            (f"max(month) = {months[-1]}", "open"),
            ("max(month) < max(last_month)", "cured"),
        ],
        "settled",
    )
    return (
        monthly_positions(book, stock_loans(book), months)
        .where(at_risk())
        .withColumn("spell", spell_id)
        .groupBy("loan_id", "spell")
        .agg(
            F.expr("min(snapshot_id) AS first_snapshot_id"),
            F.expr("max(snapshot_id) AS last_snapshot_id"),
            F.expr("int(count(*)) AS months"),
            F.expr("max(dpd) AS peak_dpd"),
            F.expr("min_by(outstanding, month) AS opening_outstanding"),
            outcome.alias("outcome"),
        )
        .drop("spell")
    )


def arrears_projection(
    spark: SparkSession,
    source: BookSource,
    observed_months: int = 12,
    horizon: int = 24,
) -> DataFrame:
    """Project each branch's loans per state from its monthly roll rates, assuming no new loans.

    States 1 to 5 are the arrears classes and 6 is the exit state. The model is a Markov chain
    fitted to the last `observed_months`; a state with no observed transitions is absorbing.
    """
    book = open_book(spark, source)
    latest_month = book.settings.history_months[-1]
    history = monthly_positions(
        book, stock_loans(book), range(latest_month - observed_months, latest_month + 1)
    )
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    next_state = F.lead("class_id", default=GONE).over(loan_window)
    transitions = (
        history.withColumn(
            "next_state", F.when(F.col("month") < latest_month, next_state)
        )
        .groupBy("branch_code", "class_id", "next_state")
        .count()
    )

    def build_count_expr(state: int, predicate: str) -> str:
        return (
            f"double(sum(if(class_id = {state} AND next_state {predicate}, count, 0)))"
        )

    current_counts = ", ".join(build_count_expr(state, "IS NULL") for state in _STATES)
    transition_counts = ", ".join(
        f"array({', '.join(build_count_expr(state, f'= {target}') for target in _STATES)})"
        for state in _STATES
    )
    projection = F.aggregate(
        F.array_repeat(F.lit(None), horizon),
        F.array("current"),
        lambda acc, _: F.array_append(
            acc, _apply_transition_matrix(F.element_at(acc, -1), F.col("chances"))
        ),
    )
    return (
        transitions.groupBy("branch_code")
        .agg(
            F.expr(f"array({current_counts}) AS current"),
            F.transform(
                F.expr(f"array({transition_counts})"), _transition_probabilities
            ).alias("chances"),
        )
        .where("array_max(current) > 0")
        .select("branch_code", F.posexplode(projection).alias("months_ahead", "states"))
        .selectExpr("branch_code", "months_ahead", "posexplode(states)")
        .selectExpr(
            "branch_code", "months_ahead", "pos + 1 AS state", "col AS expected_loans"
        )
    )


def _transition_probabilities(moves: Column, origin: Column) -> Column:
    """Normalize a state's outgoing transition counts into one row of the transition matrix."""
    total_count = _array_sum(moves)
    return F.transform(
        moves,
        lambda count, target: F.coalesce(
            F.try_divide(count, total_count), (target == origin).cast("double")
        ),
    )


def _apply_transition_matrix(state_counts: Column, matrix: Column) -> Column:
    """Multiply the state vector by the transition matrix to get next month's loans per state."""
    return F.transform(
        state_counts,
        lambda _, target: _array_sum(
            F.zip_with(
                state_counts, matrix, lambda count, row: count * F.get(row, target)
            )
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
