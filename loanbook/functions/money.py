"""Exact arithmetic on monetary amounts.

Amounts are decimals with a scale of four. Within a loan they are summed as *units*: ten-thousandths
of a franc stored as 64-bit integers. This is equally exact and about twice as fast as Spark's
high-precision decimals at ledger volumes, and supports up to 9.2e14 francs per loan. Totals across
loans are always decimal(38,4).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnLike, as_column

MONEY = "decimal(19,4)"
TOTAL = "decimal(38,4)"
UNITS_PER_FRANC = 10_000


def amount_to_units(amount: Decimal) -> int:
    """Convert a Python Decimal amount to integer units."""
    return int(amount * UNITS_PER_FRANC)


def to_units(amount: ColumnLike) -> Column:
    return (as_column(amount) * UNITS_PER_FRANC).cast("long")


def from_units(units: ColumnLike) -> Column:
    return (as_column(units) * (Decimal(1) / UNITS_PER_FRANC)).cast(MONEY)


def total(amount: ColumnLike, where: ColumnLike | None = None) -> Column:
    """Sum the amounts, optionally filtered by `where`. Return null if there is nothing to sum."""
    amount = as_column(amount)
    return F.sum(amount if where is None else F.when(as_column(where), amount)).cast(
        TOTAL
    )


def total_or_zero(amount: ColumnLike, where: ColumnLike | None = None) -> Column:
    """Sum the amounts like `total`, but return 0 if there is nothing to sum."""
    return F.coalesce(total(amount, where), F.lit(0))


def difference(left: ColumnLike, right: ColumnLike) -> Column:
    """Subtract `right` from `left`, treating a null operand as 0. Return null if both are null."""
    left, right = as_column(left), as_column(right)
    return F.coalesce(left - right, left, -right)


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient as a double, or null if an operand is null or the denominator is zero.

    Both operands are scaled to whole numbers first, so equal fractions produce identical doubles.
    """
    scaled_numerator, scaled_denominator = (
        as_column(operand) * UNITS_PER_FRANC for operand in (numerator, denominator)
    )
    return F.try_divide(
        scaled_numerator.cast("double"), scaled_denominator.cast("double")
    )


def floor_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Floor-divide two non-negative decimals exactly. Return null if the denominator is zero.

    Plain decimal division rounds to six places, which can push a value over an integer boundary.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
