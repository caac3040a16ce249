"""Number formatting for reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.money import floor_divide


def format_one_decimal(
    numerator: Column, denominator: Column, separator: str = ","
) -> Column:
    """Format a fraction to one decimal place, rounding half away from zero.

    The result is null if the fraction is undefined. Rounding uses exact arithmetic because, as a
    double, 0.15 is slightly below the midpoint and would round down.
    """
    abs_numerator = F.abs(numerator)
    abs_denominator = F.abs(denominator)
    tenths = floor_divide(abs_numerator * 20 + abs_denominator, abs_denominator * 2)
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    rounded = (tenths * sign * Decimal("0.1")).cast("decimal(38,1)")
    return F.replace(rounded.cast("string"), F.lit("."), F.lit(separator))


def format_percentage(
    numerator: Column, denominator: Column, separator: str = ","
) -> Column:
    """Format a fraction as a percentage such as "74,5%", or return null if it is undefined."""
    return F.concat(
        format_one_decimal(numerator * 100, denominator, separator), F.lit("%")
    )


def format_template(template: str, *values: Column) -> Column:
    """Replace each %s in the template with a value, rendering nulls as empty strings."""
    return F.format_string(
        template, *(F.concat_ws("", value.cast("string")) for value in values)
    )
