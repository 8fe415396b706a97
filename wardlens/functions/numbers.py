"""Exact means and percentages, and their display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    nullifzero,
    try_divide,
    when,
)

from wardlens.schema import RATIO

# Ratios have four decimal places.
RATIO_SCALE = 10_000

NO_VALUE_LABEL = "\N{EM DASH}"


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide integers and round once, half away from zero. Return null for a zero divisor.

    ``round(avg(x))`` rounds twice, first to a double or to eight decimal places, and can round the
    wrong way near a midpoint. Integer division avoids this. The divisor must not be negative.
    """
    scale = 10**places
    numerator = dividend.cast("decimal(32,0)")
    denominator = nullifzero(divisor.cast("decimal(32,0)"))
    offset = when(numerator < 0, -denominator).otherwise(denominator)
    return (
        call_function("div", numerator * (2 * scale) + offset, denominator * 2) / scale
    )


def rounded_mean(column: str, places: int) -> Column:
    """Aggregate an integer column's non-null values to their exact mean, rounded once."""
    return rounded_quotient(F.sum(column), F.count(column), places)


def ratio_units() -> Column:
    """Scale the ratio to integer ten-thousandths, which sum exactly and faster than wide decimals."""
    return (col(RATIO) * RATIO_SCALE).cast("bigint")


def mean_ratio(places: int = 3) -> Column:
    """Aggregate the non-null ratios to their exact mean, rounded once."""
    return rounded_quotient(F.sum(ratio_units()), F.count(RATIO) * RATIO_SCALE, places)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or null if the total is zero."""
    return try_divide(part * 100.0, total)


def count_label(count: Column) -> Column:
    """Format a count with commas as thousands separators."""
    return format_number(count, 0)


def percent_label(percentage: Column) -> Column:
    """Format a percentage to one decimal place, rounding half to even, or as a dash if null."""
    return coalesce(concat(format_number(percentage, 1), lit("%")), lit(NO_VALUE_LABEL))
