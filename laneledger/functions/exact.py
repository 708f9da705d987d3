"""Exact decimal arithmetic that multiplies before dividing and rounds only the final result.

Doubles cannot represent cents exactly, and Spark's decimal division already rounds its result, so
double rounding can change the last digit. Every reported ratio therefore uses `safe_ratio`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of reported percentages, amounts and unit costs.
PERCENT_PLACES = 1
MONEY_PLACES = 2
UNIT_COST_PLACES = 4

CENT = Decimal("0.01")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def round_measure(value: Column | str, scale: int) -> Column:
    """Round half away from zero to `scale` decimal places."""
    return F.round(value, scale)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def absolute_value(value: Column | str) -> Column:
    """Return the absolute value of a measure."""
    return F.abs(value)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, returning 0 if there are none."""
    return coalesce_zero(F.sum(F.when(condition, as_column(value))))


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def safe_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide exactly and round half away from zero to `scale` places; null for a zero divisor.

    Operands must be integers or decimals with up to six places, and `scale` must be at most 5. The
    quotient is first truncated to `scale + 1` places, which is enough for correct final rounding.
    This uses 64-bit integer division when the scaled operands are integral and fit in a long, and
    otherwise falls back to decimal remainder arithmetic, which is three times slower.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    quantum = F.lit(Decimal(1).scaleb(-scale - 1))
    scaled_quotient = _div(
        _to_scaled_long(dividend, scale + 3), _to_scaled_long(divisor, 2)
    )
    remainder = dividend % divisor
    integer_part = (dividend - remainder) * Decimal(1) / divisor
    scaled_fraction = _div(remainder * Decimal(10 ** (scale + 1)), divisor)
    truncated = F.coalesce(
        scaled_quotient * quantum, integer_part + scaled_fraction * quantum
    )
    return F.when(divisor != 0, round_measure(truncated, scale))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total` to one decimal place, or null if `total` is 0."""
    return safe_ratio(as_column(part) * 100, total, PERCENT_PLACES)


def integer_quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform integer division, using 64-bit integers when both operands fit."""
    num = as_column(numerator)
    denom = as_column(denominator)
    return F.coalesce(
        _div(_to_scaled_long(num, 2), _to_scaled_long(denom, 2)), _div(num, denom)
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _to_scaled_long(value: Column, scale: int) -> Column:
    """Return `value * 10**scale` as a long, or null if it overflows or is not an integer."""
    scaled = F.try_multiply(value, F.lit(10**scale)).try_cast("long")
    return F.when(value - F.round(value, scale) == 0, scaled)
