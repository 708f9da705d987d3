"""Finance measures. A variance is actual minus plan, so a positive one is unfavorable."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from laneledger.functions.exact import (
    MONEY_PLACES,
    UNIT_COST_PLACES,
    as_column,
    absolute_value,
    percentage,
    safe_ratio,
)
from laneledger.schemas import COST_COMPONENTS

# Maximum allowed difference between a billed total and the sum of its components.
TOLERANCE = Decimal("0.01")

# Volume at or above this percentage of plan indicates tight capacity.
TIGHT_VOLUME_PCT = 110


def missing_cost_flag(cost_id: Column | str) -> Column:
    """Return 1 if no cost row was joined, else 0. A cost of zero is not missing."""
    return as_column(cost_id).isNull().cast("int")


def costed_units(cost_id: Column | str, units: Column | str) -> Column:
    """Return `units` if a cost row was joined, else 0."""
    return F.when(as_column(cost_id).isNotNull(), as_column(units)).otherwise(0)


def cost_per_unit(cost: Column | str, units: Column | str) -> Column:
    """Divide cost by units to four decimal places; null for a null cost or zero units."""
    return safe_ratio(cost, units, UNIT_COST_PLACES)


def bill_cost_per_unit() -> Column:
    """Return a bill's `cost_per_unit` as the narrowest decimal type that fits any amount."""
    return cost_per_unit("total_cost", "units").cast("decimal(20,4)")


def cost_at_rate(
    units: Column | str, cost: Column | str, base_units: Column | str
) -> Column:
    """What `units` come to at the unrounded rate `cost / per_units`, to the cent."""
    return safe_ratio(as_column(units) * as_column(cost), base_units, MONEY_PLACES)


def plan_variance(actual: Column | str, planned: Column | str) -> Column:
    """Return actual minus plan, for units or cost."""
    return as_column(actual) - as_column(planned)


def cost_variance_pct(actual_cost: Column | str, planned_cost: Column | str) -> Column:
    """Return the cost variance as a percentage of planned cost."""
    return percentage(plan_variance(actual_cost, planned_cost), planned_cost)


def volume_variance(
    actual_units: Column | str, planned_units: Column | str, planned_cost: Column | str
) -> Column:
    """Price the difference between actual and planned units at the unrounded plan rate."""
    return cost_at_rate(
        plan_variance(actual_units, planned_units), planned_cost, planned_units
    )


def rate_variance(
    actual_units: Column | str,
    planned_units: Column | str,
    actual_cost: Column | str,
    planned_cost: Column | str,
) -> Column:
    """Return actual cost minus the cost of the actual units at the unrounded plan rate.

    Rate and volume variances are rounded separately, so their sum can be a cent off the total.
    """
    scaled_actual = as_column(actual_cost) * as_column(planned_units)
    scaled_expected = as_column(actual_units) * as_column(planned_cost)
    return safe_ratio(scaled_actual - scaled_expected, planned_units, MONEY_PLACES)


def reconciliation_difference(
    total: Column | str = "total_cost",
    components: Sequence[Column | str] = COST_COMPONENTS,
) -> Column:
    """Return the billed total minus the sum of its components, preserving the sign."""
    return as_column(total) - reduce(add, map(as_column, components))


def exceeds_tolerance(
    difference: Column | str, tolerance: Decimal = TOLERANCE
) -> Column:
    """Check whether the absolute difference is strictly greater than the tolerance."""
    return absolute_value(difference) > F.lit(tolerance)


def is_tight_volume(
    actual_units: Column | str,
    planned_units: Column | str,
    threshold_pct: int = TIGHT_VOLUME_PCT,
) -> Column:
    """Check whether volume is at least `threshold_pct` percent of plan, without rounding."""
    return as_column(actual_units) >= as_column(planned_units) * (
        Decimal(threshold_pct) / 100
    )
