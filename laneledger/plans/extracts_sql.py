"""DuckDB cross-checks for the extracts, built by selecting from the report cross-checks."""

from laneledger.plans import review_sql
from laneledger.plans.shared_sql import (
    RECONCILIATION_DIFF,
    LANE_WEEK_KEY,
    LARGEST_VARIANCE_FIRST,
    REPORT_CTES,
    cast_to_doubles,
    ratio,
)


def _select_shipments(columns: str) -> str:
    return f"SELECT shipment_id, {columns} FROM ({review_sql.SHIPMENT_COST_DETAIL})"


def _select_shipped_lane_weeks(columns: str) -> str:
    return f"SELECT {LANE_WEEK_KEY}, {columns} FROM ({review_sql.LANE_WEEK_ACTUALS})"


def _select_planned_lane_weeks(columns: str) -> str:
    return (
        f"SELECT {LANE_WEEK_KEY}, {columns} FROM ({review_sql.LANE_WEEK_PLAN_ACTUAL})"
    )


def _select_weekly_summary(columns: str) -> str:
    return f"SELECT week_start, {columns} FROM ({review_sql.WEEKLY_WBR_SUMMARY})"


ATTACH_COSTS = _select_shipments("total_cost, invoice_status")
WITHOUT_COSTS = "SELECT * FROM shipments ANTI JOIN actual_costs USING (shipment_id)"
MISSING_COST_FLAG = _select_shipments("missing_cost_flag")
COSTED_UNITS = _select_shipments("units, costed_units")
COUNTED_COST = _select_shipments("coalesce(total_cost, 0) AS counted_cost")
SHIPMENT_COST_PER_UNIT = _select_shipments("units, total_cost, shipment_cost_per_unit")

RECONCILIATION_DIFFERENCE = (
    f"SELECT shipment_id, {RECONCILIATION_DIFF}::DOUBLE AS difference FROM actual_costs"
)
EXCEEDS_TOLERANCE = (
    f"{RECONCILIATION_DIFFERENCE} WHERE abs({RECONCILIATION_DIFF}) > 0.01"
)

LANE_VOLUME = _select_shipped_lane_weeks("shipment_count, actual_units")
UNITS_PER_SHIPMENT = _select_shipped_lane_weeks(
    f"{ratio('actual_units', 'shipment_count', 2)}::DOUBLE AS units_per_shipment"
)
LANE_COST = _select_shipped_lane_weeks("actual_cost")
LANE_SERVICE = _select_shipped_lane_weeks(
    "on_time_shipments, on_time_rate_pct, avg_actual_transit_days"
)
LANE_COST_COVERAGE = _select_shipped_lane_weeks("costed_units, missing_cost_shipments")
LANE_UNIT_COSTS = _select_shipped_lane_weeks(
    "reported_cost_per_unit, costed_cost_per_unit"
)

ATTACH_ACTUALS = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, planned_units, actual_units, {cast_to_doubles("planned_cost, actual_cost")}
FROM weekly_plan LEFT JOIN shipped USING ({LANE_WEEK_KEY})
"""
ZERO_FILL_ACTUALS = _select_planned_lane_weeks(
    "shipment_count, actual_units, actual_cost, on_time_shipments, missing_cost_shipments,"
    " on_time_rate_pct"
)
PLAN_VARIANCE = _select_planned_lane_weeks("unit_variance, cost_variance")
COST_VARIANCE_PCT = _select_planned_lane_weeks(
    "planned_cost, actual_cost, cost_variance_pct"
)
COST_PER_UNIT = _select_planned_lane_weeks("plan_cost_per_unit, actual_cost_per_unit")
VOLUME_VARIANCE = _select_planned_lane_weeks(
    "planned_units, actual_units, planned_cost, volume_variance"
)
RATE_VARIANCE = _select_planned_lane_weeks(
    "planned_units, actual_units, planned_cost, actual_cost, rate_variance"
)
DRIVER_NOTE = f"WITH {REPORT_CTES} SELECT {LANE_WEEK_KEY}, driver_note FROM bridge"
VARIANCE_MAGNITUDE = _select_planned_lane_weeks(
    "abs(cost_variance) AS variance_magnitude"
)
WHOLE_AMOUNT_VARIANCE = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, {cast_to_doubles("cost_variance")}, round(total_variance, 0)::DOUBLE AS whole_amount_variance
FROM bridge
"""
VARIANCE_RANK = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, {cast_to_doubles("total_variance")},
    row_number() OVER (ORDER BY {LARGEST_VARIANCE_FIRST}) AS variance_rank
FROM bridge
"""
LARGEST_VARIANCES = f"{VARIANCE_RANK} QUALIFY variance_rank <= 10"

WEEKLY_TOTALS = f"""
WITH {REPORT_CTES}
SELECT week_start, planned_units, {cast_to_doubles("planned_cost")}, shipment_count, actual_units,
    {cast_to_doubles("actual_cost")}, on_time_shipments, missing_cost_shipments
FROM weeks
"""
WEEKLY_RATIOS = _select_weekly_summary(
    "cost_variance_pct, plan_cost_per_unit, actual_cost_per_unit, on_time_rate_pct"
)
PRIOR_WEEK_ACTUAL_COST = _select_weekly_summary("actual_cost, prior_week_actual_cost")
PRIOR_WEEK_COST_CHANGE = _select_weekly_summary("actual_cost, prior_week_cost_change")

WBR_REPORT = f"{review_sql.WEEKLY_WBR_SUMMARY} ORDER BY week_start"
BRIDGE_REPORT = (
    f"{review_sql.VARIANCE_BRIDGE} ORDER BY week_start, {LARGEST_VARIANCE_FIRST}"
)
DRIVERS_REPORT = f"{review_sql.TOP_VARIANCE_DRIVERS} ORDER BY variance_rank"
