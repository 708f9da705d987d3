"""DuckDB cross-checks of the review queries."""

from laneledger.plans.shared_sql import (
    ALL_SHIPMENTS,
    AMOUNT_COLUMNS,
    BRIDGE_COLUMNS,
    RECONCILIATION_DIFF,
    LANE_WEEK_KEY,
    LARGEST_VARIANCE_FIRST,
    LOADED_REPORT_CTES,
    RANKED_COLUMNS,
    REPORT_CTES,
    SUMMARY_COLUMNS,
    cast_to_doubles,
    ratio,
    total,
)

_TOP_TEN = f"(FROM bridge ORDER BY {LARGEST_VARIANCE_FIRST} LIMIT 10)"

SHIPMENT_COST_DETAIL = f"""
SELECT shipments.*, {cast_to_doubles(AMOUNT_COLUMNS)}, invoice_status,
    (total_cost IS NULL)::INTEGER AS missing_cost_flag,
    units * (1 - missing_cost_flag) AS costed_units,
    {ratio("total_cost", "units", 4)}::DOUBLE AS shipment_cost_per_unit
FROM {ALL_SHIPMENTS}
"""

LANE_WEEK_ACTUALS = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, shipment_count, actual_units, costed_units, {cast_to_doubles("actual_cost")},
    on_time_shipments, {cast_to_doubles("on_time_rate_pct, avg_actual_transit_days")},
    missing_cost_shipments, {cast_to_doubles("reported_cost_per_unit, costed_cost_per_unit")}
FROM shipped
"""

LANE_WEEK_PLAN_ACTUAL = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, planned_units, actual_units, unit_variance,
    {cast_to_doubles("planned_cost, actual_cost, cost_variance, cost_variance_pct")},
    {cast_to_doubles("plan_cost_per_unit, actual_cost_per_unit, volume_variance, rate_variance")},
    shipment_count, on_time_shipments, {cast_to_doubles("on_time_rate_pct, avg_actual_transit_days")},
    missing_cost_shipments
FROM bridge
"""

WEEKLY_WBR_SUMMARY = f"WITH {REPORT_CTES} SELECT {SUMMARY_COLUMNS} FROM weeks"

VARIANCE_BRIDGE = f"WITH {REPORT_CTES} SELECT {BRIDGE_COLUMNS} FROM bridge"

TOP_VARIANCE_DRIVERS = f"""
WITH {REPORT_CTES}
SELECT row_number() OVER (ORDER BY {LARGEST_VARIANCE_FIRST}) AS variance_rank, {RANKED_COLUMNS}
FROM {_TOP_TEN}
"""

EXPORT_REPORTS = f"""
WITH {REPORT_CTES}
SELECT 'wbr_summary' AS export_name, count(*) AS row_count, sum(actual_cost)::DOUBLE AS actual_cost
FROM weeks
UNION ALL SELECT 'variance_bridge', count(*), sum(actual_cost) FROM bridge
UNION ALL SELECT 'top_variance_drivers', count(*), sum(actual_cost) FROM {_TOP_TEN}
"""

WEEKLY_REVIEW_PACKAGE = f"WITH {LOADED_REPORT_CTES} SELECT {SUMMARY_COLUMNS} FROM weeks"


def _control_totals(prefix: str) -> str:
    control_specs = {
        "shipments": ("units", f"{prefix}shipments"),
        "actual_costs": ("total_cost", f"{prefix}actual_costs"),
        "weekly_plan": ("planned_cost", f"{prefix}weekly_plan"),
        "shipment_cost_detail": ("total_cost", "billed"),
        "lane_week_actuals": ("actual_cost", "shipped"),
        "lane_week_plan_actual": ("cost_variance", "bridge"),
        "weekly_wbr_summary": ("cost_variance", "weeks"),
        "variance_bridge": ("rate_variance", "bridge"),
        "top_variance_drivers": ("total_variance", _TOP_TEN),
        "missing_cost_records": ("units", "billed WHERE total_cost IS NULL"),
        "cost_reconciliation_issues": (
            RECONCILIATION_DIFF,
            f"{prefix}actual_costs WHERE abs({RECONCILIATION_DIFF}) > 0.01",
        ),
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS object_name, count(*) AS row_count,"
        f" {total(measure)}::DOUBLE AS control_total FROM {source}"
        for name, (measure, source) in control_specs.items()
    )


REGISTER_VIEWS = f"WITH {REPORT_CTES} {_control_totals('')}"

REBUILD_REPORTING_TABLES = f"WITH {LOADED_REPORT_CTES} {_control_totals('loaded_')}"

CORE_QUERY_SUITE = f"""
WITH {REPORT_CTES}
SELECT 'weekly_wbr_summary' AS report, row_number() OVER (ORDER BY week_start) AS row_position,
    week_start, NULL AS region, NULL AS lane, NULL AS shipment_id, cost_variance::DOUBLE AS figure
FROM weeks
UNION ALL
SELECT 'variance_bridge', row_number() OVER (ORDER BY week_start, {LARGEST_VARIANCE_FIRST}),
    {LANE_WEEK_KEY}, NULL, total_variance
FROM bridge
UNION ALL
SELECT 'top_variance_drivers', row_number() OVER (ORDER BY {LARGEST_VARIANCE_FIRST}),
    {LANE_WEEK_KEY}, NULL, total_variance
FROM {_TOP_TEN}
UNION ALL
SELECT 'missing_cost_records', row_number() OVER (ORDER BY week_start, shipment_id),
    {LANE_WEEK_KEY}, shipment_id, units
FROM billed WHERE total_cost IS NULL
UNION ALL
SELECT 'cost_reconciliation_issues', row_number() OVER (ORDER BY shipment_id),
    NULL, NULL, NULL, shipment_id, {RECONCILIATION_DIFF}
FROM actual_costs WHERE abs({RECONCILIATION_DIFF}) > 0.01
"""
