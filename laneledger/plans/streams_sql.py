"""DuckDB reference queries for each stream's expected state after processing all input."""

from laneledger.plans.changes_sql import RESTATED_REPORT_CTES
from laneledger.plans.shared_sql import (
    BRIDGE_COLUMNS,
    RECONCILIATION_DIFF,
    LANE_WEEK_KEY,
    INTAKE_CTES,
    LOADED_REPORT_CTES,
    POSTING_CTES,
    SUMMARY_COLUMNS,
    cast_to_doubles,
    ratio,
    total,
)

STREAM_SHIPMENT_INTAKE = f"""
WITH {INTAKE_CTES}
SELECT {LANE_WEEK_KEY}, count(*) AS shipment_count, sum(units)::BIGINT AS actual_units,
    sum(on_time_flag)::BIGINT AS on_time_shipments,
    {ratio("100 * sum(on_time_flag)", "count(*)", 1)}::DOUBLE AS on_time_rate_pct,
    {ratio("sum(actual_transit_days)", "count(*)", 2)}::DOUBLE AS avg_actual_transit_days,
    max(received_at) AS last_received_at
FROM loaded_shipments GROUP BY ALL
"""

STREAM_VARIANCE_BRIDGE = (
    f"WITH {LOADED_REPORT_CTES} SELECT {BRIDGE_COLUMNS} FROM bridge"
)

STREAM_OVERDUE_COSTS = f"""
WITH {INTAKE_CTES}
SELECT shipment_id, {LANE_WEEK_KEY}, carrier, units, s.received_at + INTERVAL 14 DAY AS due_at,
    c.received_at AS cost_received_at
FROM loaded_shipments s LEFT JOIN loaded_actual_costs c USING (shipment_id)
WHERE due_at < (SELECT max(received_at) FROM all_lines WHERE table_name <> 'weekly_plan')
    AND (cost_received_at IS NULL OR cost_received_at > due_at)
"""

STREAM_LATE_COST_REFRESH = (
    f"WITH {RESTATED_REPORT_CTES} SELECT {SUMMARY_COLUMNS} FROM weeks"
)

STREAM_RECONCILIATION_ISSUES = f"""
WITH {POSTING_CTES}
SELECT shipment_id, if(abs({RECONCILIATION_DIFF}) > 0.01, 'open', 'cleared') AS status, posting_id,
    {cast_to_doubles("total_cost")}, {RECONCILIATION_DIFF}::DOUBLE AS difference
FROM merged_costs
WHERE shipment_id IN (
    SELECT shipment_id FROM (FROM actual_costs UNION ALL BY NAME FROM postings)
    WHERE abs({RECONCILIATION_DIFF}) > 0.01
)
"""

STREAM_DAILY_POSTINGS = f"""
WITH {POSTING_CTES}
SELECT posting_day, count(*) AS posting_count, count(*) - count(total_cost) AS incomplete_postings,
    {total("total_cost")}::DOUBLE AS posted_cost, max(total_cost)::DOUBLE AS largest_cost
FROM (SELECT DISTINCT posting_id, posted_at::DATE AS posting_day FROM late_costs)
LEFT JOIN postings USING (posting_id)
WHERE posting_day IS NOT NULL GROUP BY ALL
"""
