"""DuckDB cross-checks for the ingestion and validation queries."""

from laneledger.plans.shared_sql import (
    AMOUNT_COLUMNS,
    LANE_WEEK_KEY,
    INTAKE_CTES,
    cast_to_doubles,
)

LOAD_SHIPMENTS = (
    f"WITH {INTAKE_CTES} SELECT * EXCLUDE (received_at) FROM loaded_shipments"
)

LOAD_ACTUAL_COSTS = f"""
WITH {INTAKE_CTES} SELECT shipment_id, {cast_to_doubles(AMOUNT_COLUMNS)}, invoice_status FROM loaded_actual_costs
"""

LOAD_WEEKLY_PLAN = f"""
WITH {INTAKE_CTES}
SELECT {LANE_WEEK_KEY}, planned_units, {cast_to_doubles("planned_cost, forecast_cost_per_unit")}
FROM loaded_weekly_plan
"""

APPEND_DELIVERED_FILES = f"""
WITH {INTAKE_CTES},
held AS (
    SELECT 'shipments' AS table_name, shipment_id AS record_key FROM shipments
    UNION ALL SELECT 'actual_costs', shipment_id FROM actual_costs
    UNION ALL SELECT 'weekly_plan', concat_ws(',', {LANE_WEEK_KEY}) FROM weekly_plan
),
inserted AS (
    SELECT table_name, line_id, true AS is_new
    FROM verdicts ANTI JOIN held USING (table_name, record_key) WHERE reason IS NULL
),
sizes AS (
    SELECT table_name, count(*) AS table_rows
    FROM (FROM held UNION ALL BY NAME FROM inserted) GROUP BY ALL
)
SELECT table_name, all_lines.file_name, count(whole) AS data_lines, count(is_new) AS inserted_lines,
    count(whole) - count(is_new) - count(fault) AS duplicate_lines, count(fault) AS invalid_lines,
    coalesce(table_rows, 0) AS table_rows
FROM all_lines
LEFT JOIN verdicts USING (table_name, line_id)
LEFT JOIN inserted USING (table_name, line_id)
LEFT JOIN sizes USING (table_name)
GROUP BY ALL
"""

QUARANTINE_REJECTED_LINES = f"""
WITH {INTAKE_CTES}
SELECT table_name, line_id, file_name, line_no, reason, raw_line
FROM verdicts WHERE reason IS NOT NULL
"""

REQUIRED_VALUE_VIOLATIONS = f"""
WITH {INTAKE_CTES}
SELECT table_name, line_id, file_name, record_key, column_name
FROM fields WHERE problem = 'missing_value'
"""

DUPLICATE_KEY_VIOLATIONS = f"""
WITH {INTAKE_CTES}
SELECT table_name, record_key, count(*) AS row_count, count(DISTINCT raw_line) AS version_count,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM data_lines WHERE whole AND NOT list_contains(f[:keys], '')
GROUP BY ALL HAVING row_count > 1
"""

DOMAIN_VIOLATIONS = f"""
WITH {INTAKE_CTES}
SELECT table_name, line_id, column_name, field_value, problem
FROM fields WHERE problem <> 'missing_value'
"""
