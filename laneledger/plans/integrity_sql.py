"""DuckDB cross-checks of the integrity queries."""

from laneledger.plans.shared_sql import (
    ALL_SHIPMENTS,
    AMOUNT_COLUMNS,
    COSTED_SHIPMENTS,
    RECONCILIATION_DIFF,
    LANE_WEEK_KEY,
    REPORT_CTES,
    cast_to_doubles,
    ratio,
    total,
)

MISSING_COST_RECORDS = f"""
SELECT shipment_id, {LANE_WEEK_KEY}, carrier, ship_mode, units
FROM shipments ANTI JOIN actual_costs USING (shipment_id)
"""

COST_RECONCILIATION_ISSUES = f"""
SELECT shipment_id, {cast_to_doubles(AMOUNT_COLUMNS)}, {RECONCILIATION_DIFF}::DOUBLE AS difference
FROM actual_costs WHERE abs({RECONCILIATION_DIFF}) > 0.01
"""

TABLE_CONSTRAINT_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        {total("len(fields) - list_count(fields)")}::BIGINT AS missing_values,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1))
            AS duplicate_keys,
        count(*) FILTER ({bad_flag_condition}) AS bad_flags
    FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM {table})
    """
    for table, key, bad_flag_condition in [
        ("shipments", "shipment_id", "on_time_flag NOT IN (0, 1)"),
        ("actual_costs", "shipment_id", "false"),
        ("weekly_plan", LANE_WEEK_KEY, "false"),
    ]
)

WEEKLY_INTEGRITY_SUMMARY = f"""
SELECT week_start, count(shipment_id) AS shipment_count,
    count(shipment_id) - count(total_cost) AS missing_cost_shipments,
    count(*) FILTER (abs({RECONCILIATION_DIFF}) > 0.01) AS unreconciled_shipments,
    {total(f"abs({RECONCILIATION_DIFF})", f"abs({RECONCILIATION_DIFF}) > 0.01")}::DOUBLE AS unreconciled_amount,
    count(*) - count(planned_units) AS unplanned_shipments,
    count(*) - count(shipment_id) AS idle_plan_rows
FROM {ALL_SHIPMENTS} FULL JOIN weekly_plan USING ({LANE_WEEK_KEY})
GROUP BY ALL
"""

PUBLISH_READINESS = f"""
SELECT week_start, count(*) - count(total_cost) AS missing_cost_shipments,
    {total("units", "total_cost IS NULL")}::BIGINT AS missing_cost_units,
    count(*) = count(total_cost) AS ready
FROM {ALL_SHIPMENTS} GROUP BY ALL
"""

COST_TIE_OUT = f"""
SELECT week_start,
    if(units IS NULL, 'no_shipment', if(planned_units IS NULL, 'unplanned', 'reported')) AS bucket,
    count(*) AS cost_rows, sum(total_cost)::DOUBLE AS total_cost
FROM actual_costs LEFT JOIN shipments USING (shipment_id) LEFT JOIN weekly_plan USING ({LANE_WEEK_KEY})
GROUP BY ALL
"""

ORPHAN_COSTS = f"""
SELECT shipment_id, {cast_to_doubles(AMOUNT_COLUMNS)}, invoice_status
FROM actual_costs ANTI JOIN shipments USING (shipment_id)
"""

_NORMALIZED_ID = "upper(regexp_replace(shipment_id, '[^0-9A-Za-z]', '', 'g')) AS plain"

MATCH_ORPHAN_COSTS = f"""
SELECT s.shipment_id, c.shipment_id AS cost_shipment_id, {LANE_WEEK_KEY}, {cast_to_doubles("total_cost")},
    count(*) OVER (PARTITION BY plain) = 1 AS unambiguous
FROM (SELECT *, {_NORMALIZED_ID} FROM shipments ANTI JOIN actual_costs USING (shipment_id)) s
JOIN (SELECT *, {_NORMALIZED_ID} FROM actual_costs ANTI JOIN shipments USING (shipment_id)) c
    USING (plain)
WHERE plain <> ''
"""

UNPLANNED_LANE_WEEKS = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, shipment_count, actual_units, {cast_to_doubles("actual_cost")}, missing_cost_shipments,
    CASE
        WHEN week_start NOT IN (SELECT week_start FROM weekly_plan) THEN 'week_not_planned'
        WHEN lane NOT IN (SELECT lane FROM weekly_plan) THEN 'lane_not_planned'
        WHEN EXISTS (FROM weekly_plan p WHERE p.week_start = s.week_start AND p.lane = s.lane)
            THEN 'other_region'
        ELSE 'gap_in_lane_plan'
    END AS reason
FROM shipped s ANTI JOIN weekly_plan USING ({LANE_WEEK_KEY})
"""

MISSPELT_LANE_WEEKS = f"""
WITH {REPORT_CTES}
SELECT s.week_start, s.region, s.lane, p.region AS planned_region, p.lane AS planned_lane,
    count(*) OVER spellings AS plan_spellings, shipment_count, {cast_to_doubles("actual_cost")}
FROM (FROM shipped ANTI JOIN weekly_plan USING ({LANE_WEEK_KEY})) s
JOIN weekly_plan p ON p.week_start = s.week_start
    AND lower(trim(p.region, ' ')) = lower(trim(s.region, ' '))
    AND lower(trim(p.lane, ' ')) = lower(trim(s.lane, ' '))
WINDOW spellings AS (PARTITION BY s.week_start, s.region, s.lane)
QUALIFY row_number() OVER (spellings ORDER BY p.region, p.lane) = 1
"""

MISSING_COST_EXPOSURE = f"""
WITH {REPORT_CTES},
exposed AS (
    SELECT *, actual_units - costed_units AS uncosted_units,
        if(costed_units > 0, 'actual', if(planned_units > 0, 'plan', 'none')) AS basis,
        CASE basis
            WHEN 'actual' THEN {ratio("uncosted_units * actual_cost", "costed_units", 2)}
            WHEN 'plan' THEN {ratio("uncosted_units * planned_cost", "planned_units", 2)}
        END AS estimated_cost,
        total_variance + estimated_cost AS adjusted_variance,
        coalesce(total_variance < 0 AND adjusted_variance >= 0, false) AS false_favorable
    FROM bridge WHERE missing_cost_shipments > 0
)
SELECT {LANE_WEEK_KEY}, missing_cost_shipments, uncosted_units, {cast_to_doubles("total_variance")}, basis,
    {cast_to_doubles("estimated_cost, adjusted_variance")}, false_favorable
FROM exposed
"""

_ACCRUED_COST = total("total_cost", "status = 'accrued'")

ACCRUED_COST_EXPOSURE = f"""
SELECT week_start, region, {total("total_cost")}::DOUBLE AS actual_cost,
    {total("total_cost", "status = 'closed'")}::DOUBLE AS closed_cost,
    {_ACCRUED_COST}::DOUBLE AS accrued_cost,
    {total("total_cost", "status NOT IN ('closed', 'accrued')")}::DOUBLE AS other_cost,
    count(*) FILTER (status = 'accrued') AS accrued_shipments,
    count(*) - count(total_cost) AS missing_cost_shipments,
    {ratio(f"100 * {_ACCRUED_COST}", "sum(total_cost)", 1)}::DOUBLE AS accrued_share_pct
FROM (SELECT *, lower(trim(invoice_status, ' ')) AS status FROM {ALL_SHIPMENTS})
GROUP BY ALL
"""

SHIPMENT_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"SELECT shipment_id, '{finding}' AS finding, {LANE_WEEK_KEY} FROM shipments WHERE {condition}"
    for finding, condition in {
        "flag_contradicts_days": (
            "on_time_flag <> if(actual_transit_days > planned_transit_days, 0, 1)"
        ),
        "lane_contradicts_sites": "lane <> origin_fc || '->' || destination_fc",
        "week_not_monday": "isodow(week_start) <> 1",
        "units_not_positive": "units <= 0",
        "negative_transit": "planned_transit_days < 0 OR actual_transit_days < 0",
    }.items()
)

PLAN_RATE_MISMATCHES = f"""
SELECT {LANE_WEEK_KEY}, planned_units, {cast_to_doubles("planned_cost, forecast_cost_per_unit")},
    {cast_to_doubles("plan_cost_per_unit, implied_cost, difference")}
FROM (
    SELECT *, {ratio("planned_cost", "planned_units", 4)} AS plan_cost_per_unit,
        round(forecast_cost_per_unit::DECIMAL(38, 4) * planned_units, 2) AS implied_cost,
        planned_cost - implied_cost AS difference
    FROM weekly_plan WHERE abs(difference) > 0.01
)
"""

UNIT_COST_OUTLIERS = f"""
WITH bills AS (
    SELECT *, {ratio("total_cost", "units", 4)} AS cost_per_unit FROM {COSTED_SHIPMENTS} WHERE units > 0
),
centres AS (
    SELECT region, lane, ship_mode,
        list_sort(list(cost_per_unit))[(count(*) + 1) // 2] AS median_cost_per_unit
    FROM bills GROUP BY ALL HAVING count(*) >= 10
),
distances AS (
    SELECT *, abs(cost_per_unit - median_cost_per_unit) AS distance,
        if(cost_per_unit > median_cost_per_unit, 'high', 'low') AS direction
    FROM bills JOIN centres USING (region, lane, ship_mode)
),
spreads AS (
    SELECT region, lane, ship_mode,
        list_sort(list(distance))[(count(*) + 1) // 2] AS median_deviation
    FROM distances GROUP BY ALL
)
SELECT shipment_id, {LANE_WEEK_KEY}, ship_mode,
    {cast_to_doubles("cost_per_unit, median_cost_per_unit, median_deviation")}, direction
FROM distances JOIN spreads USING (region, lane, ship_mode)
WHERE distance > 6 * spreads.median_deviation
"""

INVOICE_AUDIT_SAMPLE = f"""
SELECT shipment_id, {cast_to_doubles("total_cost")}, invoice_status, {cast_to_doubles("running_cost")},
    (b.running_cost * 100)::BIGINT // 5000000
        - ((b.running_cost - b.total_cost) * 100)::BIGINT // 5000000 AS hits
FROM (
    SELECT *, sum(total_cost) OVER (ORDER BY shipment_id) AS running_cost
    FROM actual_costs WHERE total_cost > 0
) b
WHERE hits > 0
"""
