"""DuckDB cross-checks for the late cost and plan revision queries.

Each fully recomputes the reports from the merged tables.
"""

from laneledger.plans.shared_sql import (
    AMOUNT_COLUMNS,
    LANE_WEEK_KEY,
    POSTING_CTES,
    REPORT_CTES,
    SUMMARY_COLUMNS,
    cast_to_doubles,
    build_report_ctes,
    total,
)

RESTATED_REPORT_CTES = f"{POSTING_CTES}, {build_report_ctes(costs='merged_costs')}"

_REVISIONS_CTE = (
    "revisions AS (SELECT DISTINCT * FROM plan_revisions WHERE COLUMNS(*) IS NOT NULL)"
)

MERGE_LATE_COSTS = f"""
WITH {POSTING_CTES}
SELECT shipment_id, {cast_to_doubles(AMOUNT_COLUMNS)}, invoice_status, posting_id,
    if(posting_id IS NULL, 'kept',
        if(shipment_id IN (SELECT shipment_id FROM actual_costs), 'updated', 'inserted')
    ) AS merge_action
FROM merged_costs
"""

MERGE_PLAN_REVISIONS = f"""
WITH {_REVISIONS_CTE},
winners AS (
    FROM revisions
    QUALIFY row_number() OVER (PARTITION BY {LANE_WEEK_KEY} ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT {LANE_WEEK_KEY}, coalesce(w.planned_units, p.planned_units) AS planned_units,
    coalesce(w.planned_cost, p.planned_cost)::DOUBLE AS planned_cost,
    coalesce(w.forecast_cost_per_unit, p.forecast_cost_per_unit)::DOUBLE AS forecast_cost_per_unit,
    revision_id,
    if(revision_id IS NULL, 'kept', if(p.planned_cost IS NULL, 'inserted', 'updated'))
        AS merge_action,
    coalesce(w.planned_cost - coalesce(p.planned_cost, 0), 0)::DOUBLE AS planned_cost_change
FROM weekly_plan p FULL JOIN winners w USING ({LANE_WEEK_KEY})
"""

REFRESH_AFFECTED_WEEKS = f"""
WITH {RESTATED_REPORT_CTES}
SELECT {SUMMARY_COLUMNS},
    week_start IN (
        SELECT week_start FROM billed JOIN weekly_plan USING ({LANE_WEEK_KEY}) WHERE posting_id IS NOT NULL
    ) AS refreshed
FROM weeks
"""

PUBLISH_READY_WEEKS = f"""
WITH {RESTATED_REPORT_CTES},
gaps AS (
    SELECT week_start, count(*) AS before, count(*) - count(posting_id) AS after
    FROM billed ANTI JOIN actual_costs USING (shipment_id) GROUP BY ALL
)
SELECT week_start, if(before IS NULL, 'published', if(after = 0, 'released', 'held')) AS status,
    coalesce(before, 0) AS missing_before, coalesce(after, 0) AS missing_after,
    count(*) FILTER (coalesce(after, 0) = 0) AS published_rows,
    (sum(actual_cost) FILTER (coalesce(after, 0) = 0))::DOUBLE AS actual_cost,
    (sum(total_variance) FILTER (coalesce(after, 0) = 0))::DOUBLE AS total_variance
FROM bridge LEFT JOIN gaps USING (week_start) GROUP BY ALL
"""

COST_VERSION_HISTORY = f"""
WITH {POSTING_CTES}
SELECT shipment_id, row_number() OVER versions AS version, posting_id, posted_at AS valid_from,
    lead(posted_at) OVER versions AS valid_to, valid_to IS NULL AS is_current,
    {cast_to_doubles("total_cost")}, invoice_status,
    (total_cost - lag(total_cost) OVER versions)::DOUBLE AS cost_change
FROM (FROM actual_costs UNION ALL BY NAME FROM postings)
WINDOW versions AS (PARTITION BY shipment_id ORDER BY posted_at NULLS FIRST, posting_id)
"""

LATE_COST_RESTATEMENT = f"""
WITH original AS (WITH {REPORT_CTES} FROM bridge), {RESTATED_REPORT_CTES},
touched AS (
    SELECT {LANE_WEEK_KEY}, count(*) AS restated_shipments FROM billed WHERE posting_id IS NOT NULL
    GROUP BY ALL
)
SELECT {LANE_WEEK_KEY}, restated_shipments,
    b.actual_cost::DOUBLE AS actual_cost_before, a.actual_cost::DOUBLE AS actual_cost_after,
    b.total_variance::DOUBLE AS total_variance_before,
    a.total_variance::DOUBLE AS total_variance_after,
    b.rate_variance::DOUBLE AS rate_variance_before, a.rate_variance::DOUBLE AS rate_variance_after,
    b.missing_cost_shipments AS missing_cost_shipments_before,
    a.missing_cost_shipments AS missing_cost_shipments_after
FROM touched JOIN original b USING ({LANE_WEEK_KEY}) JOIN bridge a USING ({LANE_WEEK_KEY})
"""

WEEKLY_VARIANCE_AS_KNOWN = f"""
WITH {POSTING_CTES}, {REPORT_CTES},
cutoffs AS (SELECT week_start, planned_cost, unnest([7, 14, 28, 56, 112]) AS age_days FROM weeks),
known AS (
    SELECT week_start, age_days, planned_cost, shipment_id, coalesce((
        SELECT p.total_cost FROM postings p
        WHERE p.shipment_id = s.shipment_id AND p.posted_at < cutoffs.week_start + age_days
        ORDER BY posted_at DESC, posting_id DESC LIMIT 1
    ), s.total_cost) AS cost
    FROM cutoffs LEFT JOIN (FROM billed SEMI JOIN weekly_plan USING ({LANE_WEEK_KEY})) s USING (week_start)
)
SELECT week_start, age_days, {total("cost")}::DOUBLE AS actual_cost,
    ({total("cost")} - any_value(planned_cost))::DOUBLE AS cost_variance,
    count(shipment_id) - count(cost) AS missing_cost_shipments
FROM known GROUP BY ALL
"""

ACCRUAL_TRUE_UP = f"""
WITH {POSTING_CTES}
SELECT week_start, carrier, count(*) AS shipment_count, sum(c.total_cost)::DOUBLE AS accrued_cost,
    sum(w.total_cost)::DOUBLE AS closed_cost, sum(w.total_cost - c.total_cost)::DOUBLE AS true_up,
    sum(abs(w.total_cost - c.total_cost))::DOUBLE AS absolute_true_up
FROM shipments JOIN actual_costs c USING (shipment_id) JOIN winners w USING (shipment_id)
WHERE lower(trim(c.invoice_status, ' ')) = 'accrued'
    AND lower(trim(w.invoice_status, ' ')) = 'closed'
GROUP BY ALL
"""

MISSING_COST_RESOLUTION_LAG = f"""
WITH {POSTING_CTES},
lags AS (
    SELECT shipment_id, carrier, week_start, min(posted_at::DATE - week_start) AS days
    FROM shipments ANTI JOIN actual_costs USING (shipment_id)
    LEFT JOIN postings USING (shipment_id) GROUP BY ALL
)
SELECT carrier, count(*) AS missing_shipments, count(days) AS resolved_shipments,
    count(*) - count(days) AS open_shipments,
    list_sort(list(days))[(count(days) + 1) // 2] AS median_lag_days,
    list_sort(list(days))[(9 * count(days) + 9) // 10] AS p90_lag_days,
    max(days) AS max_lag_days, min(week_start) FILTER (days IS NULL) AS oldest_open_week
FROM lags GROUP BY ALL
"""

FORECAST_CYCLE_ACCURACY = f"""
WITH {_REVISIONS_CTE}, {REPORT_CTES}
SELECT region, (week_start - issued_at::DATE + 6) // 7 AS lead_weeks, count(*) AS revision_count,
    sum(actual_units)::BIGINT AS actual_units, sum(actual_cost)::DOUBLE AS actual_cost,
    sum(abs(r.planned_units - actual_units))::BIGINT AS revised_unit_error,
    sum(abs(r.planned_cost - actual_cost))::DOUBLE AS revised_cost_error,
    sum(abs(unit_variance))::BIGINT AS plan_unit_error,
    sum(abs(total_variance))::DOUBLE AS plan_cost_error
FROM revisions r JOIN bridge USING ({LANE_WEEK_KEY})
WHERE issued_at::DATE < week_start AND missing_cost_shipments = 0
GROUP BY ALL
"""

WEEKLY_FORECAST_WALK = f"""
WITH {_REVISIONS_CTE}, {REPORT_CTES},
walked AS (
    SELECT *, (
        SELECT r.planned_cost FROM revisions r
        WHERE r.week_start = b.week_start AND r.region = b.region AND r.lane = b.lane
            AND issued_at < r.week_start
        ORDER BY issued_at DESC, revision_id DESC LIMIT 1
    ) - planned_cost AS foreseen
    FROM bridge b
)
SELECT week_start, count(foreseen) AS revised_lane_weeks,
    sum(missing_cost_shipments)::BIGINT AS missing_cost_shipments,
    sum(planned_cost)::DOUBLE AS planned_cost,
    (sum(planned_cost) + {total("foreseen")})::DOUBLE AS forecast_cost,
    sum(actual_cost)::DOUBLE AS actual_cost, {total("foreseen")}::DOUBLE AS foreseen_variance,
    (sum(total_variance) - {total("foreseen")})::DOUBLE AS unforeseen_variance
FROM walked GROUP BY ALL
"""

QUARTER_END_OUTLOOK = f"""
WITH {REPORT_CTES},
dated AS (SELECT *, date_trunc('quarter', week_start)::DATE AS quarter_start FROM planned),
seen AS (
    FROM (SELECT DISTINCT week_start AS review, region, quarter_start FROM dated)
    JOIN dated USING (region, quarter_start)
),
known AS (
    SELECT review, {LANE_WEEK_KEY}, arg_max(r.planned_cost, (issued_at, revision_id)) AS forecast
    FROM seen JOIN (FROM plan_revisions WHERE COLUMNS(*) IS NOT NULL) r USING ({LANE_WEEK_KEY})
    WHERE issued_at::DATE < review + 7 GROUP BY ALL
),
quarters AS (
    SELECT review, region, quarter_start, sum(planned_cost) AS budget,
        {total("actual_cost", "week_start <= review")} AS spent,
        {total("missing_cost_shipments", "week_start <= review")}::BIGINT AS missing,
        {total("coalesce(forecast, planned_cost)", "week_start > review")} AS remaining,
        count(forecast) FILTER (week_start > review) AS revised_lane_weeks
    FROM seen LEFT JOIN known USING (review, {LANE_WEEK_KEY}) GROUP BY ALL
)
SELECT review AS week_start, region, quarter_start, budget::DOUBLE AS quarter_budget,
    spent::DOUBLE AS qtd_actual_cost, missing AS qtd_missing_cost_shipments,
    remaining::DOUBLE AS remaining_cost, revised_lane_weeks,
    (spent + remaining)::DOUBLE AS outlook_cost,
    (spent + remaining - budget)::DOUBLE AS outlook_variance
FROM quarters
"""
