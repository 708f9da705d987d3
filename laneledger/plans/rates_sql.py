"""DuckDB cross-checks of the lane and carrier rate queries."""

from laneledger.plans.shared_sql import (
    ALL_SHIPMENTS,
    COSTED_SHIPMENTS,
    RECONCILIATION_DIFF,
    LANE_WEEK_KEY,
    REPORT_CTES,
    cast_to_doubles,
    ratio,
    total,
)

_RATE_PRESSURE_CTES = (
    f"{REPORT_CTES}, pressured AS (FROM bridge WHERE driver_note = 'Rate pressure')"
)

RECURRING_RATE_PRESSURE = f"""
WITH {_RATE_PRESSURE_CTES}
SELECT region, lane, count(*) AS pressure_weeks, min(week_start) AS first_week,
    max(week_start) AS last_week, sum(rate_variance)::DOUBLE AS rate_variance
FROM pressured GROUP BY ALL HAVING pressure_weeks >= 2
"""

RATE_PRESSURE_STREAKS = f"""
WITH {_RATE_PRESSURE_CTES},
starts AS (
    SELECT region, lane, week_start AS first_week FROM pressured
    QUALIFY lag(week_start) OVER (PARTITION BY region, lane ORDER BY week_start)
        IS DISTINCT FROM week_start - 7
)
SELECT p.region, p.lane, first_week, max(week_start) AS last_week, count(*) AS streak_weeks,
    sum(rate_variance)::DOUBLE AS rate_variance,
    max(week_start) = (SELECT max(week_start) FROM weekly_plan) AS ongoing
FROM pressured p ASOF JOIN starts s
    ON p.region = s.region AND p.lane = s.lane AND week_start >= first_week
GROUP BY 1, 2, 3 HAVING streak_weeks >= 2
"""

_PAID = "total_cost::DECIMAL(38, 2) * planned_units"

RATE_PRESSURE_SHIPMENTS = f"""
WITH {_RATE_PRESSURE_CTES},
excesses AS (
    SELECT *, {ratio(f"{_PAID} - units * planned_cost", "planned_units", 2)} AS excess_cost
    FROM billed JOIN pressured USING ({LANE_WEEK_KEY})
)
SELECT {LANE_WEEK_KEY},
    row_number() OVER (PARTITION BY {LANE_WEEK_KEY} ORDER BY excess_cost DESC, shipment_id) AS excess_rank,
    shipment_id, carrier, ship_mode, units, {cast_to_doubles("total_cost, excess_cost, rate_variance")}
FROM excesses WHERE excess_cost > 0 QUALIFY excess_rank <= 3
"""

_OVERPAID = "100 * (actual_cost * planned_units - planned_cost * actual_units)"

VOLUME_PRESSURE = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, planned_units, actual_units,
    {ratio("100 * unit_variance", "planned_units", 1)}::DOUBLE AS volume_over_plan_pct,
    {ratio(_OVERPAID, "planned_cost * actual_units", 1)}::DOUBLE AS rate_over_plan_pct,
    {cast_to_doubles("volume_variance, rate_variance")}
FROM bridge
WHERE missing_cost_shipments = 0 AND planned_units > 0 AND planned_cost > 0
    AND 10 * actual_units >= 11 * planned_units AND rate_variance > 0
"""

RATE_VARIANCE_BY_SEGMENT = f"""
WITH priced AS (
    SELECT * REPLACE (on_time_flag::VARCHAR AS on_time_flag),
        {ratio("planned_cost::DECIMAL(38, 2) * units", "planned_units", 2)} AS at_plan_rate
    FROM {COSTED_SHIPMENTS} JOIN weekly_plan USING ({LANE_WEEK_KEY}) WHERE planned_units <> 0
)
SELECT week_start, dimension, segment, count(*) AS shipment_count,
    sum(units)::BIGINT AS actual_units, sum(total_cost)::DOUBLE AS actual_cost,
    sum(at_plan_rate)::DOUBLE AS cost_at_plan_rate,
    sum(total_cost - at_plan_rate)::DOUBLE AS rate_variance
FROM priced
UNPIVOT (segment FOR dimension IN (carrier, ship_mode, origin_fc, destination_fc, on_time_flag))
GROUP BY ALL
"""


def _carrier_week_ctes(source: str) -> str:
    return f"""
    cells AS (
        SELECT {LANE_WEEK_KEY}, carrier, sum(units)::BIGINT AS units, sum(total_cost) AS cost,
            sum(units) FILTER (total_cost IS NOT NULL) AS costed_units
        FROM {source} WHERE units > 0 GROUP BY ALL
    ),
    lane_weeks AS (
        SELECT {LANE_WEEK_KEY}, sum(units)::BIGINT AS lane_units, sum(cost) AS lane_cost,
            lag(week_start) OVER weeks AS prior_week, lag(lane_units) OVER weeks AS prior_units,
            lag(lane_cost) OVER weeks AS prior_cost
        FROM cells GROUP BY {LANE_WEEK_KEY} WINDOW weeks AS (PARTITION BY region, lane ORDER BY week_start)
    ),
    earlier AS (
        SELECT w.week_start, w.region, w.lane, carrier, units AS earlier_units, cost AS earlier_cost
        FROM lane_weeks w JOIN cells c
            ON c.week_start = w.prior_week AND c.region = w.region AND c.lane = w.lane
    )"""


CARRIER_MIX_SHIFT = f"""
WITH {_carrier_week_ctes(ALL_SHIPMENTS)},
shares AS (
    SELECT *, {ratio("100 * coalesce(units, 0)", "lane_units", 1)} AS share_pct,
        {ratio("100 * coalesce(earlier_units, 0)", "prior_units", 1)} AS prior_share_pct,
        share_pct - prior_share_pct AS share_change,
        {ratio("cost", "costed_units", 4)} AS cost_per_unit
    FROM cells FULL JOIN earlier USING ({LANE_WEEK_KEY}, carrier) JOIN lane_weeks USING ({LANE_WEEK_KEY})
)
SELECT {LANE_WEEK_KEY}, carrier, prior_week, coalesce(units, 0) AS units,
    {cast_to_doubles("share_pct, prior_share_pct, share_change, cost_per_unit")}
FROM shares
"""

CARRIER_MIX_PRICE_BRIDGE = f"""
WITH {_carrier_week_ctes(COSTED_SHIPMENTS)},
repriced AS (
    SELECT {LANE_WEEK_KEY}, prior_week, prior_cost, lane_cost AS actual_cost,
        {ratio("lane_units * prior_cost", "prior_units", 2)} AS at_lane_rate,
        sum(coalesce({ratio("units * earlier_cost", "earlier_units", 2)}, cost)) AS at_own_rates
    FROM cells LEFT JOIN earlier USING ({LANE_WEEK_KEY}, carrier) JOIN lane_weeks USING ({LANE_WEEK_KEY})
    WHERE prior_week IS NOT NULL GROUP BY ALL
)
SELECT {LANE_WEEK_KEY}, prior_week, {cast_to_doubles("prior_cost, actual_cost")},
    (at_lane_rate - prior_cost)::DOUBLE AS volume_effect,
    (at_own_rates - at_lane_rate)::DOUBLE AS mix_effect,
    (actual_cost - at_own_rates)::DOUBLE AS price_effect
FROM repriced
"""

_DELAY = "sum(greatest(actual_transit_days - planned_transit_days, 0))"

CARRIER_SCORECARD = f"""
SELECT date_trunc('month', week_start)::DATE AS month_start, carrier, ship_mode,
    count(*) AS shipment_count, sum(units)::BIGINT AS actual_units,
    {total("total_cost")}::DOUBLE AS actual_cost,
    {ratio("sum(total_cost)", total("units", "total_cost IS NOT NULL"), 4)}::DOUBLE
        AS costed_cost_per_unit,
    {ratio("100 * sum(on_time_flag)", "count(*)", 1)}::DOUBLE AS on_time_rate_pct,
    {ratio(_DELAY, "count(*)", 2)}::DOUBLE AS avg_delay_days,
    count(*) - count(total_cost) AS missing_cost_shipments,
    count(*) FILTER (abs({RECONCILIATION_DIFF}) > 0.01) AS unreconciled_shipments
FROM {ALL_SHIPMENTS} GROUP BY ALL
"""

CARRIER_RATE_INDEX = f"""
WITH RECURSIVE priced AS (FROM {COSTED_SHIPMENTS} WHERE units > 0 AND total_cost > 0),
indexes (iteration, carrier, rate_index) AS (
    SELECT DISTINCT 0, carrier, 1::DOUBLE FROM priced
    UNION ALL
    SELECT iteration + 1, carrier, sum(total_cost) / sum(units * route_rate)
    FROM (
        SELECT *, sum(total_cost) OVER route / sum(units * rate_index) OVER route AS route_rate
        FROM priced JOIN indexes USING (carrier) WHERE iteration < 20
        WINDOW route AS (PARTITION BY region, lane, ship_mode)
    )
    GROUP BY ALL
)
SELECT carrier, count(*) AS shipment_count, sum(total_cost)::DOUBLE AS actual_cost, rate_index
FROM priced JOIN indexes USING (carrier) WHERE iteration = 20 GROUP BY ALL
"""

COST_COMPONENT_BREAKDOWN = f"""
SELECT {LANE_WEEK_KEY}, count(*) AS costed_shipments, sum(units)::BIGINT AS costed_units,
    sum(COLUMNS('_(cost|surcharge)$'))::DOUBLE, sum({RECONCILIATION_DIFF})::DOUBLE AS unreconciled_cost,
    {ratio("sum(linehaul_cost)", "sum(units)", 4)}::DOUBLE AS linehaul_per_unit,
    {ratio("sum(fuel_surcharge)", "sum(units)", 4)}::DOUBLE AS fuel_per_unit,
    {ratio("sum(accessorial_cost)", "sum(units)", 4)}::DOUBLE AS accessorial_per_unit
FROM {COSTED_SHIPMENTS} GROUP BY ALL
"""

_LATE_EXCESS = "late_accessorial_cost * on_time_shipments - on_time_accessorial_cost * late_shipments"

ACCESSORIALS_BY_DELAY = f"""
WITH lanes AS (
    SELECT region, lane, count(*) FILTER (on_time_flag = 0) AS late_shipments,
        count(*) FILTER (on_time_flag <> 0) AS on_time_shipments,
        {total("accessorial_cost", "on_time_flag = 0")} AS late_accessorial_cost,
        {total("accessorial_cost", "on_time_flag <> 0")} AS on_time_accessorial_cost,
        count(*) FILTER (on_time_flag = 0 AND accessorial_cost > 0) AS late_charged,
        count(*) FILTER (on_time_flag <> 0 AND accessorial_cost > 0) AS on_time_charged
    FROM {COSTED_SHIPMENTS} GROUP BY ALL
)
SELECT region, lane, late_shipments, on_time_shipments,
    {cast_to_doubles("late_accessorial_cost, on_time_accessorial_cost")},
    {ratio("100 * late_charged", "late_shipments", 1)}::DOUBLE AS late_charged_pct,
    {ratio("100 * on_time_charged", "on_time_shipments", 1)}::DOUBLE AS on_time_charged_pct,
    if(late_shipments > 0, {ratio(_LATE_EXCESS, "on_time_shipments", 2)}, NULL)::DOUBLE
        AS delay_excess_cost
FROM lanes
"""

PLAN_RATE_REFORECAST = f"""
WITH recent AS (
    SELECT p.week_start, p.region, p.lane, planned_units, planned_cost,
        {total("units")}::BIGINT AS trailing_units, {total("total_cost")} AS trailing_cost
    FROM weekly_plan p LEFT JOIN (FROM {COSTED_SHIPMENTS}) s
        ON s.region = p.region AND s.lane = p.lane AND p.week_start - s.week_start BETWEEN 1 AND 28
    GROUP BY ALL
),
proposals AS (
    SELECT *, if(trailing_units > 0, 'history', 'plan') AS basis,
        if(basis = 'plan', {ratio("planned_cost", "planned_units", 4)},
            {ratio("trailing_cost", "trailing_units", 4)}) AS proposed_cost_per_unit,
        if(basis = 'plan', planned_cost,
            {ratio("planned_units * trailing_cost", "trailing_units", 2)}) AS proposed_cost,
        proposed_cost - planned_cost AS cost_adjustment
    FROM recent
)
SELECT {LANE_WEEK_KEY}, planned_units, {cast_to_doubles("planned_cost")}, trailing_units, {cast_to_doubles("trailing_cost")},
    basis, {cast_to_doubles("proposed_cost_per_unit, proposed_cost, cost_adjustment")}
FROM proposals
"""

RATE_VOLUME_SENSITIVITY = f"""
WITH {REPORT_CTES},
points AS (
    SELECT region, lane, actual_units / planned_units AS x,
        (100 * actual_cost * planned_units)::HUGEINT / (100 * planned_cost * actual_units)::HUGEINT
            AS y
    FROM bridge
    WHERE missing_cost_shipments = 0 AND least(planned_units, planned_cost, actual_units) > 0
)
SELECT region, lane, count(*) AS week_count, round(covar_pop(x, y) / var_pop(x), 6) AS slope,
    round(avg(y) - avg(x) * covar_pop(x, y) / var_pop(x), 6) AS intercept,
    if(count(DISTINCT y) > 1, round(corr(x, y) ^ 2, 6), NULL) AS r_squared
FROM points GROUP BY ALL HAVING week_count >= 8 AND count(DISTINCT x) > 1
"""

LANE_RATE_SHIFTS = f"""
WITH {REPORT_CTES},
series AS (SELECT {LANE_WEEK_KEY}, costed_cost_per_unit::DOUBLE AS rate FROM shipped WHERE costed_units > 0),
sides AS (
    SELECT region, lane, split.week_start AS shift_week, series.rate,
        series.week_start < split.week_start AS earlier
    FROM series JOIN series split USING (region, lane)
),
splits AS (
    SELECT region, lane, shift_week,
        count(*) FILTER (earlier) AS weeks_before, count(*) FILTER (NOT earlier) AS weeks_after,
        avg(rate) FILTER (earlier) AS rate_before, avg(rate) FILTER (NOT earlier) AS rate_after,
        weeks_before * var_pop(rate) FILTER (earlier)
            + weeks_after * var_pop(rate) FILTER (NOT earlier) AS residual,
        count(*) * var_pop(rate) AS variation
    FROM sides GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (residual, variation) FROM splits
WHERE least(weeks_before, weeks_after) >= 4 AND residual < 0.75 * variation
QUALIFY row_number() OVER (PARTITION BY region, lane ORDER BY residual, shift_week) = 1
"""

CAPACITY_UTILIZATION = f"""
WITH moved AS (SELECT {LANE_WEEK_KEY}, carrier, sum(units) AS moved FROM shipments GROUP BY ALL),
promised AS (
    SELECT {LANE_WEEK_KEY}, carrier, sum(committed_units) AS promised FROM lane_capacity
    WHERE committed_units IS NOT NULL GROUP BY ALL
),
lane_weeks AS (
    SELECT {LANE_WEEK_KEY}, sum(promised)::BIGINT AS committed_units,
        {total("moved")}::BIGINT AS actual_units,
        sum(greatest(coalesce(moved, 0) - coalesce(promised, 0), 0))::BIGINT AS overflow_units,
        sum(greatest(coalesce(promised, 0) - coalesce(moved, 0), 0))::BIGINT AS unused_units
    FROM moved FULL JOIN promised USING ({LANE_WEEK_KEY}, carrier) GROUP BY ALL
)
SELECT {LANE_WEEK_KEY}, committed_units, planned_units, actual_units,
    if(committed_units > 0, {ratio("100 * actual_units", "committed_units", 1)}, NULL)::DOUBLE
        AS utilization_pct,
    overflow_units, unused_units,
    CASE
        WHEN committed_units IS NULL THEN 'no_commitment'
        WHEN actual_units <= committed_units THEN 'within_capacity'
        WHEN planned_units IS NULL THEN 'tight_unplanned'
        WHEN planned_units > committed_units THEN 'tight_as_planned'
        ELSE 'tight_from_extra_volume'
    END AS status
FROM lane_weeks LEFT JOIN weekly_plan USING ({LANE_WEEK_KEY})
"""
