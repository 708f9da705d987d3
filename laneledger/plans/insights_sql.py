"""DuckDB cross-checks for the insight queries."""

from laneledger.plans.shared_sql import (
    LANE_WEEK_KEY,
    LARGEST_VARIANCE_FIRST,
    RANKED_COLUMNS,
    REPORT_CTES,
    SUMMARY_COLUMNS,
    cast_to_doubles,
    ratio,
    total,
)

_TREND_COLUMNS = """
    ['favorable', 'on plan', 'unfavorable'][sign(cost_variance)::INTEGER + 2] AS plan_status,
    ['declined', 'flat', 'increased'][sign(prior_week_cost_change)::INTEGER + 2] AS cost_direction
"""

_VARIANCE_SUMS = ", ".join(
    f"{total(name)}::DOUBLE AS {name}"
    for name in ("total_variance", "volume_variance", "rate_variance")
)

PEAK_UNFAVORABLE_WEEK = f"""
WITH {REPORT_CTES}
SELECT {SUMMARY_COLUMNS} FROM weeks WHERE cost_variance > 0
ORDER BY weeks.cost_variance DESC, week_start LIMIT 1
"""

WEEKLY_COST_TREND = f"""
WITH {REPORT_CTES}
SELECT week_start, {cast_to_doubles("actual_cost, planned_cost, cost_variance, prior_week_cost_change")},
    {_TREND_COLUMNS}
FROM weeks
"""

LATEST_WEEK_SNAPSHOT = f"""
WITH {REPORT_CTES}
SELECT week_start, actual_units, planned_units, unit_variance,
    {cast_to_doubles("actual_cost, planned_cost, cost_variance")}, missing_cost_shipments,
    {cast_to_doubles("prior_week_actual_cost, prior_week_cost_change")}, {_TREND_COLUMNS}
FROM weeks ORDER BY week_start DESC LIMIT 1
"""

TOP_OPERATING_DRIVERS = f"""
WITH {REPORT_CTES}
SELECT row_number() OVER (ORDER BY {LARGEST_VARIANCE_FIRST}) AS variance_rank, {RANKED_COLUMNS}
FROM bridge WHERE missing_cost_shipments = 0 QUALIFY variance_rank <= 10
"""

REGIONAL_TOP_DRIVERS = f"""
WITH {REPORT_CTES}
SELECT
    row_number() OVER (PARTITION BY week_start, region ORDER BY {LARGEST_VARIANCE_FIRST}) AS variance_rank,
    {RANKED_COLUMNS}
FROM bridge QUALIFY variance_rank <= 10
"""

VARIANCE_CONCENTRATION = f"""
WITH {REPORT_CTES}
SELECT {LANE_WEEK_KEY}, {cast_to_doubles("total_variance")}, week_rank,
    {ratio("100 * total_variance", "overspend", 1)}::DOUBLE AS share_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY {LARGEST_VARIANCE_FIRST}) AS week_rank,
        sum(total_variance) OVER (PARTITION BY week_start) AS overspend
    FROM bridge WHERE total_variance > 0
)
"""

WEEKLY_VARIANCE_BY_DRIVER = f"""
WITH {REPORT_CTES}
SELECT week_start, driver_note, count(*) AS lane_weeks, {_VARIANCE_SUMS},
    sum(total_variance - coalesce(volume_variance + rate_variance, 0))::DOUBLE AS unsplit_variance
FROM bridge GROUP BY ALL
"""

VARIANCE_ROLLUP = f"""
WITH {REPORT_CTES}
SELECT period_type, date_trunc(period_type, week_start)::DATE AS period_start,
    ['lane', 'region', 'network'][grouping(region) + grouping(lane) + 1] AS level, region, lane,
    sum(planned_units)::BIGINT AS planned_units, sum(actual_units)::BIGINT AS actual_units,
    sum(planned_cost)::DOUBLE AS planned_cost, sum(actual_cost)::DOUBLE AS actual_cost,
    {_VARIANCE_SUMS}, sum(missing_cost_shipments)::BIGINT AS missing_cost_shipments,
    {ratio("100 * sum(total_variance)", "sum(planned_cost)", 1)}::DOUBLE AS cost_variance_pct,
    {ratio("sum(actual_cost)", "sum(actual_units)", 4)}::DOUBLE AS actual_cost_per_unit
FROM (SELECT *, unnest(['month', 'quarter']) AS period_type FROM bridge)
GROUP BY period_type, period_start, ROLLUP (region, lane)
"""

LANE_QUARTER_TO_DATE = f"""
WITH {REPORT_CTES},
quarters AS (SELECT *, date_trunc('quarter', week_start)::DATE AS quarter_start FROM bridge),
tracked AS (
    SELECT *,
        actual_cost - lag(actual_cost) OVER (PARTITION BY region, lane ORDER BY week_start)
            AS prior_week_cost_change,
        sum(actual_cost) OVER so_far AS qtd_actual_cost,
        sum(planned_cost) OVER so_far AS qtd_planned_cost,
        sum(total_variance) OVER so_far AS qtd_variance,
        (sum(missing_cost_shipments) OVER so_far)::BIGINT AS qtd_missing_cost_shipments,
        sum(planned_cost) OVER (PARTITION BY region, lane, quarter_start) AS quarter_budget
    FROM quarters WINDOW so_far AS (PARTITION BY region, lane, quarter_start ORDER BY week_start)
)
SELECT {LANE_WEEK_KEY}, {cast_to_doubles("actual_cost, prior_week_cost_change")}, quarter_start,
    {cast_to_doubles("qtd_actual_cost, qtd_planned_cost, qtd_variance")}, qtd_missing_cost_shipments,
    {cast_to_doubles("quarter_budget")},
    {ratio("100 * qtd_actual_cost", "quarter_budget", 1)}::DOUBLE AS budget_used_pct
FROM tracked
"""
