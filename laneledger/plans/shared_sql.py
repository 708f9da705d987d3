"""Shared SQL for the DuckDB cross-checks: exact division, report CTEs and raw line validation.

The SQL favors simplicity over scalability and deliberately shares no logic with the Spark code
it validates.
"""

from __future__ import annotations

LANE_WEEK_KEY = "week_start, region, lane"
RECONCILIATION_DIFF = (
    "(total_cost::DECIMAL(38, 2) - linehaul_cost - fuel_surcharge - accessorial_cost)"
)
AMOUNT_COLUMNS = "linehaul_cost, fuel_surcharge, accessorial_cost, total_cost"
COSTED_SHIPMENTS = "shipments JOIN actual_costs USING (shipment_id)"
ALL_SHIPMENTS = "shipments LEFT JOIN actual_costs USING (shipment_id)"
LARGEST_VARIANCE_FIRST = "abs(total_variance) DESC, week_start, lane, region"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build exact rounded division in 128-bit integers, as DuckDB divides decimals as doubles."""
    n = f"((({numerator})::DECIMAL(38, 2) * 100)::HUGEINT * {10**scale})"
    d = f"nullif((({denominator})::DECIMAL(38, 2) * 100)::HUGEINT, 0)"
    quotient = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"(({quotient})::DECIMAL(38, 0) * {10**-scale:.{scale}f})"


def cast_to_doubles(columns: str) -> str:
    """Build a select list that casts the comma-separated columns to DOUBLE."""
    return ", ".join(
        f"{name}::DOUBLE AS {name}" for name in map(str.strip, columns.split(","))
    )


def total(expr: str, condition: str = "true") -> str:
    """Build a conditional sum expression that defaults to 0 when no rows match."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)"


def build_report_ctes(
    shipments: str = "shipments", costs: str = "actual_costs", plan: str = "weekly_plan"
) -> str:
    """Build the `shipped`, `bridge` and `weeks` CTEs from the three given tables."""
    plan_comparison_columns = f"""
        actual_units - planned_units AS unit_variance,
        actual_cost - planned_cost AS cost_variance,
        {ratio("100 * (actual_cost - planned_cost)", "planned_cost", 1)} AS cost_variance_pct,
        {ratio("planned_cost", "planned_units", 4)} AS plan_cost_per_unit,
        {ratio("actual_cost", "actual_units", 4)} AS actual_cost_per_unit,
        {ratio("100 * on_time_shipments", "shipment_count", 1)} AS on_time_rate_pct"""
    actual_aggs = f"""
        count(shipment_id) AS shipment_count,
        {total("units")}::BIGINT AS actual_units,
        {total("units", "total_cost IS NOT NULL")}::BIGINT AS costed_units,
        {total("total_cost")} AS actual_cost,
        {total("on_time_flag")}::BIGINT AS on_time_shipments,
        {ratio("sum(actual_transit_days)", "count(shipment_id)", 2)} AS avg_actual_transit_days,
        count(shipment_id) - count(total_cost) AS missing_cost_shipments"""
    flex_budget_numerator = "planned_cost::DECIMAL(38, 2) * actual_units"
    return f"""
    billed AS (FROM {shipments} LEFT JOIN {costs} USING (shipment_id)),
    shipped AS (
        SELECT *,
            {ratio("100 * on_time_shipments", "shipment_count", 1)} AS on_time_rate_pct,
            {ratio("actual_cost", "actual_units", 4)} AS reported_cost_per_unit,
            {ratio("actual_cost", "costed_units", 4)} AS costed_cost_per_unit
        FROM (SELECT {LANE_WEEK_KEY}, {actual_aggs} FROM billed GROUP BY ALL)
    ),
    planned AS (
        SELECT {LANE_WEEK_KEY}, planned_units, planned_cost::DECIMAL(38, 2) AS planned_cost, {actual_aggs}
        FROM {plan} LEFT JOIN billed USING ({LANE_WEEK_KEY}) GROUP BY ALL
    ),
    effects AS (
        SELECT *, {plan_comparison_columns}, actual_cost - planned_cost AS total_variance,
            {ratio(f"{flex_budget_numerator} - planned_cost * planned_units", "planned_units", 2)}
                AS volume_variance,
            {ratio(f"actual_cost * planned_units - {flex_budget_numerator}", "planned_units", 2)}
                AS rate_variance
        FROM planned
    ),
    bridge AS (
        SELECT *,
            if(missing_cost_shipments > 0, 'Data quality: missing cost record',
                if(rate_variance <> 0 AND abs(volume_variance) <= abs(rate_variance),
                    if(rate_variance > 0, 'Rate pressure', 'Rate favorability'),
                    if(volume_variance > 0, 'Volume above plan', 'Volume below plan')
                )
            ) AS driver_note
        FROM effects
    ),
    weeks AS (
        SELECT *, {plan_comparison_columns},
            lag(actual_cost) OVER (ORDER BY week_start) AS prior_week_actual_cost,
            actual_cost - prior_week_actual_cost AS prior_week_cost_change
        FROM (
            SELECT week_start, sum(COLUMNS('_cost$')),
                sum(COLUMNS('_(units|count|shipments)$'))::BIGINT
            FROM planned GROUP BY ALL
        )
    )"""


REPORT_CTES = build_report_ctes()

SUMMARY_COLUMNS = f"""
    week_start, actual_units, planned_units, unit_variance,
    {cast_to_doubles("actual_cost, planned_cost, cost_variance, cost_variance_pct")},
    {cast_to_doubles("actual_cost_per_unit, plan_cost_per_unit")},
    shipment_count, {cast_to_doubles("on_time_rate_pct")}, missing_cost_shipments,
    {cast_to_doubles("prior_week_actual_cost, prior_week_cost_change")}"""

BRIDGE_COLUMNS = f"""
    {LANE_WEEK_KEY}, planned_units, actual_units, unit_variance,
    {cast_to_doubles("planned_cost, actual_cost, total_variance, plan_cost_per_unit")},
    {cast_to_doubles("actual_cost_per_unit, volume_variance, rate_variance")}, missing_cost_shipments"""

RANKED_COLUMNS = f"""
    {LANE_WEEK_KEY}, planned_units, actual_units,
    {cast_to_doubles("planned_cost, actual_cost, total_variance, volume_variance, rate_variance")},
    missing_cost_shipments, driver_note"""

POSTING_CTES = f"""
    postings AS (
        SELECT DISTINCT * EXCLUDE (remark) FROM late_costs
        WHERE COLUMNS(* EXCLUDE (remark)) IS NOT NULL
    ),
    winners AS (
        FROM postings QUALIFY row_number()
            OVER (PARTITION BY shipment_id ORDER BY posted_at DESC, posting_id DESC) = 1
    ),
    merged_costs AS (
        SELECT shipment_id, {AMOUNT_COLUMNS}, invoice_status, posting_id FROM winners
        UNION ALL BY NAME
        FROM actual_costs ANTI JOIN winners USING (shipment_id)
    )"""

# Maps each table to (source feed, number of key fields, name:type field specs).
FEEDS = {
    "shipments": (
        "shipment_csv",
        1,
        "shipment_id:VARCHAR week_start:DATE region:VARCHAR lane:VARCHAR origin_fc:VARCHAR "
        "destination_fc:VARCHAR carrier:VARCHAR ship_mode:VARCHAR units:BIGINT "
        "planned_transit_days:BIGINT actual_transit_days:BIGINT on_time_flag:INTEGER",
    ),
    "actual_costs": (
        "cost_csv",
        1,
        "shipment_id:VARCHAR linehaul_cost:DECIMAL(18,2) fuel_surcharge:DECIMAL(18,2) "
        "accessorial_cost:DECIMAL(18,2) total_cost:DECIMAL(18,2) invoice_status:VARCHAR",
    ),
    "weekly_plan": (
        "plan_csv",
        3,
        "week_start:DATE region:VARCHAR lane:VARCHAR planned_units:BIGINT "
        "planned_cost:DECIMAL(18,2) forecast_cost_per_unit:DECIMAL(18,4)",
    ),
}


def _parse_field_specs(table: str) -> list[tuple[int, str, str]]:
    field_specs = (field.split(":") for field in FEEDS[table][2].split())
    return [(pos, name, dtype) for pos, (name, dtype) in enumerate(field_specs, 1)]


def _loaded_table_cte(table: str) -> str:
    cast_columns = ", ".join(
        f"try_cast(f[{pos}] AS {dtype}) AS {name}"
        for pos, name, dtype in _parse_field_specs(table)
    )
    return f"""loaded_{table} AS (
        SELECT {cast_columns}, received_at FROM verdicts WHERE table_name = '{table}' AND reason IS NULL
    )"""


_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {len(_parse_field_specs(table))} AS width, {key_count} AS keys, * FROM {feed}"
    for table, (feed, key_count, _) in FEEDS.items()
)
_FIELD_LAYOUT = ", ".join(
    str((table, *field)) for table in FEEDS for field in _parse_field_specs(table)
)

INTAKE_CTES = f"""
    all_lines AS ({_ALL_LINES}),
    data_lines AS (
        SELECT *, string_split(raw_line, ',') AS f, array_to_string(f[:keys], ',') AS record_key,
            coalesce(len(f) = width, false) AS whole
        FROM all_lines WHERE line_no <> 1
    ),
    layout (table_name, place, column_name, kind) AS (VALUES {_FIELD_LAYOUT}),
    fields AS (
        SELECT table_name, line_id, file_name, record_key, column_name, f[place] AS field_value,
            CASE
                WHEN field_value = '' THEN 'missing_value'
                WHEN kind = 'VARCHAR' THEN NULL
                WHEN kind = 'DATE' THEN if(
                    field_value SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
                    AND try_cast(field_value AS DATE) >= DATE '0001-01-01', NULL, 'bad_type')
                WHEN field_value NOT SIMILAR TO '-?[0-9]{{1,12}}([.][0-9]+)?' THEN 'bad_type'
                WHEN kind NOT LIKE 'DECIMAL%' AND contains(field_value, '.') THEN 'bad_type'
                WHEN kind = 'INTEGER' AND try_cast(field_value AS BIGINT) NOT IN (0, 1)
                    THEN 'bad_flag'
            END AS problem
        FROM data_lines JOIN layout USING (table_name) WHERE whole
    ),
    faults AS (
        SELECT *,
            CASE
                WHEN NOT whole THEN 'field_count'
                WHEN list_contains(problems, 'missing_value') THEN 'missing_value'
                WHEN list_contains(problems, 'bad_type') THEN 'bad_type'
                WHEN list_contains(problems, 'bad_flag') THEN 'bad_flag'
            END AS fault
        FROM data_lines LEFT JOIN (
            SELECT table_name, line_id, list(problem) AS problems FROM fields GROUP BY ALL
        ) USING (table_name, line_id)
    ),
    verdicts AS (
        SELECT *, coalesce(fault, if(
            row_number() OVER (PARTITION BY table_name, record_key, fault ORDER BY line_id) > 1,
            'duplicate_key', NULL)) AS reason
        FROM faults
    ),
    {", ".join(map(_loaded_table_cte, FEEDS))}"""

LOADED_REPORT_CTES = f"""
    {INTAKE_CTES}, {build_report_ctes("loaded_shipments", "loaded_actual_costs", "loaded_weekly_plan")}"""
