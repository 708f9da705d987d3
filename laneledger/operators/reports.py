"""Plan-versus-actual reports, from shipment-level detail up to the weekly business review.

    shipments + costs -> shipment_cost_detail -> lane_week_actuals
    plan + actuals    -> lane_week_plan_actual -> weekly_wbr_summary
                                               -> variance_bridge -> top_variance_drivers

The only shuffle of shipment-level data is the join on `shipment_id`, which is unique on both sides
and therefore not skewed. High-volume lanes are partially aggregated in each task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import measures
from laneledger.functions.exact import (
    absolute_value,
    coalesce_zero,
    percentage,
    safe_ratio,
    sum_columns,
)
from laneledger.functions.labels import driver_note
from laneledger.operators.frames import hint_sort_merge_join
from laneledger.operators.ordering import with_row_numbers, shuffle_and_sort, top_k
from laneledger.schemas import (
    ACTUAL_COSTS,
    BRIDGE,
    LANE_WEEK_KEY,
    SHIPMENTS,
    STORED_BRIDGE,
    SUMMARY,
)

TOP_DRIVERS = 10

# Metrics that default to zero for a planned lane-week without shipments. Its ratios stay null.
ADDITIVE_ACTUALS = [
    "shipment_count",
    "actual_units",
    "actual_cost",
    "on_time_shipments",
    "missing_cost_shipments",
]

# Output columns for three of the reports, in display order.
_ACTUALS_COLUMNS = [
    *LANE_WEEK_KEY,
    "shipment_count",
    "actual_units",
    "costed_units",
    "actual_cost",
    "on_time_shipments",
    "on_time_rate_pct",
    "avg_actual_transit_days",
    "missing_cost_shipments",
    "reported_cost_per_unit",
    "costed_cost_per_unit",
]
_PLAN_ACTUAL_COLUMNS = [
    *LANE_WEEK_KEY,
    "planned_units",
    "actual_units",
    "unit_variance",
    "planned_cost",
    "actual_cost",
    "cost_variance",
    "cost_variance_pct",
    "plan_cost_per_unit",
    "actual_cost_per_unit",
    "volume_variance",
    "rate_variance",
    "shipment_count",
    "on_time_shipments",
    "on_time_rate_pct",
    "avg_actual_transit_days",
    "missing_cost_shipments",
]
_RANKED_COLUMNS = [
    "variance_rank",
    *LANE_WEEK_KEY,
    "planned_units",
    "actual_units",
    "planned_cost",
    "actual_cost",
    "total_variance",
    "volume_variance",
    "rate_variance",
    "missing_cost_shipments",
]


def attach_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join shipments to costs. `cost_id` is null for shipments without a cost row."""
    renamed_costs = costs.select(ACTUAL_COSTS.columns).withColumnRenamed(
        "shipment_id", "cost_id"
    )
    return shipments.join(
        hint_sort_merge_join(renamed_costs),
        F.col("shipment_id") == F.col("cost_id"),
        "left",
    )


def costed_shipments(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Inner join shipments to costs, dropping shipments without a cost row."""
    return shipments.join(costs, "shipment_id")


def shipment_cost_detail(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row per shipment with its cost, cost per unit and missing-cost flag."""
    derived_cols = {
        "missing_cost_flag": measures.missing_cost_flag("cost_id"),
        "costed_units": measures.costed_units("cost_id", "units"),
        "shipment_cost_per_unit": measures.cost_per_unit("total_cost", "units"),
    }
    with_costs = attach_costs(shipments.select(SHIPMENTS.columns), costs)
    return with_costs.withColumns(derived_cols).drop("cost_id")


def lane_volume() -> list[Column]:
    """Return aggregate expressions for shipment count and total units."""
    return [F.count("*").alias("shipment_count"), F.sum("units").alias("actual_units")]


def lane_cost() -> Column:
    """Return the aggregate expression for actual cost, treating missing costs as 0."""
    return coalesce_zero(F.sum("total_cost")).alias("actual_cost")


def lane_service() -> list[Column]:
    """Return aggregate expressions for on-time shipment count and total transit days."""
    return [
        F.sum("on_time_flag").alias("on_time_shipments"),
        F.sum("actual_transit_days").alias("transit_days"),
    ]


def lane_cost_coverage() -> list[Column]:
    """Return aggregate expressions for costed units and the count of shipments missing a cost."""
    return [
        F.sum("costed_units").alias("costed_units"),
        F.sum("missing_cost_flag").alias("missing_cost_shipments"),
    ]


def service_ratios() -> dict[str, Column]:
    """Return on-time rate and mean transit time, both per shipment and not weighted by units."""
    return {
        "on_time_rate_pct": percentage("on_time_shipments", "shipment_count"),
        "avg_actual_transit_days": safe_ratio("transit_days", "shipment_count", 2),
    }


def lane_unit_costs() -> dict[str, Column]:
    """Return unit cost over all units (understated if costs are missing) and over costed units."""
    return {
        "reported_cost_per_unit": measures.cost_per_unit("actual_cost", "actual_units"),
        "costed_cost_per_unit": measures.cost_per_unit("actual_cost", "costed_units"),
    }


def lane_week_sums(detail: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Aggregate shipment detail into additive lane-week metrics for downstream reports."""
    return detail.groupBy(*LANE_WEEK_KEY, *extra_group_cols).agg(
        *lane_volume(), lane_cost(), *lane_service(), *lane_cost_coverage()
    )


def with_lane_ratios(totals: DataFrame) -> DataFrame:
    """Add service ratios and unit costs to `lane_week_sums` and select the report columns."""
    return totals.withColumns(service_ratios() | lane_unit_costs()).select(
        _ACTUALS_COLUMNS
    )


def lane_week_actuals(detail: DataFrame) -> DataFrame:
    """Return volume, cost, service and coverage per lane-week with shipments, planned or not."""
    return with_lane_ratios(lane_week_sums(detail))


def attach_actuals(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join the plan to actuals (null if nothing shipped), dropping unplanned actuals."""
    return plan.join(hint_sort_merge_join(actuals), LANE_WEEK_KEY, "left")


def zero_fill_actuals(plan_actual: DataFrame) -> DataFrame:
    """Fill null counts, units and cost with zero for plan rows without shipments."""
    additive_cols = [*ADDITIVE_ACTUALS, "costed_units"]
    return plan_actual.withColumns(
        {name: coalesce_zero(name) for name in additive_cols}
    )


def plan_comparison_columns() -> dict[str, Column]:
    """Return expressions comparing actual and planned unit and cost totals at any grain."""
    return {
        "unit_variance": measures.plan_variance("actual_units", "planned_units"),
        "cost_variance": measures.plan_variance("actual_cost", "planned_cost"),
        "cost_variance_pct": measures.cost_variance_pct("actual_cost", "planned_cost"),
        "plan_cost_per_unit": measures.cost_per_unit("planned_cost", "planned_units"),
        "actual_cost_per_unit": measures.cost_per_unit("actual_cost", "actual_units"),
    }


def with_variances(lane_weeks: DataFrame) -> DataFrame:
    """Derive variances, unit costs and the volume and rate effects from units and costs."""
    unit_cols = ("actual_units", "planned_units")
    return lane_weeks.withColumns(
        {
            **plan_comparison_columns(),
            "volume_variance": measures.volume_variance(*unit_cols, "planned_cost"),
            "rate_variance": measures.rate_variance(
                *unit_cols, "actual_cost", "planned_cost"
            ),
        }
    )


def lane_week_plan_actual(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row per planned lane-week, comparing planned and actual units and cost.

    The plan rate is planned cost divided by planned units; the planner's stated rate is not used.
    """
    plan_actual = zero_fill_actuals(attach_actuals(plan, actuals))
    return with_variances(plan_actual).select(_PLAN_ACTUAL_COLUMNS)


def weekly_totals(plan_actual: DataFrame) -> DataFrame:
    """Sum the additive metrics of planned lane-weeks by week."""
    return plan_actual.groupBy("week_start").agg(
        *sum_columns("planned_units", "planned_cost", *ADDITIVE_ACTUALS)
    )


def weekly_ratios(totals: DataFrame) -> DataFrame:
    """Add variances and ratios computed from weekly totals rather than averaged across lanes."""
    on_time_rate = percentage("on_time_shipments", "shipment_count")
    return totals.withColumns(
        {**plan_comparison_columns(), "on_time_rate_pct": on_time_rate}
    )


def with_prior_week(weeks: DataFrame) -> DataFrame:
    """Compare each week's cost with the previous available week, even across a gap.

    The window is unpartitioned because the input has only one row per week.
    """
    prior_cost = F.lag("actual_cost").over(Window.orderBy("week_start"))
    return weeks.withColumn("prior_week_actual_cost", prior_cost).withColumn(
        "prior_week_cost_change", F.col("actual_cost") - F.col("prior_week_actual_cost")
    )


def weekly_wbr_summary(plan_actual: DataFrame) -> DataFrame:
    """Build the weekly business review, comparing network totals with plan and the prior week."""
    return with_prior_week(weekly_ratios(weekly_totals(plan_actual))).select(
        SUMMARY.names
    )


def variance_bridge(plan_actual: DataFrame) -> DataFrame:
    """Return each planned lane-week's cost variance, split into volume and rate effects."""
    return plan_actual.withColumnRenamed("cost_variance", "total_variance").select(
        BRIDGE.names
    )


def build_stored_bridge(plan_actual: DataFrame) -> DataFrame:
    """Convert plan rows with actuals to a stored bridge, from which the summary can be rebuilt."""
    bridge = with_variances(plan_actual).withColumn(
        "total_variance", F.col("cost_variance")
    )
    return bridge.select(STORED_BRIDGE.names)


def largest_variance_first() -> list[Column | str]:
    """Return bridge sort keys: absolute variance descending, with deterministic tie-breakers."""
    return [absolute_value("total_variance").desc(), "week_start", "lane", "region"]


def variance_rank(bridge: DataFrame) -> DataFrame:
    """Rank all bridge rows by absolute variance using a distributed sort."""
    return with_row_numbers(
        shuffle_and_sort(bridge, *largest_variance_first()), "variance_rank"
    )


def label_drivers(ranked: DataFrame) -> DataFrame:
    """Select the report columns of ranked bridge rows and label each with its variance driver."""
    return ranked.select(*_RANKED_COLUMNS, driver_note().alias("driver_note"))


def top_variance_drivers(bridge: DataFrame, k: int = TOP_DRIVERS) -> DataFrame:
    """Return the `k` largest absolute variances of the whole period, ranked and labelled."""
    return label_drivers(top_k(bridge, largest_variance_first(), k, "variance_rank"))


def wbr_report(summary: DataFrame) -> DataFrame:
    """Sort the weekly summary by week."""
    return summary.orderBy("week_start")


def bridge_report(bridge: DataFrame, is_materialized: bool = False) -> DataFrame:
    """Sort the bridge by week, then by descending absolute variance.

    A bridge read from materialized aggregates is cheap to sample, so it skips the extra shuffle.
    """
    order_by = ("week_start", absolute_value("total_variance").desc(), "lane", "region")
    return (
        bridge.orderBy(*order_by)
        if is_materialized
        else shuffle_and_sort(bridge, *order_by)
    )


def drivers_report(drivers: DataFrame) -> DataFrame:
    """Sort the top variance drivers by rank."""
    return drivers.orderBy("variance_rank")
