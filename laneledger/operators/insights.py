"""Trends, rankings and rollups derived from the weekly summary and the variance bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import percentage, sum_columns
from laneledger.functions.labels import label_by_sign, driver_note
from laneledger.functions.measures import cost_per_unit
from laneledger.operators.levels import explode_calendar_periods, rollup_network_levels
from laneledger.operators.ordering import (
    with_row_numbers,
    lane_window,
    shuffle_and_sort,
    top_k_per_group,
)
from laneledger.operators.reports import (
    TOP_DRIVERS,
    label_drivers,
    largest_variance_first,
    top_variance_drivers,
)
from laneledger.schemas import LANE_KEY, LANE_WEEK_KEY

_VARIANCE_COLUMNS = ["total_variance", "volume_variance", "rate_variance"]


def peak_unfavorable_week(summary: DataFrame) -> DataFrame:
    """Return the week most over budget (earliest on ties), or no rows if none is over budget."""
    above_plan = summary.filter(F.col("cost_variance") > 0)
    return above_plan.orderBy(F.desc("cost_variance"), "week_start").limit(1)


def _with_trend(summary: DataFrame, *columns: str) -> DataFrame:
    return summary.select(
        "week_start",
        *columns,
        label_by_sign("cost_variance", "unfavorable", "favorable", "on plan").alias(
            "plan_status"
        ),
        label_by_sign("prior_week_cost_change", "increased", "declined", "flat").alias(
            "cost_direction"
        ),
    )


def weekly_cost_trend(summary: DataFrame) -> DataFrame:
    """Label each week with its plan status and week-over-week cost direction."""
    return _with_trend(
        summary,
        "actual_cost",
        "planned_cost",
        "cost_variance",
        "prior_week_cost_change",
    )


def latest_week_snapshot(summary: DataFrame) -> DataFrame:
    """Compare the latest planned week with its plan and with the prior week."""
    unit_columns = ["actual_units", "planned_units", "unit_variance"]
    cost_columns = [
        "actual_cost",
        "planned_cost",
        "cost_variance",
        "missing_cost_shipments",
    ]
    latest = summary.orderBy(F.desc("week_start")).limit(1)
    return _with_trend(
        latest,
        *unit_columns,
        *cost_columns,
        "prior_week_actual_cost",
        "prior_week_cost_change",
    )


def top_operating_drivers(bridge: DataFrame, k: int = TOP_DRIVERS) -> DataFrame:
    """Return the `k` largest variances among lane-weeks with no missing costs."""
    return top_variance_drivers(bridge.filter(F.col("missing_cost_shipments") == 0), k)


def regional_top_drivers(bridge: DataFrame, k: int = TOP_DRIVERS) -> DataFrame:
    """Return the `k` largest variances for each week and region."""
    group_keys = ["week_start", "region"]
    return label_drivers(
        top_k_per_group(
            bridge, group_keys, largest_variance_first(), k, "variance_rank"
        )
    )


def variance_concentration(bridge: DataFrame) -> DataFrame:
    """Rank unfavorable lanes within each week and compute their share of the week's overspend.

    The number of lanes per week is unbounded, so ranking uses a single distributed sort instead of
    a window partitioned by week. The broadcast table has only one row per week.
    """
    above_plan = bridge.filter(F.col("total_variance") > 0).select(
        *LANE_WEEK_KEY, "total_variance"
    )
    numbered = with_row_numbers(
        shuffle_and_sort(
            above_plan, "week_start", F.desc("total_variance"), "lane", "region"
        ),
        "position",
    )
    weekly_stats = numbered.groupBy("week_start").agg(
        F.min("position").alias("first_position"),
        F.sum("total_variance").alias("overspend"),
    )
    return numbered.join(F.broadcast(weekly_stats), "week_start").select(
        *above_plan.columns,
        (F.col("position") - F.col("first_position") + 1).alias("week_rank"),
        percentage("total_variance", "overspend").alias("share_pct"),
    )


def weekly_variance_by_driver(bridge: DataFrame) -> DataFrame:
    """Aggregate variances by week and driver note.

    `unsplit_variance` contains rounding differences and the variance of rows with no planned units.
    """
    total, volume, rate = map(F.col, _VARIANCE_COLUMNS)
    return (
        bridge.groupBy("week_start", driver_note().alias("driver_note"))
        .agg(F.count("*").alias("lane_weeks"), *sum_columns(*_VARIANCE_COLUMNS))
        .withColumn("unsplit_variance", total - volume - rate)
    )


def variance_rollup(bridge: DataFrame) -> DataFrame:
    """Roll up the bridge by month and quarter at the lane, region and network levels.

    Pre-aggregating by lane-month cuts the input to the six grouping sets by about a factor of four.
    """
    base_measures = ["planned_units", "actual_units", "planned_cost", "actual_cost"]
    measures = [*base_measures, *_VARIANCE_COLUMNS, "missing_cost_shipments"]
    monthly_totals = bridge.groupBy(
        F.trunc("week_start", "month").alias("month"), *LANE_KEY
    ).agg(*sum_columns(*measures))
    periods = monthly_totals.select(
        "*", explode_calendar_periods("month", ["month", "quarter"])
    )
    return rollup_network_levels(
        periods, ["period_type", "period_start"], sum_columns(*measures)
    ).withColumns(
        {
            "cost_variance_pct": percentage("total_variance", "planned_cost"),
            "actual_cost_per_unit": cost_per_unit("actual_cost", "actual_units"),
        }
    )


def lane_quarter_to_date(bridge: DataFrame) -> DataFrame:
    """Return quarter-to-date totals, budget usage and change from the prior plan row per lane-week.

    A lane has one bridge row per week regardless of volume, so window partitions stay small.
    """
    weekly_window = lane_window().orderBy("week_start")
    quarter_window = lane_window("quarter_start")
    qtd_window = quarter_window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cost = F.col("actual_cost")
    return (
        bridge.withColumn("quarter_start", F.trunc("week_start", "quarter"))
        .withColumn("prior_week_cost_change", cost - F.lag(cost).over(weekly_window))
        .select(
            *LANE_WEEK_KEY,
            "actual_cost",
            "prior_week_cost_change",
            "quarter_start",
            F.sum("actual_cost").over(qtd_window).alias("qtd_actual_cost"),
            F.sum("planned_cost").over(qtd_window).alias("qtd_planned_cost"),
            F.sum("total_variance").over(qtd_window).alias("qtd_variance"),
            F.sum("missing_cost_shipments")
            .over(qtd_window)
            .alias("qtd_missing_cost_shipments"),
            F.sum("planned_cost").over(quarter_window).alias("quarter_budget"),
        )
        .withColumn("budget_used_pct", percentage("qtd_actual_cost", "quarter_budget"))
    )
