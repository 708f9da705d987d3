"""Carrier mix, cost and performance metrics.

The week-on-week comparisons first aggregate shipments to one row per lane, week and carrier. Each
lane's window partition then has at most weeks * carriers rows, regardless of its shipment count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laneledger.functions.exact import (
    coalesce_zero,
    percentage,
    safe_ratio,
    sum_columns,
)
from laneledger.functions.measures import (
    cost_per_unit,
    exceeds_tolerance,
    cost_at_rate,
    reconciliation_difference,
)
from laneledger.operators.ordering import lane_window
from laneledger.operators.reports import lane_cost, lane_volume
from laneledger.schemas import LANE_WEEK_KEY

SEGMENT_DIMENSIONS = (
    "carrier",
    "ship_mode",
    "origin_fc",
    "destination_fc",
    "on_time_flag",
)


def _aggregate_carrier_weeks(shipments: DataFrame, *measures: str) -> DataFrame:
    """Sum `measures` by lane-week and carrier over shipments with positive units.

    `prior_week` is the lane's previous week with such shipments. The result is partitioned by
    lane, so later windows and aggregations within a lane need no further shuffle.
    """
    by_day = lane_window().orderBy(F.unix_date("week_start"))
    earlier_weeks = by_day.rangeBetween(Window.unboundedPreceding, -1)
    return (
        shipments.filter(F.col("units") > 0)
        .groupBy(*LANE_WEEK_KEY, "carrier")
        .agg(*sum_columns(*measures))
        .withColumn("prior_week", F.max("week_start").over(earlier_weeks))
    )


def _lane_carrier_window() -> WindowSpec:
    return lane_window("carrier").orderBy("week_start")


def _prior_week_value(column: str) -> Column:
    """Return the carrier's value in the lane's prior week, or null if it did not ship that week."""
    shipped_prior_week = F.lag("week_start").over(_lane_carrier_window()) == F.col(
        "prior_week"
    )
    return F.when(shipped_prior_week, F.lag(column).over(_lane_carrier_window()))


def _compute_carrier_shares(detail: DataFrame) -> DataFrame:
    """Compute each carrier's weekly `share_pct` of lane units, and add the lane's `next_week`."""
    latest_first = lane_window().orderBy(-F.unix_date("week_start"))
    same_week = latest_first.rangeBetween(0, 0)
    later_weeks = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    carrier_weeks = _aggregate_carrier_weeks(
        detail, "units", "costed_units", "total_cost"
    ).withColumns(
        {
            "lane_units": F.sum("units").over(same_week),
            "next_week": F.min("week_start").over(later_weeks),
        }
    )
    return carrier_weeks.withColumn("share_pct", percentage("units", "lane_units"))


def carrier_mix_shift(detail: DataFrame) -> DataFrame:
    """Report each carrier's lane-week share, its change since the prior week, and its unit cost.

    A carrier that exits a lane gets an extra row with zero units in the lane's next week.
    """
    has_prior_week = F.col("prior_week").isNotNull()
    is_retained = (
        F.lead("week_start").over(_lane_carrier_window()).eqNullSafe(F.col("next_week"))
    )
    shares = _compute_carrier_shares(detail).withColumns(
        {
            "prior_share_pct": F.when(
                has_prior_week, coalesce_zero(_prior_week_value("share_pct"))
            ),
            "appearances": F.when(is_retained, F.lit(["shipped"])).otherwise(
                F.lit(["shipped", "gone"])
            ),
            "cost_per_unit": cost_per_unit("total_cost", "costed_units"),
        }
    )
    exit_values = {
        "week_start": F.col("next_week"),
        "prior_week": F.col("week_start"),
        "units": 0,
        "share_pct": 0,
        "prior_share_pct": F.col("share_pct"),
        "cost_per_unit": None,
    }
    is_exit = F.col("appearance") == "gone"
    share_changes = shares.withColumn(
        "appearance", F.explode("appearances")
    ).withColumns(
        {
            name: F.when(is_exit, value).otherwise(F.col(name))
            for name, value in exit_values.items()
        }
    )
    return share_changes.select(
        *LANE_WEEK_KEY,
        "carrier",
        "prior_week",
        "units",
        "share_pct",
        "prior_share_pct",
        (F.col("share_pct") - F.col("prior_share_pct")).alias("share_change"),
        "cost_per_unit",
    )


def carrier_mix_price_bridge(costed: DataFrame) -> DataFrame:
    """Split a lane's change in cost since its prior week into volume, carrier mix and price.

    This week's units are priced twice: at the lane's prior rate, and at each carrier's own prior
    rate. A carrier that is new to the lane is priced at its actual cost, so it counts as mix.
    """
    cost_at_carrier_rate = cost_at_rate(
        "units", "carrier_prior_cost", "carrier_prior_units"
    )
    lane_weeks = (
        _aggregate_carrier_weeks(costed, "units", "total_cost")
        .withColumns(
            {
                "carrier_prior_cost": _prior_week_value("total_cost"),
                "carrier_prior_units": _prior_week_value("units"),
            }
        )
        .groupBy(*LANE_WEEK_KEY, "prior_week")
        .agg(
            *sum_columns("units"),
            lane_cost(),
            F.sum(F.coalesce(cost_at_carrier_rate, "total_cost")).alias(
                "at_carrier_rates"
            ),
        )
    )
    by_week = lane_window().orderBy("week_start")
    comparison = (
        lane_weeks.withColumns(
            {
                "prior_cost": F.lag("actual_cost").over(by_week),
                "prior_units": F.lag("units").over(by_week),
            }
        )
        .filter(F.col("prior_week").isNotNull())
        .withColumn("at_lane_rate", cost_at_rate("units", "prior_cost", "prior_units"))
    )
    return comparison.select(
        *LANE_WEEK_KEY,
        "prior_week",
        "prior_cost",
        "actual_cost",
        (F.col("at_lane_rate") - F.col("prior_cost")).alias("volume_effect"),
        (F.col("at_carrier_rates") - F.col("at_lane_rate")).alias("mix_effect"),
        (F.col("actual_cost") - F.col("at_carrier_rates")).alias("price_effect"),
    )


def carrier_scorecard(detail: DataFrame) -> DataFrame:
    """Summarize volume, unit cost, timeliness and billing quality by month, carrier and mode."""
    shipment_count = F.count("*")
    delay = F.greatest(
        F.col("actual_transit_days") - F.col("planned_transit_days"), F.lit(0)
    )
    month = F.trunc("week_start", "month").alias("month_start")
    return detail.groupBy(month, "carrier", "ship_mode").agg(
        *lane_volume(),
        lane_cost(),
        cost_per_unit(F.sum("total_cost"), F.sum("costed_units")).alias(
            "costed_cost_per_unit"
        ),
        percentage(F.sum("on_time_flag"), shipment_count).alias("on_time_rate_pct"),
        safe_ratio(F.sum(delay), shipment_count, 2).alias("avg_delay_days"),
        F.sum("missing_cost_flag").alias("missing_cost_shipments"),
        F.count_if(exceeds_tolerance(reconciliation_difference())).alias(
            "unreconciled_shipments"
        ),
    )


def rate_variance_by_segment(costed: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute weekly rate variance by carrier, mode, site and on-time status in a single pass.

    Both sides of the plan join come directly from a shuffle, so Spark can split a skewed lane-week.
    """
    id_columns = ["week_start", "units", "total_cost", "cost_at_plan_rate"]
    return (
        costed.join(plan.filter(F.col("planned_units") != 0), LANE_WEEK_KEY)
        .withColumn(
            "cost_at_plan_rate", cost_at_rate("units", "planned_cost", "planned_units")
        )
        .withColumn("on_time_flag", F.col("on_time_flag").cast("string"))
        .unpivot(id_columns, SEGMENT_DIMENSIONS, "dimension", "segment")
        .groupBy("week_start", "dimension", "segment")
        .agg(*lane_volume(), lane_cost(), *sum_columns("cost_at_plan_rate"))
        .withColumn("rate_variance", F.col("actual_cost") - F.col("cost_at_plan_rate"))
    )
