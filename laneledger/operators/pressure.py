"""Rate pressure (unit cost above plan): affected lanes, duration and contributing shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import CENT, percentage, sum_columns
from laneledger.functions.labels import is_rate_pressure
from laneledger.functions.measures import (
    TIGHT_VOLUME_PCT,
    is_tight_volume,
    rate_variance,
)
from laneledger.operators.ordering import lane_window, top_k_per_group
from laneledger.operators.reports import attach_costs
from laneledger.operators.skew import join_lookup
from laneledger.schemas import LANE_KEY, LANE_WEEK_KEY


def filter_rate_pressure_weeks(bridge: DataFrame) -> DataFrame:
    """Return the bridge rows classified as rate pressure."""
    return bridge.filter(is_rate_pressure())


def _first_and_last_week() -> list[Column]:
    return [
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    ]


def recurring_rate_pressure(bridge: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return lanes with at least `min_weeks` rate-pressure weeks, not necessarily consecutive."""
    return (
        filter_rate_pressure_weeks(bridge)
        .groupBy(LANE_KEY)
        .agg(
            F.count("*").alias("pressure_weeks"),
            *_first_and_last_week(),
            *sum_columns("rate_variance"),
        )
        .filter(F.col("pressure_weeks") >= min_weeks)
    )


def rate_pressure_streaks(
    bridge: DataFrame, plan: DataFrame, min_weeks: int = 2
) -> DataFrame:
    """Return streaks of consecutive rate-pressure weeks (exactly seven days apart).

    A streak is ongoing if it ends in the last planned week. A lane has one bridge row per week
    regardless of shipment volume, so window partitions stay small.
    """
    week_window = lane_window().orderBy("week_start")
    is_consecutive = F.datediff(
        "week_start", F.lag("week_start").over(week_window)
    ).eqNullSafe(7)
    last_planned_week = plan.agg(F.max("week_start")).scalar()
    return (
        filter_rate_pressure_weeks(bridge)
        .withColumn("starts_streak", ~is_consecutive)
        .withColumn("streak", F.count_if("starts_streak").over(week_window))
        .groupBy(*LANE_KEY, "streak")
        .agg(
            *_first_and_last_week(),
            F.count("*").alias("streak_weeks"),
            *sum_columns("rate_variance"),
        )
        .filter(F.col("streak_weeks") >= min_weeks)
        .withColumn("ongoing", F.col("last_week") == last_planned_week)
        .drop("streak")
    )


def rate_pressure_shipments(
    bridge: DataFrame, shipments: DataFrame, costs: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` shipments by cost above the plan rate in each rate-pressure lane-week.

    Shipments are joined to lane-weeks before costs. This filters most of them out early, and the
    cost join redistributes a skewed lane-week across all tasks before each takes its local top `k`.
    """
    pressure_weeks = filter_rate_pressure_weeks(bridge).select(
        *LANE_WEEK_KEY, "planned_units", "planned_cost", "rate_variance"
    )
    excess_cost = rate_variance("units", "planned_units", "total_cost", "planned_cost")
    matched_shipments = join_lookup(shipments, pressure_weeks, LANE_WEEK_KEY)
    candidates = attach_costs(matched_shipments, costs).withColumn(
        "excess_cost", excess_cost
    )
    order_by = [F.desc("excess_cost"), "shipment_id"]
    shipment_cols = [
        "shipment_id",
        "carrier",
        "ship_mode",
        "units",
        "total_cost",
        "excess_cost",
    ]
    return (
        top_k_per_group(candidates, LANE_WEEK_KEY, order_by, k, "excess_rank")
        .filter(F.col("excess_cost") > 0)
        .select(*LANE_WEEK_KEY, "excess_rank", *shipment_cols, "rate_variance")
    )


def volume_pressure(
    bridge: DataFrame, threshold_pct: int = TIGHT_VOLUME_PCT
) -> DataFrame:
    """Return fully costed lane-weeks with both volume well above plan and a rate above plan."""
    planned_units = F.col("planned_units")
    planned_cost = F.col("planned_cost")
    scaled_actual_rate = F.col("actual_cost") * planned_units
    scaled_plan_rate = F.col("actual_units") * planned_cost
    has_positive_rounded_rate_variance = (
        scaled_actual_rate - scaled_plan_rate
    ) * 2 >= planned_units * CENT
    return bridge.filter(
        (F.col("missing_cost_shipments") == 0)
        & (planned_units > 0)
        & (planned_cost > 0)
        & is_tight_volume("actual_units", planned_units, threshold_pct)
        & has_positive_rounded_rate_variance
    ).select(
        *LANE_WEEK_KEY,
        "planned_units",
        "actual_units",
        percentage("unit_variance", planned_units).alias("volume_over_plan_pct"),
        percentage(scaled_actual_rate - scaled_plan_rate, scaled_plan_rate).alias(
            "rate_over_plan_pct"
        ),
        "volume_variance",
        "rate_variance",
    )
