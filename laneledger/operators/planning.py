"""Plan accuracy metrics and proposed rates for the next forecast cycle.

Everything here works at lane-week grain. A lane has one row per week regardless of shipment volume,
so window partitions by lane stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import (
    UNIT_COST_PLACES,
    absolute_value,
    coalesce_zero,
    sum_columns,
)
from laneledger.functions.measures import cost_per_unit, plan_variance, cost_at_rate
from laneledger.operators.changes import filter_complete_entries, get_latest_entries
from laneledger.operators.ordering import lane_window
from laneledger.operators.skew import join_lookup
from laneledger.schemas import LANE_KEY, LANE_WEEK_KEY, PLAN_REVISIONS


def plan_rate_reforecast(
    costed_shipments: DataFrame, plan: DataFrame, trailing_days: int = 28
) -> DataFrame:
    """Propose a rate and a budget for each plan row from its lane's trailing costs.

    The history includes unplanned weeks. A lane without recent volume falls back to its plan.
    """
    actuals = costed_shipments.groupBy(LANE_WEEK_KEY).agg(
        *sum_columns("units", "total_cost")
    )
    trailing_window = (
        lane_window()
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-trailing_days, -1)
    )
    plan_with_history = (
        plan.unionByName(actuals, allowMissingColumns=True)
        .select(
            *LANE_WEEK_KEY,
            "planned_units",
            "planned_cost",
            coalesce_zero(F.sum("units").over(trailing_window)).alias("trailing_units"),
            coalesce_zero(F.sum("total_cost").over(trailing_window)).alias(
                "trailing_cost"
            ),
        )
        .filter(F.col("planned_units").isNotNull())
    )

    def choose_by_basis(from_history: Column, from_plan: Column) -> Column:
        return F.when(F.col("trailing_units") > 0, from_history).otherwise(from_plan)

    return plan_with_history.withColumns(
        {
            "basis": choose_by_basis(F.lit("history"), F.lit("plan")),
            "proposed_cost_per_unit": choose_by_basis(
                cost_per_unit("trailing_cost", "trailing_units"),
                cost_per_unit("planned_cost", "planned_units"),
            ),
            "proposed_cost": choose_by_basis(
                cost_at_rate("planned_units", "trailing_cost", "trailing_units"),
                F.col("planned_cost"),
            ),
        }
    ).withColumn("cost_adjustment", F.col("proposed_cost") - F.col("planned_cost"))


def forecast_cycle_accuracy(bridge: DataFrame, revisions: DataFrame) -> DataFrame:
    """Sum the absolute errors of revisions and of the original plan, by region and lead weeks.

    Includes only fully costed lane-weeks and revisions issued before the week start.
    """
    lead_days = F.datediff("week_start", F.to_date("issued_at"))
    forecasts = (
        filter_complete_entries(revisions, PLAN_REVISIONS)
        .filter(lead_days > 0)
        .distinct()
        .select(
            *LANE_WEEK_KEY,
            F.ceil(lead_days / 7).alias("lead_weeks"),
            F.col("planned_units").alias("revised_units"),
            F.col("planned_cost").alias("revised_cost"),
        )
    )

    def sum_abs_error(forecast_col: str, actual_col: str) -> Column:
        return F.sum(absolute_value(F.col(forecast_col) - F.col(actual_col)))

    return (
        join_lookup(
            forecasts,
            bridge.filter(F.col("missing_cost_shipments") == 0),
            LANE_WEEK_KEY,
        )
        .groupBy("region", "lead_weeks")
        .agg(
            F.count("*").alias("revision_count"),
            *sum_columns("actual_units", "actual_cost"),
            sum_abs_error("revised_units", "actual_units").alias("revised_unit_error"),
            sum_abs_error("revised_cost", "actual_cost").alias("revised_cost_error"),
            sum_abs_error("planned_units", "actual_units").alias("plan_unit_error"),
            sum_abs_error("planned_cost", "actual_cost").alias("plan_cost_error"),
        )
    )


def weekly_forecast_walk(plan_actual: DataFrame, revisions: DataFrame) -> DataFrame:
    """Split each week's cost variance into budget-to-forecast and forecast-to-actual components.

    A lane-week's forecast is its latest revision before the week start, falling back to its budget.
    """
    advance_revisions = revisions.filter(F.to_date("issued_at") < F.col("week_start"))
    latest_revisions = get_latest_entries(advance_revisions, PLAN_REVISIONS).select(
        *LANE_WEEK_KEY, F.col("planned_cost").alias("revised_cost")
    )
    weekly_totals = (
        plan_actual.join(latest_revisions, LANE_WEEK_KEY, "left")
        .withColumn("forecast_cost", F.coalesce("revised_cost", "planned_cost"))
        .groupBy("week_start")
        .agg(
            F.count("revised_cost").alias("revised_lane_weeks"),
            *sum_columns(
                "missing_cost_shipments", "planned_cost", "forecast_cost", "actual_cost"
            ),
        )
    )
    return weekly_totals.withColumns(
        {
            "foreseen_variance": plan_variance("forecast_cost", "planned_cost"),
            "unforeseen_variance": plan_variance("actual_cost", "forecast_cost"),
        }
    )


def with_plan_ratios(df: DataFrame) -> DataFrame:
    """Add `volume_ratio` and `rate_ratio`, the unrounded actual-to-plan unit and unit cost ratios.

    Keeps only rows with positive planned units, planned cost and actual units. Each ratio is a
    single division of whole numbers, so equal ratios produce the same double.
    """
    actual_units = F.col("actual_units")
    planned_units = F.col("planned_units")
    scaled_actual_rate = (F.col("actual_cost") * planned_units * 100).cast("double")
    scaled_plan_rate = (F.col("planned_cost") * actual_units * 100).cast("double")
    comparable = df.filter(
        (planned_units > 0) & (F.col("planned_cost") > 0) & (actual_units > 0)
    )
    return comparable.withColumns(
        {
            "volume_ratio": actual_units / planned_units,
            "rate_ratio": scaled_actual_rate / scaled_plan_rate,
        }
    )


def lane_rate_shifts(
    actuals: DataFrame, min_segment_weeks: int = 4, max_residual_share: float = 0.75
) -> DataFrame:
    """Return the change point in weekly unit cost for each lane that has one.

    Every split into two segments of at least `min_segment_weeks` is scored using running sums. The
    best split is reported if it leaves less than `max_residual_share` of the variation unexplained.
    """
    week_window = lane_window().orderBy("week_start")
    preceding_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate = F.col("costed_cost_per_unit")
    num_weeks = F.col("weeks")
    total = F.col("total")
    weeks_before, weeks_after, total_before = map(
        F.col, ("weeks_before", "weeks_after", "total_before")
    )

    def squared_deviation(rate_sum: Column, count: Column | int) -> Column:
        """Return (num_weeks * (rate_sum - count * mean rate)) squared. The deviation is computed
        exactly and scaled to a whole number first, so equally good splits get equal scores.
        """
        deviation = (
            (rate_sum * num_weeks - total * count) * 10**UNIT_COST_PLACES
        ).cast("double")
        return deviation * deviation

    splits = (
        actuals.filter(F.col("costed_units") > 0)
        .withColumns(
            {
                "weeks": F.count("*").over(full_window),
                "total": F.sum(rate).over(full_window),
                "weeks_before": F.count("*").over(preceding_window),
                "total_before": F.sum(rate).over(preceding_window),
            }
        )
        .withColumn("weeks_after", num_weeks - weeks_before)
        .withColumn(
            "variation", F.sum(squared_deviation(rate, 1)).over(full_window) / num_weeks
        )
        .filter(F.least(weeks_before, weeks_after) >= min_segment_weeks)
        .withColumn(
            "explained",
            F.try_divide(
                squared_deviation(total_before, weeks_before),
                weeks_before * weeks_after,
            ),
        )
        .filter(F.col("explained") > F.col("variation") * (1 - max_residual_share))
    )
    rank_window = lane_window().orderBy(F.desc("explained"), "week_start")
    best_splits = splits.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") == 1
    )
    return best_splits.select(
        *LANE_KEY,
        F.col("week_start").alias("shift_week"),
        weeks_before,
        weeks_after,
        (total_before.cast("double") / weeks_before).alias("rate_before"),
        ((total - total_before).cast("double") / weeks_after).alias("rate_after"),
    )
