"""Weekly volume forecasts for each planned lane, based on its shipment history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import coalesce_zero, sum_columns
from laneledger.operators.frames import collect_distinct_weeks
from laneledger.runtime import materialize
from laneledger.schemas import LANE_KEY, LANE_WEEK_KEY

# Exponential decay factor: each week's weight relative to the following week.
DECAY = 0.8

# Seasonal factors come from the same weeks a year earlier and are clamped to these bounds.
_YEAR_DAYS = 364
_SEASONAL_FACTOR_BOUNDS = (0.5, 2.0)


def lane_volume_forecast(
    shipments: DataFrame, plan: DataFrame, weeks_ahead: int = 4
) -> DataFrame:
    """Forecast units from the latest week with both plan and shipment data, and add a backtest.

    The backtest starts `weeks_ahead` weeks earlier, so that it ends in the latest week, and its rows
    include the actual units. A forecast is the lane's exponentially weighted mean up to the origin,
    times a network-wide seasonal factor from the same weeks of the previous year. The plan selects
    the lanes to forecast; its volumes are not used.
    """
    history = materialize(shipments.groupBy(LANE_WEEK_KEY).agg(*sum_columns("units")))
    latest = max(
        set(collect_distinct_weeks(history)) & set(collect_distinct_weeks(plan)),
        default=None,
    )
    latest_week = F.lit(latest).cast("date")
    origins = F.array_compact(
        F.array(F.date_sub(latest_week, 7 * weeks_ahead), latest_week)
    )
    forecast_weeks = F.array(
        *[F.date_add("origin_week", 7 * step) for step in range(1, weeks_ahead + 1)]
    )

    def explode_origins(df: DataFrame) -> DataFrame:
        return df.withColumn("origin_week", F.explode(origins))

    last_year = history.groupBy(
        F.date_add("week_start", _YEAR_DAYS).alias("week_start")
    ).agg(*sum_columns("units"))
    min_factor, max_factor = map(F.lit, _SEASONAL_FACTOR_BOUNDS)
    seasonal_factors = (
        _compute_smoothed_levels(explode_origins(last_year), [])
        .filter(F.col("level") > 0)
        .withColumn("week_start", F.explode(forecast_weeks))
        .join(last_year, "week_start")
        .withColumn(
            "season",
            F.greatest(
                min_factor, F.least(max_factor, F.col("units") / F.col("level"))
            ),
        )
        .select("week_start", "season")
    )
    backtest_actuals = history.filter(F.col("week_start") > F.array_min(origins))
    forecast = F.greatest(coalesce_zero("level"), F.lit(0.0)) * F.coalesce(
        "season", F.lit(1.0)
    )
    return (
        explode_origins(plan.select(LANE_KEY).distinct())
        .join(
            _compute_smoothed_levels(explode_origins(history), LANE_KEY),
            [*LANE_KEY, "origin_week"],
            "left",
        )
        .withColumn("week_start", F.explode(forecast_weeks))
        .join(F.broadcast(seasonal_factors), "week_start", "left")
        .join(backtest_actuals, LANE_WEEK_KEY, "left")
        .select(
            *LANE_KEY,
            "week_start",
            "origin_week",
            F.when(F.col("week_start") <= latest_week, coalesce_zero("units")).alias(
                "actual_units"
            ),
            forecast.alias("forecast_units"),
        )
    )


def _compute_smoothed_levels(
    weekly_units: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Compute weighted mean units up to each origin. Missing weeks after the first count as 0."""
    age_weeks = F.round(F.datediff("origin_week", "week_start") / 7)
    total_weight = (1 - F.pow(DECAY, F.max(age_weeks) + 1)) / (1 - DECAY)
    return (
        weekly_units.filter(F.col("week_start") <= F.col("origin_week"))
        .groupBy(*group_columns, "origin_week")
        .agg(
            (F.sum(F.col("units") * F.pow(DECAY, age_weeks)) / total_weight).alias(
                "level"
            )
        )
    )
