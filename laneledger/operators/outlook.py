"""Quarter-end cost projections by region, as of each weekly review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import sum_columns
from laneledger.functions.measures import plan_variance
from laneledger.operators.changes import filter_complete_entries, version_order
from laneledger.schemas import LANE_WEEK_KEY, PLAN_REVISIONS

# A weekly review includes revisions issued up to this many days after the week start.
REVIEW_DAY = 6


def quarter_end_outlook(
    plan_actual: DataFrame, plan: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return quarter-to-date cost plus the remaining weeks' forecast, per planned week and region.

    A lane-week's forecast is its latest revision as of the review, falling back to its budget. To
    avoid joining every review to every later lane-week, each revision becomes a delta with an
    effective date and an expiry date. The deltas are then accumulated by day within each quarter.
    """
    weeks = plan_actual.withColumns({"day": F.col("week_start"), "plan_rows": F.lit(1)})
    metric_cols = ["plan_rows", "planned_cost", "actual_cost", "missing_cost_shipments"]
    daily_totals = (
        weeks.select("week_start", "region", "day", *metric_cols)
        .unionByName(_forecast_changes(plan, revisions), allowMissingColumns=True)
        .groupBy(
            "region", F.trunc("week_start", "quarter").alias("quarter_start"), "day"
        )
        .agg(*sum_columns(*metric_cols, "cost_change", "revised"))
    )
    qtd_window = Window.partitionBy("region", "quarter_start").orderBy("day")
    quarter_window = qtd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("planned_cost").over(quarter_window)
    qtd_cost = F.sum("actual_cost").over(qtd_window)
    remaining_cost = budget + F.sum(F.col("cost_change") - F.col("planned_cost")).over(
        qtd_window
    )
    outlook = daily_totals.select(
        "plan_rows",
        F.col("day").alias("week_start"),
        "region",
        "quarter_start",
        budget.alias("quarter_budget"),
        qtd_cost.alias("qtd_actual_cost"),
        F.sum("missing_cost_shipments")
        .over(qtd_window)
        .alias("qtd_missing_cost_shipments"),
        remaining_cost.alias("remaining_cost"),
        F.sum("revised").over(qtd_window).alias("revised_lane_weeks"),
        (qtd_cost + remaining_cost).alias("outlook_cost"),
        plan_variance(qtd_cost + remaining_cost, budget).alias("outlook_variance"),
    )
    return outlook.filter(F.col("plan_rows") > 0).drop("plan_rows")


def _forecast_changes(plan: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return deltas to forecast cost and revised lane-week count for reviews on or after `day`.

    Only the latest revision per lane-week and day is kept, which bounds the window partition size.
    """
    first_review = F.date_sub(F.to_date("issued_at"), REVIEW_DAY).alias("first_review")
    daily_forecasts = (
        filter_complete_entries(revisions, PLAN_REVISIONS)
        .groupBy(*LANE_WEEK_KEY, first_review)
        .agg(F.max_by("planned_cost", version_order(PLAN_REVISIONS)).alias("forecast"))
        .filter(F.col("first_review") < F.col("week_start"))
    )
    prev_forecast = F.lag("forecast").over(
        Window.partitionBy(*LANE_WEEK_KEY).orderBy("first_review")
    )
    forecast_history = daily_forecasts.withColumn("previous", prev_forecast).join(
        plan, LANE_WEEK_KEY
    )
    cost_delta = F.col("forecast") - F.coalesce("previous", "planned_cost")
    is_first_revision = F.col("previous").isNull().cast("int")
    events = [
        F.struct(
            F.col(date_col).alias("day"),
            (cost_delta * sign).alias("cost_change"),
            (is_first_revision * sign).alias("revised"),
        )
        for date_col, sign in (("first_review", 1), ("week_start", -1))
    ]
    return forecast_history.select("week_start", "region", F.inline(F.array(*events)))
