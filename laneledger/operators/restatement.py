"""Restatement of previously reported metrics for late-arriving and corrected cost postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import absolute_value, coalesce_zero, sum_columns
from laneledger.functions.labels import has_status
from laneledger.functions.measures import plan_variance, rate_variance
from laneledger.operators.changes import (
    filter_complete_entries,
    get_latest_entries,
    version_order,
)
from laneledger.operators.integrity import without_costs
from laneledger.operators.reports import plan_comparison_columns, with_prior_week
from laneledger.schemas import LANE_WEEK_KEY, LATE_COSTS

# Days after the week start at which to snapshot the week's reported cost.
REPORTING_AGES = (7, 14, 28, 56, 112)


def late_cost_restatement(
    detail: DataFrame, plan: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return before and after metrics for the planned lane-weeks affected by postings.

    Both states are summed in one pass, and all three inputs are joined on the same partitioning.
    """
    latest_postings = get_latest_entries(postings, LATE_COSTS).select(
        "shipment_id", F.col("total_cost").alias("posted_cost")
    )
    cost_by_state = {
        "before": F.col("total_cost"),
        "after": F.coalesce("posted_cost", "total_cost"),
    }
    affected_lane_weeks = (
        detail.join(latest_postings, "shipment_id", "left")
        .groupBy(LANE_WEEK_KEY)
        .agg(
            F.count("posted_cost").alias("restated_shipments"),
            F.sum("units").alias("actual_units"),
            *[
                coalesce_zero(F.sum(cost)).alias(f"cost_{state}")
                for state, cost in cost_by_state.items()
            ],
            *[
                F.count_if(cost.isNull()).alias(f"gaps_{state}")
                for state, cost in cost_by_state.items()
            ],
        )
        .filter(F.col("restated_shipments") > 0)
    )

    def build_metrics(state: str) -> dict[str, Column]:
        cost = F.col(f"cost_{state}")
        return {
            "actual_cost": cost,
            "total_variance": plan_variance(cost, "planned_cost"),
            "rate_variance": rate_variance(
                "actual_units", "planned_units", cost, "planned_cost"
            ),
            "missing_cost_shipments": F.col(f"gaps_{state}"),
        }

    metrics_by_state = {state: build_metrics(state) for state in cost_by_state}
    metric_cols = [
        metrics_by_state[state][name].alias(f"{name}_{state}")
        for name in metrics_by_state["before"]
        for state in cost_by_state
    ]
    return plan.join(affected_lane_weeks, LANE_WEEK_KEY).select(
        *LANE_WEEK_KEY, "restated_shipments", *metric_cols
    )


def restate_lane_weeks(
    lane_weeks: DataFrame, shipments: DataFrame, changed_costs: DataFrame
) -> DataFrame:
    """Apply deltas from newly merged costs to `lane_weeks` and return only the affected rows.

    Each row of `changed_costs` has a `replaced_amount`, which is null if the cost was missing. The
    update is incremental: a lane-week's other shipments are not re-aggregated.
    """
    deltas = (
        changed_costs.join(
            shipments.select("shipment_id", *LANE_WEEK_KEY), "shipment_id"
        )
        .groupBy(LANE_WEEK_KEY)
        .agg(
            F.sum(F.col("total_cost") - coalesce_zero("replaced_amount")).alias(
                "added_cost"
            ),
            F.count_if(F.col("replaced_amount").isNull()).alias("resolved"),
        )
    )
    return _apply_cost_deltas(lane_weeks.join(deltas, LANE_WEEK_KEY))


def restate_summary(summary: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the full weekly summary with the deltas from `restate_lane_weeks` applied."""
    deltas = restated.groupBy("week_start").agg(*sum_columns("added_cost", "resolved"))
    updated_summary = _apply_cost_deltas(
        summary.join(deltas, "week_start", "left")
    ).withColumns(plan_comparison_columns())
    return with_prior_week(updated_summary).select(summary.columns)


def _apply_cost_deltas(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "actual_cost": F.col("actual_cost") + coalesce_zero("added_cost"),
            "missing_cost_shipments": F.col("missing_cost_shipments")
            - coalesce_zero("resolved"),
        }
    )


def _daily_closing_costs(postings: DataFrame) -> DataFrame:
    """Return the latest posting per shipment and day, with the date it was superseded.

    This leaves at most one row per shipment per calendar day, however often it was corrected.
    """
    shipment_window = Window.partitionBy("shipment_id").orderBy("posted_on")
    return (
        filter_complete_entries(postings, LATE_COSTS)
        .groupBy("shipment_id", F.to_date("posted_at").alias("posted_on"))
        .agg(F.max_by("total_cost", version_order(LATE_COSTS)).alias("posted_cost"))
        .withColumns(
            {
                "superseded_on": F.lead("posted_on").over(shipment_window),
                "is_first": F.row_number().over(shipment_window) == 1,
            }
        )
    )


def weekly_variance_as_known(
    detail: DataFrame,
    plan: DataFrame,
    postings: DataFrame,
    ages: Sequence[int] = REPORTING_AGES,
) -> DataFrame:
    """Return each planned week's point-in-time cost and variance, `ages` days after its start.

    Each shipment is joined to all of its daily postings. Exactly one of those rows applies at any
    cutoff, so all ages are aggregated in one pass.
    """
    posted_on = F.col("posted_on")
    agg_exprs = {}
    for age in ages:
        cutoff = F.date_add("week_start", age)
        is_effective = (posted_on < cutoff) & (
            F.coalesce("superseded_on", cutoff) >= cutoff
        )
        uses_original_cost = posted_on.isNull() | (
            F.col("is_first") & (posted_on >= cutoff)
        )
        cost = F.when(is_effective, F.col("posted_cost")).when(
            uses_original_cost, F.col("total_cost")
        )
        agg_exprs[f"cost_{age}"] = F.sum(cost)
        agg_exprs[f"missing_{age}"] = F.count_if(
            uses_original_cost & F.col("total_cost").isNull()
        )
    lane_weeks = (
        detail.join(_daily_closing_costs(postings), "shipment_id", "left")
        .groupBy(LANE_WEEK_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    weekly_totals = (
        plan.join(lane_weeks, LANE_WEEK_KEY, "left")
        .groupBy("week_start")
        .agg(*sum_columns("planned_cost", *agg_exprs))
    )
    snapshots = [
        F.struct(
            F.lit(age).alias("age_days"),
            F.col(f"cost_{age}").alias("actual_cost"),
            plan_variance(f"cost_{age}", "planned_cost").alias("cost_variance"),
            F.col(f"missing_{age}").alias("missing_cost_shipments"),
        )
        for age in ages
    ]
    return weekly_totals.select("week_start", F.inline(F.array(*snapshots)))


def accrual_true_up(
    shipments: DataFrame, costs: DataFrame, postings: DataFrame
) -> DataFrame:
    """Sum the differences between closed invoices and their accrued costs, by week and carrier."""
    accrued_costs = costs.filter(has_status("invoice_status", "Accrued")).select(
        "shipment_id", F.col("total_cost").alias("accrued_cost")
    )
    closed_costs = (
        get_latest_entries(postings, LATE_COSTS)
        .filter(has_status("invoice_status", "Closed"))
        .select("shipment_id", F.col("total_cost").alias("closed_cost"))
    )
    return (
        accrued_costs.join(closed_costs, "shipment_id")
        .join(shipments, "shipment_id")
        .withColumn("true_up", F.col("closed_cost") - F.col("accrued_cost"))
        .groupBy("week_start", "carrier")
        .agg(
            F.count("*").alias("shipment_count"),
            *sum_columns("accrued_cost", "closed_cost", "true_up"),
            F.sum(absolute_value("true_up")).alias("absolute_true_up"),
        )
    )


def missing_cost_resolution_lag(
    shipments: DataFrame, costs: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the count of missing costs resolved by a posting and their lag in days, per carrier.

    Percentiles are exact. They come from a histogram with one bucket per day of lag, whose size is
    bounded by the date range.
    """
    first_postings = (
        filter_complete_entries(postings, LATE_COSTS)
        .groupBy("shipment_id")
        .agg(F.min(F.to_date("posted_at")).alias("resolved_on"))
    )
    lag_days = F.col("lag_days")
    carrier_window = Window.partitionBy("carrier")
    histogram = (
        without_costs(shipments, costs)
        .join(first_postings, "shipment_id", "left")
        .groupBy(
            "carrier",
            F.datediff("resolved_on", "week_start").cast("long").alias("lag_days"),
        )
        .agg(
            F.count("*").alias("missing_shipments"),
            F.count("resolved_on").alias("resolved_shipments"),
            F.min("week_start").alias("oldest_week"),
        )
        .withColumns(
            {
                "open_shipments": F.col("missing_shipments")
                - F.col("resolved_shipments"),
                "resolved_so_far": F.sum("resolved_shipments").over(
                    carrier_window.orderBy(lag_days)
                ),
                "resolved_in_all": F.sum("resolved_shipments").over(carrier_window),
            }
        )
    )

    def lag_percentile(percentile: int) -> Column:
        reaches_percentile = (
            F.col("resolved_so_far") * 100 >= F.col("resolved_in_all") * percentile
        )
        return F.min(F.when(reaches_percentile, lag_days))

    return histogram.groupBy("carrier").agg(
        *sum_columns("missing_shipments", "resolved_shipments", "open_shipments"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(90).alias("p90_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
        F.min(F.when(lag_days.isNull(), F.col("oldest_week"))).alias(
            "oldest_open_week"
        ),
    )
