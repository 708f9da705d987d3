"""Cost exposure from missing and accrued costs, and cost breakdowns by component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import percentage, sum_where, sum_columns
from laneledger.functions.labels import has_status
from laneledger.functions.measures import (
    cost_per_unit,
    plan_variance,
    cost_at_rate,
    rate_variance,
    reconciliation_difference,
)
from laneledger.operators.reports import lane_cost
from laneledger.schemas import COST_COMPONENTS, LANE_KEY, LANE_WEEK_KEY


def missing_cost_exposure(plan: DataFrame, actuals: DataFrame) -> DataFrame:
    """Estimate missing cost per planned lane-week and flag favorable variances it would offset.

    Uncosted units are priced at the lane-week's actual cost per unit, falling back to the plan rate.
    """
    has_actual_rate = F.col("costed_units") > 0
    has_plan_rate = F.col("planned_units") > 0
    uncosted_units = F.col("actual_units") - F.col("costed_units")
    basis = (
        F.when(has_actual_rate, "actual").when(has_plan_rate, "plan").otherwise("none")
    )
    estimate = F.when(
        has_actual_rate, cost_at_rate(uncosted_units, "actual_cost", "costed_units")
    ).when(has_plan_rate, cost_at_rate(uncosted_units, "planned_cost", "planned_units"))
    is_false_favorable = (F.col("total_variance") < 0) & (
        F.col("adjusted_variance") >= 0
    )
    return (
        plan.join(actuals.filter(F.col("missing_cost_shipments") > 0), LANE_WEEK_KEY)
        .select(
            *LANE_WEEK_KEY,
            "missing_cost_shipments",
            uncosted_units.alias("uncosted_units"),
            plan_variance("actual_cost", "planned_cost").alias("total_variance"),
            basis.alias("basis"),
            estimate.alias("estimated_cost"),
        )
        .withColumn(
            "adjusted_variance", F.col("total_variance") + F.col("estimated_cost")
        )
        .withColumn("false_favorable", is_false_favorable.eqNullSafe(True))
    )


def accrued_cost_exposure(detail: DataFrame) -> DataFrame:
    """Split actual cost into closed, accrued and other amounts by week and region."""
    is_accrued = has_status("invoice_status", "Accrued")
    totals = detail.groupBy("week_start", "region").agg(
        lane_cost(),
        sum_where(has_status("invoice_status", "Closed"), "total_cost").alias(
            "closed_cost"
        ),
        sum_where(is_accrued, "total_cost").alias("accrued_cost"),
        F.count_if(is_accrued).alias("accrued_shipments"),
        F.sum("missing_cost_flag").alias("missing_cost_shipments"),
    )
    return totals.select(
        "week_start",
        "region",
        "actual_cost",
        "closed_cost",
        "accrued_cost",
        (F.col("actual_cost") - F.col("closed_cost") - F.col("accrued_cost")).alias(
            "other_cost"
        ),
        "accrued_shipments",
        "missing_cost_shipments",
        percentage("accrued_cost", "actual_cost").alias("accrued_share_pct"),
    )


def cost_component_breakdown(costed_shipments: DataFrame) -> DataFrame:
    """Return total and per-unit linehaul, fuel and accessorial costs for each lane-week."""
    totals = costed_shipments.groupBy(LANE_WEEK_KEY).agg(
        F.count("*").alias("costed_shipments"),
        F.sum("units").alias("costed_units"),
        *sum_columns(*COST_COMPONENTS, "total_cost"),
    )
    return totals.withColumns(
        {
            "unreconciled_cost": reconciliation_difference(),
            "linehaul_per_unit": cost_per_unit("linehaul_cost", "costed_units"),
            "fuel_per_unit": cost_per_unit("fuel_surcharge", "costed_units"),
            "accessorial_per_unit": cost_per_unit("accessorial_cost", "costed_units"),
        }
    )


def accessorials_by_delay(costed_shipments: DataFrame) -> DataFrame:
    """Compare accessorial charges on late and on-time shipments for each lane.

    `delay_excess_cost` is the total charged on late shipments in excess of the on-time average.
    """
    is_late = F.col("on_time_flag") == 0
    is_charged = F.col("accessorial_cost") > 0
    conditions = {"late": is_late, "on_time": ~is_late}
    lane_totals = costed_shipments.groupBy(LANE_KEY).agg(
        *[
            F.count_if(cond).alias(f"{status}_shipments")
            for status, cond in conditions.items()
        ],
        *[
            sum_where(cond, "accessorial_cost").alias(f"{status}_accessorial_cost")
            for status, cond in conditions.items()
        ],
        *[
            percentage(F.count_if(cond & is_charged), F.count_if(cond)).alias(
                f"{status}_charged_pct"
            )
            for status, cond in conditions.items()
        ],
    )
    excess_cost = rate_variance(
        "late_shipments",
        "on_time_shipments",
        "late_accessorial_cost",
        "on_time_accessorial_cost",
    )
    return lane_totals.withColumn(
        "delay_excess_cost", F.when(F.col("late_shipments") > 0, excess_cost)
    )
