"""Read-only extracts of intermediate report steps, for tracing a published metric to its inputs.

Extracts reuse the operators that build the reports, so their results are always consistent. Column
pruning ensures that Spark computes only the selected columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from laneledger.functions import exact, labels, measures
from laneledger.operators import integrity, reports
from laneledger.plans.catalog import query
from laneledger.schemas import LANE_WEEK_KEY
from laneledger.sources.tables import read_ledger

_UNITS = ("planned_units", "actual_units")
_COSTS = ("planned_cost", "actual_cost")


def _select_shipments(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_ledger(spark, data_dir).detail.select("shipment_id", *columns)


def _select_shipped_lane_weeks(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_ledger(spark, data_dir).actuals.select(*LANE_WEEK_KEY, *columns)


def _select_planned_lane_weeks(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_ledger(spark, data_dir).plan_actual.select(*LANE_WEEK_KEY, *columns)


def _select_weekly_summary(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_ledger(spark, data_dir).summary.select("week_start", *columns)


@query
def attach_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost and invoice status joined to each shipment."""
    return _select_shipments(spark, data_dir, "total_cost", "invoice_status")


@query
def without_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns for shipments with no matching cost record."""
    ledger = read_ledger(spark, data_dir)
    return integrity.without_costs(ledger.shipments, ledger.costs)


@query
def missing_cost_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-cost flag for each shipment."""
    return _select_shipments(spark, data_dir, "missing_cost_flag")


@query
def costed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and costed units for each shipment."""
    return _select_shipments(spark, data_dir, "units", "costed_units")


@query
def counted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's contribution to reported cost: its total cost, or 0 if missing."""
    return _select_shipments(
        spark, data_dir, exact.coalesce_zero("total_cost").alias("counted_cost")
    )


@query
def shipment_cost_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's cost per unit."""
    return _select_shipments(
        spark, data_dir, "units", "total_cost", "shipment_cost_per_unit"
    )


@query
def reconciliation_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost record's total minus the sum of its components."""
    difference = measures.reconciliation_difference().alias("difference")
    return read_ledger(spark, data_dir).costs.select("shipment_id", difference)


@query
def exceeds_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation differences that exceed the one-cent tolerance."""
    return read_ledger(spark, data_dir).reconciliation_issues.select(
        "shipment_id", "difference"
    )


@query
def lane_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment count and units for each lane-week."""
    return _select_shipped_lane_weeks(spark, data_dir, "shipment_count", "actual_units")


@query
def units_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average units per shipment for each lane-week."""
    avg_units = exact.safe_ratio("actual_units", "shipment_count", 2).alias(
        "units_per_shipment"
    )
    return _select_shipped_lane_weeks(spark, data_dir, avg_units)


@query
def lane_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked cost for each lane-week."""
    return _select_shipped_lane_weeks(spark, data_dir, "actual_cost")


@query
def lane_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time performance and average transit time for each lane-week."""
    service_columns = (
        "on_time_shipments",
        "on_time_rate_pct",
        "avg_actual_transit_days",
    )
    return _select_shipped_lane_weeks(spark, data_dir, *service_columns)


@query
def lane_cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return costed units and the uncosted shipment count for each lane-week."""
    return _select_shipped_lane_weeks(
        spark, data_dir, "costed_units", "missing_cost_shipments"
    )


@query
def lane_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per shipped unit and cost per costed unit for each lane-week."""
    return _select_shipped_lane_weeks(
        spark, data_dir, "reported_cost_per_unit", "costed_cost_per_unit"
    )


@query
def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the plan to actuals, leaving nulls for lane-weeks with no shipments."""
    ledger = read_ledger(spark, data_dir)
    return reports.attach_actuals(ledger.plan, ledger.actuals).select(
        *LANE_WEEK_KEY, *_UNITS, *_COSTS
    )


@query
def zero_fill_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported actuals per plan row, with zero sums and null ratios if nothing shipped."""
    return _select_planned_lane_weeks(
        spark, data_dir, *reports.ADDITIVE_ACTUALS, "on_time_rate_pct"
    )


@query
def plan_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's unit and cost variance."""
    return _select_planned_lane_weeks(spark, data_dir, "unit_variance", "cost_variance")


@query
def cost_variance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's cost variance as a percentage of planned cost."""
    return _select_planned_lane_weeks(spark, data_dir, *_COSTS, "cost_variance_pct")


@query
def cost_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's planned and actual cost per unit."""
    return _select_planned_lane_weeks(
        spark, data_dir, "plan_cost_per_unit", "actual_cost_per_unit"
    )


@query
def volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's volume variance and its input columns."""
    return _select_planned_lane_weeks(
        spark, data_dir, *_UNITS, "planned_cost", "volume_variance"
    )


@query
def rate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's rate variance and its input columns."""
    return _select_planned_lane_weeks(
        spark, data_dir, *_UNITS, *_COSTS, "rate_variance"
    )


@query
def driver_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance driver note for every plan row, not just the top variances."""
    return _select_planned_lane_weeks(
        spark, data_dir, labels.driver_note().alias("driver_note")
    )


@query
def variance_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute cost variance used to rank each plan row."""
    abs_variance = exact.absolute_value("cost_variance").alias("variance_magnitude")
    return _select_planned_lane_weeks(spark, data_dir, abs_variance)


@query
def whole_amount_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan row's cost variance rounded to a whole amount for presentation."""
    rounded_variance = exact.round_measure("cost_variance", 0).alias(
        "whole_amount_variance"
    )
    return _select_planned_lane_weeks(
        spark, data_dir, "cost_variance", rounded_variance
    )


@query
def variance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all plan rows by descending absolute variance."""
    variances = read_ledger(spark, data_dir).bridge.select(
        *LANE_WEEK_KEY, "total_variance"
    )
    return reports.variance_rank(variances)


@query
def largest_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten plan rows by absolute variance."""
    top_drivers = read_ledger(spark, data_dir).top_drivers
    return top_drivers.select(*LANE_WEEK_KEY, "total_variance", "variance_rank")


@query
def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals used to build the weekly summary."""
    return reports.weekly_totals(read_ledger(spark, data_dir).plan_actual)


@query
def weekly_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's cost variance percentage, unit costs and on-time rate."""
    unit_cost_columns = ("plan_cost_per_unit", "actual_cost_per_unit")
    return _select_weekly_summary(
        spark, data_dir, "cost_variance_pct", *unit_cost_columns, "on_time_rate_pct"
    )


@query
def prior_week_actual_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual cost for each week and for the previous planned week."""
    return _select_weekly_summary(
        spark, data_dir, "actual_cost", "prior_week_actual_cost"
    )


@query
def prior_week_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's change in actual cost from the previous planned week."""
    return _select_weekly_summary(
        spark, data_dir, "actual_cost", "prior_week_cost_change"
    )


@query
def wbr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly summary sorted for reporting, without exporting it."""
    return reports.wbr_report(read_ledger(spark, data_dir).summary)


@query
def bridge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance bridge sorted for reporting, without exporting it."""
    return reports.bridge_report(read_ledger(spark, data_dir).bridge)


@query
def drivers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top variance drivers sorted for reporting, without exporting them."""
    return reports.drivers_report(read_ledger(spark, data_dir).top_drivers)
