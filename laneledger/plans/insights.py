"""Weekly review insight queries: headline metrics, rankings, rollups and commentary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.jobs.review import export_commentary, export_follow_ups
from laneledger.operators import insights
from laneledger.plans.catalog import query
from laneledger.sources.tables import read_ledger
from laneledger.sources.warehouse import Warehouse


@query
def business_narrative(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate the weekly commentary, export it as Markdown, and return its sentences."""
    ledger = read_ledger(spark, data_dir).precomputed(with_missing_costs=True)
    return export_commentary(ledger, Warehouse(spark, output_dir).path("exports"))


@query
def review_follow_ups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the shipments to resolve, weeks to refresh and lanes to review, in priority order."""
    ledger = read_ledger(spark, data_dir).precomputed(with_missing_costs=True)
    return export_follow_ups(ledger, Warehouse(spark, output_dir).path("exports"))


@query
def peak_unfavorable_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week with the largest unfavorable cost variance."""
    return insights.peak_unfavorable_week(read_ledger(spark, data_dir).summary)


@query
def weekly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each week with its status against plan and its week-over-week cost direction."""
    return insights.weekly_cost_trend(read_ledger(spark, data_dir).summary)


@query
def latest_week_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for the latest planned week."""
    return insights.latest_week_snapshot(read_ledger(spark, data_dir).summary)


@query
def top_operating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest variances among lane-weeks with no missing costs."""
    return insights.top_operating_drivers(read_ledger(spark, data_dir).bridge)


@query
def regional_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest variances per region and week."""
    return insights.regional_top_drivers(read_ledger(spark, data_dir).bridge)


@query
def variance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unfavorable lane's weekly rank and share of that week's overspend."""
    return insights.variance_concentration(read_ledger(spark, data_dir).bridge)


@query
def weekly_variance_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each week's total variance to data quality, rate or volume."""
    return insights.weekly_variance_by_driver(read_ledger(spark, data_dir).bridge)


@query
def variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the variance bridge by month and quarter at lane, region and network level."""
    return insights.variance_rollup(read_ledger(spark, data_dir).bridge)


@query
def lane_quarter_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarter-to-date cost with the quarterly budget for each lane-week."""
    return insights.lane_quarter_to_date(read_ledger(spark, data_dir).bridge)
