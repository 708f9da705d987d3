"""Sketch, sampling and ML queries. These have no SQL cross-checks; tests measure their error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.models import lateness, segments, shipment_cost, volume_forecast
from laneledger.operators import estimates
from laneledger.plans.catalog import query
from laneledger.schemas import SHIPMENTS, WEEKLY_PLAN
from laneledger.sources.tables import read_ledger, read_table


@query
def approx_unit_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of unit cost at lane, region and network level."""
    return estimates.approx_unit_cost_percentiles(read_ledger(spark, data_dir).costed)


@query
def approx_active_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's distinct lane count by week, month and quarter."""
    return estimates.approx_active_lanes(read_table(spark, data_dir, SHIPMENTS))


@query
def flash_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly booked cost and its standard error from a 10% sample of shipments."""
    ledger = read_ledger(spark, data_dir)
    return estimates.flash_cost_estimate(ledger.shipments, ledger.costs)


@query
def missing_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict costs for uncosted shipments and for a test set of recent costed shipments."""
    ledger = read_ledger(spark, data_dir)
    return shipment_cost.missing_cost_model(ledger.shipments, ledger.costs)


@query
def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late delivery probability for recent shipments, training on earlier ones."""
    return lateness.late_delivery_risk(read_table(spark, data_dir, SHIPMENTS))


@query
def lane_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per planned lane for the next four weeks and backtest on the last four."""
    shipments, plan = (
        read_table(spark, data_dir, table) for table in (SHIPMENTS, WEEKLY_PLAN)
    )
    return volume_forecast.lane_volume_forecast(shipments, plan)


@query
def lane_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lanes into four segments by volume, rate and service."""
    return segments.lane_segments(read_ledger(spark, data_dir).planned)
