"""Queries for lane and carrier unit costs, rate variance drivers and rate forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.models import rate_index, sensitivity, trimmed_rates
from laneledger.operators import (
    capacity,
    carriers,
    exposure,
    planning,
    pressure,
    root_cause,
)
from laneledger.plans.catalog import query
from laneledger.schemas import LANE_CAPACITY
from laneledger.sources.tables import read_ledger, read_table


@query
def recurring_rate_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lanes with rate pressure in at least two weeks."""
    return pressure.recurring_rate_pressure(read_ledger(spark, data_dir).bridge)


@query
def rate_pressure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive weeks with rate pressure and flag those that are ongoing."""
    ledger = read_ledger(spark, data_dir)
    return pressure.rate_pressure_streaks(ledger.bridge, ledger.plan)


@query
def rate_pressure_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shipments by cost above plan rate per lane-week with rate pressure."""
    ledger = read_ledger(spark, data_dir)
    return pressure.rate_pressure_shipments(
        ledger.bridge, ledger.shipments, ledger.costs
    )


@query
def rate_pressure_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lane's rate pressure to carrier mix, charges, capacity, service and plan."""
    ledger = read_ledger(spark, data_dir)
    return root_cause.rate_pressure_root_cause(ledger.detail, ledger.plan)


@query
def volume_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lane-weeks with volume well above plan and an unfavorable rate variance."""
    return pressure.volume_pressure(read_ledger(spark, data_dir).bridge)


@query
def rate_variance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly rate variance by carrier, mode, site and on-time status."""
    ledger = read_ledger(spark, data_dir)
    return carriers.rate_variance_by_segment(ledger.costed, ledger.plan)


@query
def carrier_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each carrier's share of lane volume."""
    return carriers.carrier_mix_shift(read_ledger(spark, data_dir).detail)


@query
def carrier_mix_price_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lane's cost change from its prior week into volume, carrier mix and price."""
    return carriers.carrier_mix_price_bridge(read_ledger(spark, data_dir).costed)


@query
def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, unit cost, on-time rate and billing quality by month, carrier and mode."""
    return carriers.carrier_scorecard(read_ledger(spark, data_dir).detail)


@query
def carrier_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's rate index relative to other carriers on the same lanes and modes."""
    return rate_index.carrier_rate_index(read_ledger(spark, data_dir).costed)


@query
def cost_component_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each lane-week's cost into linehaul, fuel and accessorial charges."""
    return exposure.cost_component_breakdown(read_ledger(spark, data_dir).costed)


@query
def accessorials_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accessorial charges for late and on-time deliveries on each lane."""
    return exposure.accessorials_by_delay(read_ledger(spark, data_dir).costed)


@query
def plan_rate_reforecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reforecast each plan row's rate and budget from its lane's trailing four weeks."""
    ledger = read_ledger(spark, data_dir)
    return planning.plan_rate_reforecast(ledger.costed, ledger.plan)


@query
def trimmed_lane_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's baseline cost per unit, excluding outlier invoices."""
    ledger = read_ledger(spark, data_dir)
    return trimmed_rates.trimmed_lane_rates(ledger.shipments, ledger.costs)


@query
def rate_volume_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each lane's rate to volume deviations from plan."""
    return sensitivity.rate_volume_sensitivity(read_ledger(spark, data_dir).bridge)


@query
def lane_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point, if any, in each lane's weekly cost per unit."""
    return planning.lane_rate_shifts(read_ledger(spark, data_dir).actuals)


@query
def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lane-week volume to committed capacity and flag overruns from above-plan volume."""
    ledger = read_ledger(spark, data_dir)
    commitments = read_table(spark, data_dir, LANE_CAPACITY)
    return capacity.capacity_utilization(ledger.shipments, ledger.plan, commitments)
