"""Streaming queries. Each processes all available input and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.plans.catalog import query
from laneledger.schemas import ACTUAL_COSTS, BASE_TABLES, BRIDGE, LATE_COSTS, SHIPMENTS
from laneledger.sources.tables import (
    read_ledger,
    read_table,
    read_changes_stream,
    read_lines_stream,
)
from laneledger.sources.warehouse import Warehouse
from laneledger.streaming import lane_weeks, overdue, postings


@query
def stream_shipment_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming shipment lines and update volume and service metrics per lane-week."""
    warehouse = Warehouse(spark, output_dir)
    lines = read_lines_stream(spark, data_dir, SHIPMENTS)
    lane_weeks.start_shipment_intake(warehouse, lines).awaitTermination()
    return lane_weeks.lane_week_totals(warehouse)


@query
def stream_variance_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the variance bridge as shipment, cost and plan lines arrive independently."""
    warehouse = Warehouse(spark, output_dir)
    feeds = {table: read_lines_stream(spark, data_dir, table) for table in BASE_TABLES}
    lane_weeks.start_variance_bridge(warehouse, feeds).awaitTermination()
    return warehouse.bridge().read().select(BRIDGE.names)


@query
def stream_overdue_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each shipment whose cost has not arrived within 14 days."""
    warehouse = Warehouse(spark, output_dir)
    feeds = (
        read_lines_stream(spark, data_dir, table) for table in (SHIPMENTS, ACTUAL_COSTS)
    )
    overdue.start_overdue_costs(warehouse, *feeds).awaitTermination()
    return overdue.overdue_costs(warehouse)


@query
def stream_late_cost_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late postings as they arrive, updating the costs, variance bridge and summary."""
    warehouse = Warehouse(spark, output_dir)
    feed = read_changes_stream(spark, data_dir, LATE_COSTS)
    ledger = read_ledger(spark, data_dir)
    postings.start_late_cost_refresh(warehouse, ledger, feed).awaitTermination()
    return warehouse.summary().read()


@query
def stream_reconciliation_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track invoices that fail reconciliation, clearing them as corrections arrive."""
    warehouse = Warehouse(spark, output_dir)
    feed = read_changes_stream(spark, data_dir, LATE_COSTS)
    costs = read_table(spark, data_dir, ACTUAL_COSTS)
    postings.start_reconciliation_issues(warehouse, costs, feed).awaitTermination()
    return postings.reconciliation_issues(warehouse).read()


@query
def stream_daily_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate late posting counts and amounts by day."""
    warehouse = Warehouse(spark, output_dir)
    feed = read_changes_stream(spark, data_dir, LATE_COSTS)
    postings.start_daily_postings(warehouse, feed).awaitTermination()
    return postings.daily_postings(warehouse).read()
