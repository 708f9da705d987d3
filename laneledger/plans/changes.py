"""Queries that apply late cost postings and plan revisions and report their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.functions.exact import coalesce_zero
from laneledger.jobs import merging, publishing, refreshing
from laneledger.operators import history, outlook, planning, restatement
from laneledger.plans.catalog import query
from laneledger.schemas import (
    ACTUAL_COSTS,
    LATE_COSTS,
    PLAN_REVISIONS,
    WEEKLY_PLAN,
    ChangeFeed,
)
from laneledger.sources.tables import read_ledger, read_table
from laneledger.sources.warehouse import Warehouse


def _merge_feed(
    feed: ChangeFeed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed({feed.target: read_table(spark, data_dir, feed.target)})
    merging.merge_entries(warehouse, feed, read_table(spark, data_dir, feed))
    return merging.read_merged_table(warehouse, feed)


@query
def merge_late_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late postings into a stored copy of the costs and return the merged table."""
    merged = _merge_feed(LATE_COSTS, spark, data_dir, output_dir)
    return merged.select(*ACTUAL_COSTS.columns, "posting_id", "merge_action")


@query
def merge_plan_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into a stored copy of the plan and return it with planned cost changes."""
    cost_change = (F.col("planned_cost") - coalesce_zero("original_amount")).alias(
        "planned_cost_change"
    )
    merged = _merge_feed(PLAN_REVISIONS, spark, data_dir, output_dir)
    return merged.select(
        *WEEKLY_PLAN.columns, "revision_id", "merge_action", cost_change
    )


@query
def refresh_affected_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite only the weeks affected by late costs and return the updated summary."""
    ledger = read_ledger(spark, data_dir)
    postings = read_table(spark, data_dir, LATE_COSTS)
    return refreshing.refresh_affected_weeks(
        Warehouse(spark, output_dir), ledger, postings
    )


@query
def publish_ready_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish fully costed weeks, then release held weeks that late costs complete."""
    ledger = read_ledger(spark, data_dir)
    postings = read_table(spark, data_dir, LATE_COSTS)
    return publishing.publish_and_release(
        Warehouse(spark, output_dir), ledger, postings
    )


@query
def cost_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every cost version with its validity interval (SCD Type 2)."""
    costs, postings = (
        read_table(spark, data_dir, table) for table in (ACTUAL_COSTS, LATE_COSTS)
    )
    versions = history.cost_version_history(costs, postings)
    key = ["shipment_id", "version"]
    history_table = Warehouse(spark, output_dir).table(
        "cost_history", versions.schema, key
    )
    return history_table.replace(versions)


@query
def late_cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and variance before and after late postings for each affected lane-week."""
    ledger = read_ledger(spark, data_dir)
    postings = read_table(spark, data_dir, LATE_COSTS)
    return restatement.late_cost_restatement(ledger.detail, ledger.plan, postings)


@query
def weekly_variance_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's cost and variance as of one to sixteen weeks after its start."""
    ledger = read_ledger(spark, data_dir)
    postings = read_table(spark, data_dir, LATE_COSTS)
    return restatement.weekly_variance_as_known(ledger.detail, ledger.plan, postings)


@query
def accrual_true_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accruals with their closing invoices by week and carrier."""
    ledger = read_ledger(spark, data_dir)
    postings = read_table(spark, data_dir, LATE_COSTS)
    return restatement.accrual_true_up(ledger.shipments, ledger.costs, postings)


@query
def missing_cost_resolution_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of resolved missing costs and their resolution lag per carrier."""
    ledger = read_ledger(spark, data_dir)
    postings = read_table(spark, data_dir, LATE_COSTS)
    return restatement.missing_cost_resolution_lag(
        ledger.shipments, ledger.costs, postings
    )


@query
def forecast_cycle_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast error of revisions and the original plan by region and lead time."""
    revisions = read_table(spark, data_dir, PLAN_REVISIONS)
    return planning.forecast_cycle_accuracy(
        read_ledger(spark, data_dir).bridge, revisions
    )


@query
def weekly_forecast_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each week's variance into the amount forecast by plan revisions and the remainder."""
    revisions = read_table(spark, data_dir, PLAN_REVISIONS)
    return planning.weekly_forecast_walk(
        read_ledger(spark, data_dir).planned, revisions
    )


@query
def quarter_end_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's projected quarterly cost with its budget as of each weekly review."""
    ledger = read_ledger(spark, data_dir)
    revisions = read_table(spark, data_dir, PLAN_REVISIONS)
    return outlook.quarter_end_outlook(ledger.planned, ledger.plan, revisions)
