"""Data quality queries that check the loaded tables for completeness and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import audit, exposure, integrity
from laneledger.plans.catalog import query
from laneledger.schemas import ACTUAL_COSTS, SHIPMENTS, WEEKLY_PLAN
from laneledger.sources.tables import read_ledger, read_table


@query
def missing_cost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with no cost record, ordered by week and shipment ID."""
    return integrity.missing_cost_report(read_ledger(spark, data_dir).missing_costs)


@query
def cost_reconciliation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose component sum and total differ by over a cent, ordered by ID."""
    issues = integrity.cost_reconciliation_issues(
        read_table(spark, data_dir, ACTUAL_COSTS)
    )
    return integrity.reconciliation_report(issues)


@query
def table_constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and not-null, unique key and flag range violations for each base table."""
    return read_ledger(spark, data_dir).constraint_summary()


@query
def weekly_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize uncosted, unreconciled and unplanned shipments and unused plan rows by week."""
    ledger = read_ledger(spark, data_dir)
    return integrity.weekly_integrity_summary(ledger.detail, ledger.plan)


@query
def publish_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each week as ready to publish if every shipment has a cost record."""
    return integrity.publish_readiness(read_ledger(spark, data_dir).detail)


@query
def cost_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all booked cost into reported, unplanned and no-shipment buckets."""
    ledger = read_ledger(spark, data_dir)
    return integrity.cost_tie_out(ledger.shipments, ledger.costs, ledger.plan)


@query
def orphan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost records with no matching shipment."""
    ledger = read_ledger(spark, data_dir)
    return integrity.orphan_costs(ledger.shipments, ledger.costs)


@query
def match_orphan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match uncosted shipments to orphan cost records on normalized shipment ID."""
    ledger = read_ledger(spark, data_dir)
    return integrity.match_orphan_costs(ledger.shipments, ledger.costs)


@query
def unplanned_lane_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lane-weeks that have shipments but no plan row, with a reason code."""
    ledger = read_ledger(spark, data_dir)
    return integrity.unplanned_lane_weeks(ledger.shipped, ledger.plan)


@query
def misspelt_lane_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend excluded from the review only by a region or lane spelling mismatch."""
    ledger = read_ledger(spark, data_dir)
    return integrity.misspelt_lane_weeks(ledger.shipped, ledger.plan)


@query
def missing_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing cost per planned lane-week and flag favorable variances it would offset."""
    ledger = read_ledger(spark, data_dir)
    return exposure.missing_cost_exposure(ledger.plan, ledger.shipped)


@query
def accrued_cost_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize closed and accrued cost by week and region."""
    return exposure.accrued_cost_exposure(read_ledger(spark, data_dir).detail)


@query
def shipment_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that pass load validation but fail consistency checks."""
    return integrity.shipment_consistency_audit(read_table(spark, data_dir, SHIPMENTS))


@query
def plan_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan rows whose planned cost differs from planned units times the forecast rate."""
    return integrity.plan_rate_mismatches(read_table(spark, data_dir, WEEKLY_PLAN))


@query
def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose unit cost is an outlier relative to the lane and mode median."""
    ledger = read_ledger(spark, data_dir)
    return audit.unit_cost_outliers(ledger.shipments, ledger.costs)


@query
def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic audit sample of invoices using monetary unit sampling."""
    return audit.invoice_audit_sample(read_table(spark, data_dir, ACTUAL_COSTS))
