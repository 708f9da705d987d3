"""Queries that ingest raw CSV lines and report validation failures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laneledger.jobs import loading
from laneledger.operators import intake
from laneledger.operators.frames import union_all
from laneledger.plans.catalog import query
from laneledger.schemas import ACTUAL_COSTS, SHIPMENTS, WEEKLY_PLAN, Table
from laneledger.sources.tables import read_deliveries, read_ledger, read_lines
from laneledger.sources.warehouse import Warehouse


def _load(
    table: Table, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    lines = read_lines(spark, data_dir, table)
    return loading.load_table(Warehouse(spark, output_dir), table, lines)


def _check_all_feeds(
    check: Callable[[DataFrame, Table], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    deliveries = read_deliveries(spark, data_dir)
    return union_all(check(lines, table) for table, lines in deliveries.items())


@query
def load_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the shipments table with the accepted shipment lines."""
    return _load(SHIPMENTS, spark, data_dir, output_dir)


@query
def load_actual_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the actual costs table with the accepted cost lines."""
    return _load(ACTUAL_COSTS, spark, data_dir, output_dir)


@query
def load_weekly_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the weekly plan table with the accepted plan lines."""
    return _load(WEEKLY_PLAN, spark, data_dir, output_dir)


@query
def append_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append new files to base table copies and return line counts by outcome."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(read_ledger(spark, data_dir).tables)
    return loading.append_deliveries(warehouse, read_deliveries(spark, data_dir))


@query
def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected raw lines with their rejection reasons for the sender to review."""
    return loading.quarantine_lines(
        Warehouse(spark, output_dir), read_deliveries(spark, data_dir)
    )


@query
def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every empty required field in the input lines."""
    return _check_all_feeds(intake.empty_fields, spark, data_dir)


@query
def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate key in the input lines with its distinct version count."""
    return _check_all_feeds(intake.repeated_keys, spark, data_dir)


@query
def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input date, number or flag that is invalid for its column."""
    return _check_all_feeds(intake.unfit_fields, spark, data_dir)
