"""Queries for the weekly business review and its underlying reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.jobs import review as job
from laneledger.operators import reports
from laneledger.operators.frames import union_all
from laneledger.plans.catalog import query
from laneledger.sources.exports import export_csv
from laneledger.sources.tables import read_deliveries, read_ledger
from laneledger.sources.warehouse import Warehouse


def _export(report: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return export_csv(
        report, Warehouse(report.sparkSession, output_dir).path("exports"), name
    )


@query
def shipment_cost_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shipment with its cost, cost per unit and missing-cost flag."""
    return read_ledger(spark, data_dir).detail


@query
def lane_week_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, cost, service and cost coverage for each lane-week with shipments."""
    return read_ledger(spark, data_dir).actuals


@query
def lane_week_plan_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual volume and cost to plan for every planned lane-week."""
    return read_ledger(spark, data_dir).plan_actual


@query
def weekly_wbr_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekly business review, comparing network totals to plan and the prior week."""
    summary = read_ledger(spark, data_dir).summary
    return _export(reports.wbr_report(summary), job.SUMMARY_EXPORT, output_dir)


@query
def variance_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each planned lane-week's cost variance, split into volume and rate."""
    bridge = read_ledger(spark, data_dir).bridge
    return _export(reports.bridge_report(bridge), job.BRIDGE_EXPORT, output_dir)


@query
def top_variance_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ten largest lane-week variances, each with a note on its cause."""
    drivers = read_ledger(spark, data_dir).top_drivers
    return _export(reports.drivers_report(drivers), job.DRIVERS_EXPORT, output_dir)


@query
def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all three review reports and return each export's row count and total actual cost."""
    export_dir = Warehouse(spark, output_dir).path("exports")
    return union_all(
        report.agg(
            F.lit(name).alias("export_name"),
            F.count("*").alias("row_count"),
            F.sum("actual_cost").alias("actual_cost"),
        )
        for name, report in job.export_review(
            read_ledger(spark, data_dir), export_dir
        ).items()
    )


@query
def weekly_review_package(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly job from raw feed ingestion to export and return the exported summary."""
    exports = job.run_weekly_review(
        Warehouse(spark, output_dir), read_deliveries(spark, data_dir)
    )
    return exports[job.SUMMARY_EXPORT]


@query
def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the loaded tables and reports as SQL views and return their control totals."""
    read_ledger(spark, data_dir).precomputed().register_views()
    return job.compute_control_totals(spark)


@query
def rebuild_reporting_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the base tables from raw feeds, register SQL views and return control totals."""
    job.rebuild_tables(Warehouse(spark, output_dir), read_deliveries(spark, data_dir))
    return job.compute_control_totals(spark)


@query
def core_query_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the five standard SQL queries, write their sorted results and return a row index."""
    read_ledger(spark, data_dir).precomputed(with_missing_costs=True).register_views()
    return job.run_standard_queries(
        spark, Warehouse(spark, output_dir).path("standard_queries")
    )
