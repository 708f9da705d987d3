"""Weekly review job: load input files, export reports and run the standard queries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.jobs.loading import load_ledger
from laneledger.ledger import Ledger
from laneledger.operators import follow_ups, integrity, narrative, reports
from laneledger.operators.frames import columns_or_nulls, union_all
from laneledger.operators.ordering import with_row_numbers
from laneledger.runtime import materialize, run_concurrently
from laneledger.schemas import LANE_WEEK_KEY, SHIPMENTS, Table
from laneledger.sources.exports import export_parquet, export_reports, export_text
from laneledger.sources.warehouse import Warehouse

# The names of the three exports that make up the review.
SUMMARY_EXPORT = "wbr_summary"
BRIDGE_EXPORT = "variance_bridge"
DRIVERS_EXPORT = "top_variance_drivers"

# The column whose sum is the control total of each table and report.
CONTROL_COLUMNS = {
    "shipments": "units",
    "actual_costs": "total_cost",
    "weekly_plan": "planned_cost",
    "shipment_cost_detail": "total_cost",
    "lane_week_actuals": "actual_cost",
    "lane_week_plan_actual": "cost_variance",
    "weekly_wbr_summary": "cost_variance",
    "variance_bridge": "rate_variance",
    "top_variance_drivers": "total_variance",
    "missing_cost_records": "units",
    "cost_reconciliation_issues": "difference",
}


class StandardQuery(NamedTuple):
    order: str
    figure: str
    hint: str = ""


# Sort order and primary metric of the five weekly reports. The last one scans all costs; its
# REBALANCE hint prevents the sort from running that scan twice.
STANDARD_QUERIES = {
    "weekly_wbr_summary": StandardQuery("week_start", "cost_variance"),
    "variance_bridge": StandardQuery(
        "week_start, abs(total_variance) DESC, lane, region", "total_variance"
    ),
    "top_variance_drivers": StandardQuery("variance_rank", "total_variance"),
    "missing_cost_records": StandardQuery("week_start, shipment_id", "units"),
    "cost_reconciliation_issues": StandardQuery(
        "shipment_id", "difference", "/*+ REBALANCE */"
    ),
}


def build_review_reports(ledger: Ledger) -> dict[str, DataFrame]:
    """Build the sorted summary, bridge and top variance reports, keyed by export name."""
    return {
        SUMMARY_EXPORT: reports.wbr_report(ledger.summary),
        BRIDGE_EXPORT: reports.bridge_report(
            ledger.bridge, ledger.lane_weeks is not None
        ),
        DRIVERS_EXPORT: reports.drivers_report(ledger.top_drivers),
    }


def build_check_reports(ledger: Ledger) -> dict[str, DataFrame]:
    """Build the sorted missing-cost and reconciliation reports, keyed by export name."""
    is_materialized = ledger.uncosted is not None
    return {
        "missing_cost_records": integrity.missing_cost_report(
            ledger.missing_costs, is_materialized
        ),
        "cost_reconciliation_issues": integrity.reconciliation_report(
            ledger.reconciliation_issues
        ),
    }


def export_review(ledger: Ledger, directory: str) -> dict[str, DataFrame]:
    """Overwrite and return the three review exports, joining shipments and costs only once."""
    return export_reports(build_review_reports(ledger.precomputed()), directory)


def export_commentary(ledger: Ledger, directory: str) -> DataFrame:
    """Overwrite the Markdown commentary and return its sentences."""
    summary = materialize(ledger.summary)
    issues = ledger.reconciliation_issues
    sentences = materialize(
        narrative.business_narrative(
            summary, ledger.bridge, ledger.shipped, issues, ledger.missing_costs
        )
    )
    export_text(narrative.render_markdown(sentences), directory, "business_narrative")
    return sentences


def export_follow_ups(ledger: Ledger, directory: str) -> DataFrame:
    """Overwrite the full export of recommended actions and return it sorted by `action_no`."""
    actions = follow_ups.review_follow_ups(
        ledger.summary, ledger.bridge, ledger.missing_costs
    )
    exported = export_parquet(
        actions.orderBy("action_no"), directory, "review_follow_ups"
    )
    return exported.orderBy("action_no")


def run_weekly_review(
    warehouse: Warehouse, feeds: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Run a full load and write the review and data quality reports to `exports`.

    Data quality issues are reported but do not fail the job. Returns the five exports by name.
    """
    ledger = load_ledger(warehouse, feeds).precomputed(with_missing_costs=True)
    return export_reports(
        build_review_reports(ledger) | build_check_reports(ledger),
        warehouse.path("exports"),
    )


def rebuild_tables(warehouse: Warehouse, feeds: Mapping[Table, DataFrame]) -> None:
    """Run a full load and register the tables and reports as temporary views.

    Existing views are dropped first so that a failed rebuild does not expose stale data.
    """
    for name in CONTROL_COLUMNS:
        warehouse.spark.catalog.dropTempView(name)
    load_ledger(warehouse, feeds).precomputed().register_views()


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Query the row count and control total of each registered table and report view."""
    return union_all(
        spark.sql(
            f"SELECT '{name}' AS object_name, count(*) AS row_count,"
            f" coalesce(sum({column}), 0) AS control_total FROM {name}"
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def standard_queries(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the five standard queries, each returning a sorted report view with all its columns."""
    return {
        name: spark.sql(f"SELECT {query.hint} * FROM {name} ORDER BY {query.order}")
        for name, query in STANDARD_QUERIES.items()
    }


def run_standard_queries(spark: SparkSession, directory: str) -> DataFrame:
    """Write the full, sorted result of each standard query to `directory` as Parquet.

    Returns an index of all exported rows with their report, position, keys and primary metric.
    """

    def export_and_index(name: str, result: DataFrame) -> DataFrame:
        keys = columns_or_nulls(
            result, [*LANE_WEEK_KEY, "shipment_id"], SHIPMENTS.schema
        )
        metric = F.col(STANDARD_QUERIES[name].figure).alias("figure")
        export_fn = partial(export_parquet, directory=directory, name=name)
        numbered = with_row_numbers(result, "row_position", export_fn)
        return numbered.select(
            F.lit(name).alias("report"), "row_position", *keys, metric
        )

    tasks = [
        partial(export_and_index, *query) for query in standard_queries(spark).items()
    ]
    return union_all(run_concurrently(spark, tasks))
