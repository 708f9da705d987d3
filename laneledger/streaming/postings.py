"""Streams over late cost postings, which may be duplicated, incomplete or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger import schemas
from laneledger.functions.exact import sum_columns
from laneledger.functions.measures import exceeds_tolerance, reconciliation_difference
from laneledger.jobs.merging import merge_entries
from laneledger.ledger import Ledger
from laneledger.operators.changes import (
    filter_complete_entries,
    is_complete,
    version_order,
)
from laneledger.operators.frames import (
    collect_distinct_weeks,
    in_weeks,
    anti_join,
    lookup_shipments_by_id,
    truncate_to_week,
)
from laneledger.operators.integrity import cost_reconciliation_issues
from laneledger.operators.reports import build_stored_bridge, weekly_wbr_summary
from laneledger.operators.restatement import restate_lane_weeks, restate_summary
from laneledger.runtime import measured
from laneledger.schemas import ACTUAL_COSTS, LATE_COSTS
from laneledger.sources.warehouse import StoredTable, Warehouse
from laneledger.streaming.runner import start_stream

_INITIAL_LOAD_LABEL = "opening"

_ISSUES = schemas.struct(
    shipment_id=schemas.TEXT,
    status=schemas.TEXT,
    posting_id=schemas.COUNT,
    total_cost=schemas.MONEY,
    difference=schemas.TOTAL,
)

# `complete_cost` is the total of a complete posting, and null for an incomplete one.
_COUNTED_POSTINGS = schemas.struct(
    posting_id=schemas.COUNT,
    posting_day=schemas.DATE,
    week_start=schemas.DATE,
    complete_cost=schemas.MONEY,
)

_DAILY_TOTALS = schemas.struct(
    posting_day=schemas.DATE,
    posting_count=schemas.COUNT,
    incomplete_postings=schemas.COUNT,
    posted_cost=schemas.TOTAL,
    largest_cost=schemas.MONEY,
)


def start_late_cost_refresh(
    warehouse: Warehouse,
    ledger: Ledger,
    postings: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize the stored costs, bridge and summary from `ledger`, then apply streamed postings.

    Each micro-batch applies its cost deltas to the affected lane-weeks and weeks, so shipments
    and lane-weeks are never re-aggregated.
    """
    bridge_table = warehouse.bridge()
    summary_table = warehouse.summary()

    def write_initial_reports() -> None:
        initial_bridge = bridge_table.replace(
            build_stored_bridge(ledger.planned), _INITIAL_LOAD_LABEL
        )
        summary_table.replace(weekly_wbr_summary(initial_bridge), _INITIAL_LOAD_LABEL)

    def apply_batch(batch: DataFrame, label: str) -> None:
        changed_costs = merge_entries(warehouse, LATE_COSTS, batch, label)
        shipments, weeks = lookup_shipments_by_id(ledger.shipments, changed_costs)
        existing = bridge_table.read(before=label).filter(in_weeks(weeks))
        with measured(
            restate_lane_weeks(existing, shipments, changed_costs)
        ) as restated:
            bridge_table.upsert(build_stored_bridge(restated), label)
            summary_table.replace(
                restate_summary(summary_table.read(before=label), restated), label
            )

    setup_steps = [
        write_initial_reports,
        lambda: warehouse.seed({ACTUAL_COSTS: ledger.costs}),
    ]
    return start_stream(
        postings, warehouse, "late_cost_refresh", apply_batch, interval, setup_steps
    )


def reconciliation_issues(warehouse: Warehouse) -> StoredTable:
    """Return the table of all reconciliation failures, marked `open` or, if corrected, `cleared`."""
    return warehouse.table("reconciliation_issues", _ISSUES, ACTUAL_COSTS.key)


def start_reconciliation_issues(
    warehouse: Warehouse,
    costs: DataFrame,
    postings: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize the issues table from `costs`, then open and clear issues as postings arrive.

    The state store keeps one small row per corrected shipment on disk: its latest posting, and
    whether any of its postings failed reconciliation. The cost table is thus read only at startup.
    """
    issues_table = reconciliation_issues(warehouse)
    is_unreconciled = exceeds_tolerance("difference")
    status = F.when(is_unreconciled, "open").otherwise("cleared")

    def write_initial_issues() -> None:
        initial_columns = {"status": status, "posting_id": F.lit(None)}
        issues_table.replace(
            cost_reconciliation_issues(costs).withColumns(initial_columns),
            _INITIAL_LOAD_LABEL,
        )

    latest_posting = F.max_by(
        F.struct("posting_id", "total_cost", "difference"), version_order(LATE_COSTS)
    )
    corrections = (
        filter_complete_entries(postings, LATE_COSTS)
        .withColumn("difference", reconciliation_difference())
        .groupBy("shipment_id")
        .agg(
            latest_posting.alias("winner"),
            F.bool_or(is_unreconciled).alias("ever_failed"),
        )
        .select("shipment_id", "winner.*", "ever_failed")
    )

    def apply_batch(batch: DataFrame, label: str) -> None:
        if issues_table.has_write(label):
            # Spark commits state only when a batch is consumed, so consume replayed batches too.
            batch.write.format("noop").mode("append").save()
            return
        existing_issues = issues_table.read().select(
            "shipment_id", F.lit(True).alias("listed")
        )
        updates = batch.join(existing_issues, "shipment_id", "left").filter(
            "ever_failed OR listed"
        )
        issues_table.upsert(updates.withColumn("status", status), label)

    return start_stream(
        corrections,
        warehouse,
        "reconciliation_issues",
        apply_batch,
        interval,
        [write_initial_issues],
    )


def daily_postings(warehouse: Warehouse) -> StoredTable:
    """Return the table of daily posting counts and amounts."""
    return warehouse.table("daily_postings", _DAILY_TOTALS, ["posting_day"])


def start_daily_postings(
    warehouse: Warehouse, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `daily_postings`, counting even late or duplicate postings once.

    Duplicates share a timestamp, so deduplication reads only the weeks present in the micro-batch.
    """
    totals_table = daily_postings(warehouse)
    counted_table = warehouse.table(
        "counted_postings", _COUNTED_POSTINGS, ["posting_id"], by_week=True
    )
    dated_postings = postings.filter(F.col("posted_at").isNotNull()).select(
        "posting_id",
        F.to_date("posted_at").alias("posting_day"),
        truncate_to_week("posted_at").alias("week_start"),
        F.when(is_complete(LATE_COSTS), F.col("total_cost")).alias("complete_cost"),
    )

    def apply_batch(batch: DataFrame, label: str) -> None:
        existing = counted_table.read(before=label).filter(
            in_weeks(collect_distinct_weeks(batch))
        )
        new_postings = anti_join(batch.distinct(), existing, ["posting_id"])
        cost = F.col("complete_cost")
        additions = counted_table.append(new_postings, label).select(
            "posting_day",
            F.lit(1).alias("posting_count"),
            cost.isNull().cast("int").alias("incomplete_postings"),
            cost.alias("posted_cost"),
            cost.alias("largest_cost"),
        )
        grouped_by_day = (
            totals_table.read(before=label)
            .unionByName(additions)
            .groupBy("posting_day")
        )
        daily_totals = grouped_by_day.agg(
            *sum_columns("posting_count", "incomplete_postings", "posted_cost"),
            F.max("largest_cost").alias("largest_cost"),
        )
        totals_table.replace(daily_totals, label)

    return start_stream(
        dated_postings, warehouse, "daily_postings", apply_batch, interval
    )
