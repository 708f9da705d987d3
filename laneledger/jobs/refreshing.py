"""Incrementally refresh the week-partitioned bridge and its summary for late-arriving costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from laneledger.ledger import Ledger
from laneledger.operators import reports
from laneledger.operators.changes import (
    apply_changes,
    filter_complete_entries,
    get_latest_entries,
)
from laneledger.operators.frames import collect_distinct_weeks, in_weeks, semi_join
from laneledger.runtime import run_concurrently
from laneledger.schemas import LANE_WEEK_KEY, LATE_COSTS, STORED_BRIDGE, SUMMARY
from laneledger.sources.warehouse import Warehouse

_BRIDGE_FOLDER = "bridge_by_week"


def read_weekly_bridge(warehouse: Warehouse) -> DataFrame:
    """Read the stored bridge. Filters on `week_start` benefit from partition pruning."""
    bridge = warehouse.spark.read.schema(STORED_BRIDGE).parquet(
        warehouse.path(_BRIDGE_FOLDER)
    )
    return bridge.select(STORED_BRIDGE.names)


def _overwrite_week_partitions(warehouse: Warehouse, ledger: Ledger) -> None:
    """Overwrite only the week partitions in `ledger.plan`. Large ones span multiple files."""
    (
        reports.build_stored_bridge(ledger.planned)
        .to(STORED_BRIDGE)
        .hint("rebalance", "week_start")
        .write.partitionBy("week_start")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(warehouse.path(_BRIDGE_FOLDER), mode="overwrite")
    )


def store_reports(warehouse: Warehouse, ledger: Ledger) -> None:
    """Write the week-partitioned bridge, then its summary, unless an earlier run completed both."""
    if not warehouse.summary().exists():
        _overwrite_week_partitions(warehouse, ledger)
        warehouse.summary().replace(
            reports.weekly_wbr_summary(read_weekly_bridge(warehouse))
        )


def find_affected_weeks(ledger: Ledger, changed_costs: DataFrame) -> list[date]:
    """Return the weeks with a planned shipment that appears in `changed_costs`."""
    affected_keys = semi_join(ledger.shipments, changed_costs, ["shipment_id"]).select(
        LANE_WEEK_KEY
    )
    return collect_distinct_weeks(
        semi_join(ledger.plan, affected_keys.distinct(), LANE_WEEK_KEY)
    )


def refresh_affected_weeks(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame
) -> DataFrame:
    """Recompute weeks affected by `postings`. Returns the stored summary with a `refreshed` flag.

    The latest posting per shipment is stored, so refreshes are cumulative whether or not earlier
    postings are replayed. Weeks are rebuilt from the ledger rather than from their stored rows, so
    an interrupted refresh can be recovered by rerunning it.
    """
    key = LATE_COSTS.target.key
    incoming = filter_complete_entries(postings, LATE_COSTS)
    applied = warehouse.table("applied_postings", incoming.schema, key)
    candidates = incoming.unionByName(semi_join(applied.read(), incoming, key))
    latest_costs = applied.upsert(get_latest_entries(candidates, LATE_COSTS))
    weeks, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: find_affected_weeks(ledger, latest_costs),
            lambda: store_reports(warehouse, ledger),
        ],
    )
    is_affected = in_weeks(weeks)
    summary = warehouse.summary()
    if weeks:
        restated = ledger.with_costs(
            apply_changes(ledger.costs, applied.read(), LATE_COSTS)
        )
        _overwrite_week_partitions(warehouse, restated.for_weeks(weeks))
        totals = reports.weekly_totals(
            read_weekly_bridge(warehouse).filter(is_affected)
        )
        all_weeks = reports.weekly_ratios(totals).unionByName(
            summary.read().filter(~is_affected), allowMissingColumns=True
        )
        summary.replace(reports.with_prior_week(all_weeks))
    return summary.read().select(*SUMMARY.names, is_affected.alias("refreshed"))
