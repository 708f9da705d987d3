"""Publish the variance bridge only for weeks with complete cost data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import sum_columns
from laneledger.ledger import Ledger
from laneledger.operators.changes import apply_changes, get_latest_entries
from laneledger.operators.frames import collect_distinct_weeks
from laneledger.operators.integrity import without_costs
from laneledger.runtime import materialize, run_concurrently
from laneledger.schemas import BRIDGE, LANE_WEEK_KEY, LATE_COSTS, SHIPMENTS
from laneledger.sources.warehouse import Warehouse


class PublishResult(NamedTuple):
    """The published bridge for complete weeks and the shipments blocking the remaining weeks."""

    bridge: DataFrame
    blockers: DataFrame


def publish_ready_weeks(
    warehouse: Warehouse, ledger: Ledger, uncosted: DataFrame | None = None
) -> PublishResult:
    """Overwrite the published bridge with the weeks in which every shipment has a cost.

    Unplanned shipments can also block a planned week. All weeks are replaced atomically, so none is
    duplicated and weeks that are no longer complete are removed. Pass the `uncosted` shipments for
    the planned weeks, if already known, to avoid joining the two large tables.
    """
    planned_weeks = collect_distinct_weeks(ledger.plan)
    if uncosted is None:
        uncosted = ledger.for_weeks(planned_weeks).missing_costs
    blockers = warehouse.table(
        "held_shipments", uncosted.schema, SHIPMENTS.key
    ).replace(uncosted)
    ready_ledger = ledger.for_weeks(
        set(planned_weeks) - set(collect_distinct_weeks(blockers))
    )
    bridge = warehouse.table("published_bridge", BRIDGE, LANE_WEEK_KEY).replace(
        ready_ledger.bridge
    )
    return PublishResult(bridge, blockers)


def publish_and_release(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame
) -> DataFrame:
    """Publish, republish with late-arriving costs applied, and return each week's status.

    A week is `published` if it was complete on the first run, `released` if the late costs
    completed it, and `held` otherwise.
    """
    initial, latest_costs = run_concurrently(
        warehouse.spark,
        [
            lambda: publish_ready_weeks(warehouse, ledger),
            lambda: materialize(get_latest_entries(postings, LATE_COSTS)),
        ],
    )
    restated = ledger.with_costs(apply_changes(ledger.costs, latest_costs, LATE_COSTS))
    final = publish_ready_weeks(
        warehouse, restated, without_costs(initial.blockers, latest_costs)
    )

    def aggregate_by_week(
        df: DataFrame, count_name: str, *amount_cols: str
    ) -> DataFrame:
        return df.groupBy("week_start").agg(
            F.count("*").alias(count_name), *sum_columns(*amount_cols)
        )

    count_cols = ["missing_before", "missing_after", "published_rows"]
    amount_cols = ["actual_cost", "total_variance"]
    status = (
        F.when(F.col("missing_before") == 0, "published")
        .when(F.col("missing_after") == 0, "released")
        .otherwise("held")
    )
    return (
        ledger.plan.select("week_start")
        .distinct()
        .join(
            aggregate_by_week(initial.blockers, "missing_before"), "week_start", "left"
        )
        .join(aggregate_by_week(final.blockers, "missing_after"), "week_start", "left")
        .join(
            aggregate_by_week(final.bridge, "published_rows", *amount_cols),
            "week_start",
            "left",
        )
        .fillna(0, count_cols)
        .select("week_start", status.alias("status"), *count_cols, *amount_cols)
    )
