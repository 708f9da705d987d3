"""Alerts for shipments whose cost has not arrived in time.

Deadlines are evaluated in event time (the latest `received_at` seen so far) rather than wall-clock
time, so a replay raises the same alerts as the live run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger import schemas
from laneledger.operators.frames import (
    semi_join,
    lookup_shipments_by_id,
    union_all,
    truncate_to_week,
)
from laneledger.runtime import measured
from laneledger.schemas import ACTUAL_COSTS, LANE_WEEK_KEY, SHIPMENTS
from laneledger.sources.warehouse import StoredTable, Warehouse
from laneledger.streaming.intake import union_feeds, ingest_all_tables
from laneledger.streaming.runner import start_stream

COST_DEADLINE = timedelta(days=14)

_CLOCK = schemas.struct(received_at=schemas.TIMESTAMP)
_ALERTS = schemas.struct(
    shipment_id=schemas.TEXT,
    week_start=schemas.DATE,
    region=schemas.TEXT,
    lane=schemas.TEXT,
    carrier=schemas.TEXT,
    units=schemas.COUNT,
    due_at=schemas.TIMESTAMP,
    cost_received_at=schemas.TIMESTAMP,
)
# When to recheck each shipment that had no cost yet. `week_start` is derived from `due_at`.
_PENDING_SHIPMENTS = schemas.struct(
    shipment_id=schemas.TEXT, due_at=schemas.TIMESTAMP, week_start=schemas.DATE
)


def _get_alerts_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("overdue_costs", _ALERTS, SHIPMENTS.key)


def overdue_costs(warehouse: Warehouse) -> DataFrame:
    """Return one alert per shipment whose cost missed its deadline, with its arrival time if any."""
    return _get_alerts_table(warehouse).read().filter(F.col("due_at").isNotNull())


def _with_overdue_status(
    shipments: DataFrame, costs: DataFrame, event_time: Column
) -> DataFrame:
    """Add `cost_received_at` and an `overdue` flag for costs that arrived late or are past due."""
    arrivals = costs.select(
        "shipment_id", F.col("received_at").alias("cost_received_at")
    )
    is_overdue = F.coalesce("cost_received_at", event_time) > F.col("due_at")
    return shipments.join(arrivals, "shipment_id", "left").withColumn(
        "overdue", is_overdue
    )


def start_overdue_costs(
    warehouse: Warehouse,
    shipment_lines: DataFrame,
    cost_lines: DataFrame,
    deadline: timedelta = COST_DEADLINE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `overdue_costs` from the shipment and cost feeds.

    Each micro-batch checks only the shipments it affects and the pending ones that become due as
    event time advances. If an out-of-order line invalidates an alert, its `due_at` is set to null.
    """
    alerts_table = _get_alerts_table(warehouse)
    clock_table = warehouse.table("feed_clock", _CLOCK, [])
    pending_table = warehouse.table(
        "waiting_shipments", _PENDING_SHIPMENTS, [], by_week=True
    )
    feeds = {SHIPMENTS: shipment_lines, ACTUAL_COSTS: cost_lines}
    key = SHIPMENTS.key

    def get_newly_due(label: str, event_time: Column) -> DataFrame:
        previous_clock = clock_table.read(before=label)
        week = truncate_to_week("received_at")
        first_week, last_week = (
            previous_clock.union(clock_table.read())
            .agg(F.min(week), F.max(week))
            .first()
        )
        in_week_range = F.col("week_start").between(F.lit(first_week), F.lit(last_week))
        is_due = F.col("due_at").between(previous_clock.scalar(), event_time)
        return pending_table.read(before=label).filter(in_week_range & is_due)

    def apply_batch(batch: DataFrame, label: str) -> None:
        accepted_dfs = [
            result.accepted
            for result in ingest_all_tables(warehouse, feeds, batch, label)
        ]
        timestamps = clock_table.read(before=label).unionByName(
            batch.select("received_at")
        )
        event_time = clock_table.replace(
            timestamps.agg(F.max("received_at").alias("received_at")), label
        ).scalar()
        shipments, costs = (warehouse.base(table).read() for table in feeds)
        alerted = alerts_table.read(before=label).select(
            *key, F.lit(True).alias("alerted")
        )
        if alerts_table.exists(before=label):
            affected_ids = union_all(
                df.select(key)
                for df in (*accepted_dfs, get_newly_due(label, event_time))
            )
            shipments, _ = lookup_shipments_by_id(shipments, affected_ids)
            costs = semi_join(costs, affected_ids, key)
            alerted = semi_join(alerted, affected_ids, key)
        due_at = (F.col("received_at") + F.lit(deadline)).alias("due_at")
        candidates = shipments.select(*key, *LANE_WEEK_KEY, "carrier", "units", due_at)
        statuses = _with_overdue_status(candidates, costs, event_time).join(
            alerted, key, "left"
        )
        with measured(
            statuses.filter("overdue OR alerted OR cost_received_at IS NULL")
        ) as actionable:
            pending = actionable.filter("NOT overdue AND cost_received_at IS NULL")
            pending_table.append(
                pending.withColumn("week_start", truncate_to_week("due_at")), label
            )
            due_if_overdue = F.when(F.col("overdue"), F.col("due_at"))
            alert_updates = actionable.filter("overdue OR alerted").withColumn(
                "due_at", due_if_overdue
            )
            alerts_table.upsert(alert_updates, label)

    return start_stream(
        union_feeds(feeds), warehouse, "overdue_costs", apply_batch, interval
    )
