"""Streams that incrementally update lane-week aggregates as files arrive.

Each micro-batch adds its accepted rows to the stored sums and subtracts the rows they supersede,
so no shipment is aggregated twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger import schemas
from laneledger.functions.exact import sum_columns
from laneledger.operators import reports
from laneledger.operators.frames import (
    collect_distinct_weeks,
    in_weeks,
    semi_join,
    anti_join,
    lookup_shipments_by_id,
)
from laneledger.runtime import measured
from laneledger.schemas import (
    ACTUAL_COSTS,
    BASE_TABLES,
    LANE_WEEK_KEY,
    SHIPMENTS,
    Table,
)
from laneledger.sources.warehouse import StoredTable, Warehouse
from laneledger.streaming.intake import union_feeds, ingest_batch, ingest_all_tables
from laneledger.streaming.runner import start_stream

_KEY = schemas.struct(week_start=schemas.DATE, region=schemas.TEXT, lane=schemas.TEXT)
_VOLUME = schemas.struct(
    shipment_count=schemas.COUNT,
    actual_units=schemas.COUNT,
    on_time_shipments=schemas.COUNT,
)
_LANE_WEEK_TOTALS = schemas.struct(
    _KEY,
    _VOLUME,
    on_time_rate_pct=schemas.PERCENT,
    avg_actual_transit_days=schemas.TOTAL,
    last_received_at=schemas.TIMESTAMP,
    transit_days=schemas.COUNT,
)
_SERVICE_SUM_COLUMNS = [*_VOLUME.names, "transit_days"]

# Sums are stored for unplanned lane-weeks too, because a plan row may arrive after its shipments.
_LANE_WEEK_SUMS = schemas.struct(
    _KEY,
    _VOLUME,
    actual_cost=schemas.TOTAL,
    missing_cost_shipments=schemas.COUNT,
    planned_units=schemas.COUNT,
    planned_cost=schemas.MONEY,
)
_PLAN_MEASURES = ["planned_units", "planned_cost"]
_SHIPMENT_INPUT_COLUMNS = ["shipment_id", *LANE_WEEK_KEY, "units", "on_time_flag"]
_COST_INPUT_COLUMNS = ["shipment_id", "total_cost"]


def _negate_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.select(*LANE_WEEK_KEY, *[(-F.col(name)).alias(name) for name in measures])


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _get_totals_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "lane_week_totals", _LANE_WEEK_TOTALS, LANE_WEEK_KEY, by_week=True
    )


def lane_week_totals(warehouse: Warehouse) -> DataFrame:
    """Return volume and service metrics per lane-week for the shipments processed so far."""
    return (
        _get_totals_table(warehouse)
        .read()
        .filter(F.col("shipment_count") > 0)
        .drop("transit_days")
    )


def _aggregate_service(shipments: DataFrame) -> DataFrame:
    max_received_at = F.max("received_at").alias("last_received_at")
    return shipments.groupBy(LANE_WEEK_KEY).agg(
        *reports.lane_volume(), *reports.lane_service(), max_received_at
    )


def start_shipment_intake(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that validates and stores shipment lines and updates `lane_week_totals`.

    Unlike a sum, a max timestamp cannot be updated by subtraction. Stored shipments are re-read
    only to recompute it, and only for weeks in which an out-of-order line superseded a shipment.
    """
    totals_table = _get_totals_table(warehouse)
    last_received_columns = [*LANE_WEEK_KEY, "last_received_at"]

    def apply_batch(batch: DataFrame, label: str) -> None:
        accepted, superseded = ingest_batch(warehouse, SHIPMENTS, batch, label)
        updates = _aggregate_service(accepted)
        if totals_table.exists(before=label):
            affected_keys = (
                accepted.select(LANE_WEEK_KEY)
                .union(superseded.select(LANE_WEEK_KEY))
                .distinct()
            )
            week_totals = totals_table.read(before=label).filter(
                in_weeks(collect_distinct_weeks(affected_keys))
            )
            existing = semi_join(week_totals, affected_keys, LANE_WEEK_KEY)
            if stale_weeks := collect_distinct_weeks(superseded):
                retractions = _negate_measures(
                    _aggregate_service(superseded), _SERVICE_SUM_COLUMNS
                )
                shipments = (
                    warehouse.base(SHIPMENTS).read().filter(in_weeks(stale_weeks))
                )
                valid_last_received_at = F.when(
                    ~in_weeks(stale_weeks), F.col("last_received_at")
                )
                existing = _union_all(
                    existing.withColumn("last_received_at", valid_last_received_at),
                    semi_join(
                        _aggregate_service(shipments).select(last_received_columns),
                        affected_keys,
                        LANE_WEEK_KEY,
                    ),
                    retractions,
                )
            max_received_at = F.max("last_received_at").alias("last_received_at")
            updates = (
                _union_all(updates, existing)
                .groupBy(LANE_WEEK_KEY)
                .agg(*sum_columns(*_SERVICE_SUM_COLUMNS), max_received_at)
            )
        totals_table.upsert(updates.withColumns(reports.service_ratios()), label)

    return start_stream(lines, warehouse, "shipment_intake", apply_batch, interval)


def _aggregate_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    shipment_costs = shipments.join(
        costs.select(_COST_INPUT_COLUMNS), "shipment_id", "left"
    )
    return shipment_costs.groupBy(LANE_WEEK_KEY).agg(
        *reports.lane_volume(),
        reports.lane_cost(),
        F.sum("on_time_flag").alias("on_time_shipments"),
        F.count_if(F.col("total_cost").isNull()).alias("missing_cost_shipments"),
    )


def _upsert_by_shipment(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return anti_join(existing, updates, SHIPMENTS.key).unionByName(
        updates.select(existing.columns)
    )


def _apply_lane_week_deltas(
    existing: DataFrame, deltas: DataFrame, new_plan: DataFrame
) -> DataFrame:
    """Apply deltas and new plan rows to the existing sums, returning only affected lane-weeks."""
    updates = _union_all(deltas, new_plan.select(*LANE_WEEK_KEY, *_PLAN_MEASURES))
    is_new = F.col("is_new")
    plan_aggregates = [
        F.coalesce(F.max(F.when(is_new, F.col(name))), F.max(name)).alias(name)
        for name in _PLAN_MEASURES
    ]
    return (
        _union_all(updates.withColumn("is_new", F.lit(True)), existing)
        .groupBy(LANE_WEEK_KEY)
        .agg(
            *sum_columns(*reports.ADDITIVE_ACTUALS),
            *plan_aggregates,
            F.max(is_new).alias("is_new"),
        )
        .filter(is_new)
    )


def start_variance_bridge(
    warehouse: Warehouse, feeds: Mapping[Table, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Update the stored variance bridge as shipment, cost and plan lines arrive in any order.

    For each shipment affected by a micro-batch, its previous contribution is subtracted from the
    sums and its new contribution is added.
    """
    sums_table = warehouse.table(
        "lane_week_sums", _LANE_WEEK_SUMS, LANE_WEEK_KEY, by_week=True
    )
    key = SHIPMENTS.key

    def apply_deltas(
        deltas: DataFrame, plan: DataFrame, weeks: list[date], label: str
    ) -> None:
        existing = sums_table.read(before=label).filter(in_weeks(weeks))
        updated = sums_table.upsert(
            _apply_lane_week_deltas(existing, deltas, plan), label
        )
        planned = updated.filter(F.col("planned_units").isNotNull())
        warehouse.bridge().upsert(reports.build_stored_bridge(planned), label)

    def apply_batch(batch: DataFrame, label: str) -> None:
        ingest_results = ingest_all_tables(warehouse, BASE_TABLES, batch, label)
        shipments, costs, plan = (result.accepted for result in ingest_results)
        if not sums_table.exists(before=label):
            apply_deltas(_aggregate_costs(shipments, costs), plan, [], label)
            return
        affected_ids = shipments.select(key).union(costs.select(key))
        stored_shipments, weeks = lookup_shipments_by_id(
            warehouse.base(SHIPMENTS).read(before=label), affected_ids
        )
        stored_costs = semi_join(
            warehouse.base(ACTUAL_COSTS).read(before=label), affected_ids, key
        )
        weeks += collect_distinct_weeks(
            shipments.select("week_start").union(plan.select("week_start"))
        )
        with (
            measured(stored_shipments.select(_SHIPMENT_INPUT_COLUMNS)) as old_shipments,
            measured(stored_costs.select(_COST_INPUT_COLUMNS)) as old_costs,
        ):
            retractions = _negate_measures(
                _aggregate_costs(old_shipments, old_costs), reports.ADDITIVE_ACTUALS
            )
            additions = _aggregate_costs(
                _upsert_by_shipment(old_shipments, shipments),
                _upsert_by_shipment(old_costs, costs),
            )
            apply_deltas(additions.unionByName(retractions), plan, weeks, label)

    return start_stream(
        union_feeds(feeds), warehouse, "variance_bridge", apply_batch, interval
    )
