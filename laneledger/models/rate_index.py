"""Estimate each carrier's relative cost, controlling for route mix."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import sum_columns
from laneledger.operators.reports import lane_cost, lane_volume
from laneledger.operators.skew import join_lookup
from laneledger.runtime import ScratchTable, materialize, measured
from laneledger.schemas import ROUTE_KEY

# Up to this many carriers, all rate indexes are sent to each task as one small array literal.
CARRIER_LIMIT = 10_000


def carrier_rate_index(
    costed: DataFrame, iterations: int = 20, carrier_limit: int = CARRIER_LIMIT
) -> DataFrame:
    """Fit cost = units * route rate * carrier index by alternating between the two factors.

    Indexes are initialized to 1. An index above 1 means the carrier is more expensive than others on
    the same routes. Shipments are scanned once; iterations use totals per route and carrier.
    """
    priced = costed.filter((F.col("units") > 0) & (F.col("total_cost") > 0))
    cells = materialize(
        priced.groupBy(*ROUTE_KEY, "carrier").agg(*lane_volume(), lane_cost())
    )
    carriers = cells.groupBy("carrier").agg(
        *sum_columns("shipment_count", "actual_cost")
    )
    fit = _fit_with_array if carriers.count() <= carrier_limit else _fit_with_joins
    return fit(cells, carriers, iterations)


def _fit_with_array(
    cells: DataFrame, carriers: DataFrame, iterations: int
) -> DataFrame:
    """Fit the indexes in one scan per iteration by caching each route and its carriers as one row."""
    numbered_carriers = carriers.withColumn(
        "slot", F.row_number().over(Window.orderBy("carrier")) - 1
    )
    costs = [
        float(row.actual_cost)
        for row in numbered_carriers.orderBy("slot").drop("carrier").collect()
    ]
    routes = (
        join_lookup(cells, numbered_carriers.select("carrier", "slot"), ["carrier"])
        .groupBy(ROUTE_KEY)
        .agg(
            F.sum("actual_cost").cast("double").alias("route_cost"),
            F.collect_list(F.struct("slot", "actual_units")).alias("loads"),
        )
    )
    indexes = [1.0] * len(costs)
    with measured(materialize(routes.drop(*ROUTE_KEY))) as cached_routes:
        for _ in range(iterations):
            expected_costs = dict(
                _costs_at_route_rates(cached_routes, _array_literal(indexes)).collect()
            )
            indexes = [cost / expected_costs[slot] for slot, cost in enumerate(costs)]
    return numbered_carriers.withColumn(
        "rate_index", _array_literal(indexes)[F.col("slot")]
    ).drop("slot")


def _array_literal(values: list[float]) -> Column:
    """Build an array literal via JSON, which takes one JVM call instead of one per value."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _costs_at_route_rates(routes: DataFrame, indexes: Column) -> DataFrame:
    weighted_units = F.aggregate(
        "loads",
        F.lit(0.0),
        lambda acc, load: acc + load.actual_units * indexes[load.slot],
    )
    return (
        routes.withColumn("route_rate", F.col("route_cost") / weighted_units)
        .select("route_rate", F.inline("loads"))
        .groupBy("slot")
        .agg(F.sum(F.col("actual_units") * F.col("route_rate")))
    )


def _fit_with_joins(
    cells: DataFrame, carriers: DataFrame, iterations: int
) -> DataFrame:
    """Fit the indexes with both factors kept in DataFrames, which scales to any number of carriers."""

    def update_factor(
        keys: list[str], output_col: str, fixed_factor: DataFrame
    ) -> DataFrame:
        *join_keys, fixed_col = fixed_factor.columns
        factor = F.sum("actual_cost") / F.sum(F.col("actual_units") * F.col(fixed_col))
        return (
            join_lookup(cells, fixed_factor, join_keys)
            .groupBy(keys)
            .agg(factor.alias(output_col))
        )

    indexes = carriers.select("carrier", F.lit(1.0).alias("rate_index"))
    scratch_table = ScratchTable(cells.sparkSession)
    for _ in range(iterations):
        route_rates = update_factor(ROUTE_KEY, "route_rate", indexes)
        indexes = scratch_table.replace(
            update_factor(["carrier"], "rate_index", route_rates)
        )
    return carriers.join(indexes, "carrier")
