"""Approximate aggregations in bounded memory, using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import coalesce_zero, sum_columns
from laneledger.operators.levels import explode_calendar_periods, rollup_network_levels
from laneledger.schemas import LANE_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_unit_cost_percentiles(
    costed: DataFrame, sketch_size: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 unit cost for each lane, each region and the network.

    KLL sketches are built once, by lane and within each task, then merged for regions and the
    network. The default size gives a rank error of about 0.15% and is exact for small groups.
    """
    unit_cost = F.col("total_cost").cast("double") / F.col("units")
    lane_sketches = (
        costed.filter(F.col("units") > 0)
        .select("lane", "region", unit_cost.alias("unit_cost"))
        .groupBy("lane", "region")
        .agg(F.kll_sketch_agg_double("unit_cost", sketch_size).alias("sketch"))
    )
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    return rollup_network_levels(lane_sketches, [], [merged_sketch]).select(
        "level",
        *LANE_KEY,
        F.kll_sketch_get_n_double("sketch").alias("shipment_count"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_active_lanes(shipments: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the number of distinct lanes each carrier serves per week, month and quarter.

    HyperLogLog sketches are built once, by week, then merged for months and quarters. The default
    size gives a standard error of about 1% and near-exact counts at low cardinality.
    """
    weekly_sketches = shipments.groupBy("week_start", "carrier").agg(
        F.count("*").alias("shipment_count"),
        F.hll_sketch_agg(F.xxhash64("region", "lane"), sketch_bits).alias("lanes"),
    )
    return (
        weekly_sketches.select(
            "*", explode_calendar_periods("week_start", ["week", "month", "quarter"])
        )
        .groupBy("period_type", "period_start", "carrier")
        .agg(
            *sum_columns("shipment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("lanes")).alias("active_lanes"),
        )
    )


def flash_cost_estimate(
    shipments: DataFrame, costs: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate weekly booked cost and its standard error by sampling one in `one_in` shipments.

    Sampling hashes the shipment ID, so it is deterministic and filters both tables before the join.
    """
    is_sampled = F.xxhash64("shipment_id", F.lit(seed)) <= 2**64 // one_in - 2**63 - 1
    cost = F.col("total_cost")
    sample_totals = (
        shipments.filter(is_sampled)
        .join(costs.filter(is_sampled), "shipment_id")
        .groupBy("week_start")
        .agg(
            F.sum(cost).alias("sampled_cost"),
            F.sum(F.pow(cost, 2)).alias("squared_cost"),
        )
    )
    weekly_counts = shipments.groupBy("week_start").agg(
        F.count("*").alias("shipment_count"),
        F.count_if(is_sampled).alias("sampled_shipments"),
    )
    return weekly_counts.join(sample_totals, "week_start", "left").select(
        *weekly_counts.columns,
        (coalesce_zero("sampled_cost") * one_in).alias("estimated_cost"),
        F.sqrt(coalesce_zero("squared_cost") * (one_in * (one_in - 1))).alias(
            "standard_error"
        ),
    )
