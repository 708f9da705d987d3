"""Utilization of committed carrier capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import coalesce_zero, percentage, sum_where, sum_columns
from laneledger.schemas import LANE_WEEK_KEY


def capacity_utilization(
    shipments: DataFrame, plan: DataFrame, commitments: DataFrame
) -> DataFrame:
    """Compute utilization and status for each lane-week with shipments or a confirmed commitment.

    `overflow_units` is volume above each carrier's own commitment, and `unused_units` is the
    shortfall below it, so a lane within capacity can have both. A lane-week over capacity is
    `tight_as_planned` if the plan alone exceeded it, `tight_from_extra_volume` if only the actual
    volume did, and `tight_unplanned` without a plan. With partial aggregation, each task shuffles
    only one row per lane-week and carrier, even for a high-volume lane.
    """
    actual = F.col("actual_units")
    committed = F.col("committed_units")
    actual_df = shipments.select(
        *LANE_WEEK_KEY, "carrier", F.col("units").alias("actual_units")
    )
    committed_df = commitments.filter(committed.isNotNull()).select(
        *LANE_WEEK_KEY, "carrier", committed
    )
    unit_sums = [
        *sum_columns("actual_units"),
        F.sum(committed).alias("committed_units"),
    ]
    excess = actual - coalesce_zero(committed)
    lane_weeks = (
        actual_df.unionByName(committed_df, allowMissingColumns=True)
        .groupBy(*LANE_WEEK_KEY, "carrier")
        .agg(*unit_sums)
        .groupBy(LANE_WEEK_KEY)
        .agg(
            *unit_sums,
            sum_where(excess > 0, excess).alias("overflow_units"),
            sum_where(excess < 0, -excess).alias("unused_units"),
        )
    )
    status = (
        F.when(committed.isNull(), "no_commitment")
        .when(actual <= committed, "within_capacity")
        .when(F.col("planned_units").isNull(), "tight_unplanned")
        .when(F.col("planned_units") > committed, "tight_as_planned")
        .otherwise("tight_from_extra_volume")
    )
    return lane_weeks.join(plan, LANE_WEEK_KEY, "left").select(
        *LANE_WEEK_KEY,
        committed,
        "planned_units",
        actual,
        F.when(committed > 0, percentage(actual, committed)).alias("utilization_pct"),
        "overflow_units",
        "unused_units",
        status.alias("status"),
    )
