"""Rollup helpers for the calendar and network hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.schemas import LANE_KEY


def explode_calendar_periods(date_column: str, period_types: Sequence[str]) -> Column:
    """Explode a date into one (`period_type`, `period_start`) row per period containing it.

    For weeks, the date is used as the period start without truncating it to Monday.
    """
    periods = [
        F.struct(
            F.lit(period_type).alias("period_type"),
            (
                F.col(date_column)
                if period_type == "week"
                else F.trunc(date_column, period_type)
            ).alias("period_start"),
        )
        for period_type in period_types
    ]
    return F.inline(F.array(*periods))


def rollup_network_levels(
    df: DataFrame, group_keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate at the lane, region and network levels, identified by the `level` column."""
    level = (
        F.when(F.grouping("region") == 1, "network")
        .when(F.grouping("lane") == 1, "region")
        .otherwise("lane")
    )
    grouping_sets = [[*group_keys, *LANE_KEY], [*group_keys, "region"], [*group_keys]]
    totals = df.groupingSets(grouping_sets, *group_keys, *LANE_KEY).agg(
        level.alias("level"), *aggregates
    )
    leading_columns = [*group_keys, "level"]
    return totals.select(
        *leading_columns,
        *[name for name in totals.columns if name not in leading_columns],
    )
