"""Invoice sampling and outlier detection for audits."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import absolute_value, integer_quotient
from laneledger.functions.labels import label_by_sign
from laneledger.functions.measures import bill_cost_per_unit
from laneledger.operators.ordering import (
    lane_window,
    with_running_total,
    with_running_total_by_key,
)
from laneledger.operators.reports import costed_shipments
from laneledger.operators.skew import GROUP_ROW_LIMIT, SkewedGroups, apply_by_group_size
from laneledger.runtime import materialize
from laneledger.schemas import ROUTE_KEY

AUDIT_INTERVAL = Decimal("50000.00")


def invoice_audit_sample(
    costs: DataFrame, interval: Decimal = AUDIT_INTERVAL
) -> DataFrame:
    """Select bills where the running cost crosses a multiple of `interval`, and count the crossings.

    This is systematic monetary-unit sampling: selection probability is proportional to a bill's
    amount, and the sample is deterministic.
    """
    amount = F.col("total_cost")
    running_cost = F.col("running_cost")
    hits = integer_quotient(running_cost, F.lit(interval)) - integer_quotient(
        running_cost - amount, F.lit(interval)
    )
    bills = costs.filter(amount > 0).select(
        "shipment_id", "total_cost", "invoice_status"
    )
    running_totals = with_running_total_by_key(
        bills, "shipment_id", "total_cost", "running_cost"
    )
    return running_totals.withColumn("hits", hits).filter(F.col("hits") > 0)


def unit_cost_outliers(
    shipments: DataFrame,
    costs: DataFrame,
    deviations: int = 6,
    min_shipments: int = 10,
    group_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Return bills whose unit cost is more than `deviations` MADs from their route's median.

    MAD is the median absolute deviation. A route is a lane and mode; routes with fewer than
    `min_shipments` bills are skipped. Both medians are exact and use the lower middle value for
    even counts. Routes with more than `group_limit` shipments use a distributed sort.
    """
    nonempty_shipments = shipments.filter(F.col("units") > 0)
    unit_cost = bill_cost_per_unit().alias("value")
    bills = costed_shipments(nonempty_shipments, costs).select(
        "shipment_id", "week_start", *ROUTE_KEY, unit_cost
    )
    residual = F.col("value") - F.col("median")

    def with_mad(rows: DataFrame, with_median: Callable[..., DataFrame]) -> DataFrame:
        median_df = with_median(rows, "value", "median").drop("group_size")
        return with_median(
            median_df.withColumn("distance", absolute_value(residual)),
            "distance",
            "spread",
        )

    scored = apply_by_group_size(
        bills,
        SkewedGroups.find(nonempty_shipments, ROUTE_KEY, group_limit),
        lambda rows: with_mad(rows, _with_route_median),
        lambda rows, heavy: with_mad(rows, partial(_with_skewed_route_median, heavy)),
    )
    return scored.filter(
        (F.col("group_size") >= min_shipments)
        & (F.col("distance") > F.col("spread") * deviations)
    ).select(
        "shipment_id",
        "week_start",
        *ROUTE_KEY,
        F.col("value").alias("cost_per_unit"),
        F.col("median").alias("median_cost_per_unit"),
        F.col("spread").alias("median_deviation"),
        label_by_sign(residual, "high", "low").alias("direction"),
    )


def _with_route_median(rows: DataFrame, column: str, name: str) -> DataFrame:
    ordered_window = lane_window("ship_mode").orderBy(column)
    route_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "group_size": F.count("*").over(route_window),
            "place": F.row_number().over(ordered_window),
        }
    )
    median_value = F.when(F.expr("place = (group_size + 1) div 2"), F.col(column))
    return ranked.withColumn(name, F.max(median_value).over(route_window)).drop("place")


def _with_skewed_route_median(
    heavy: SkewedGroups, rows: DataFrame, column: str, name: str
) -> DataFrame:
    """Add the route median, pre-aggregating equal values so a flat tariff does not cause skew."""
    sort_columns = [*ROUTE_KEY, column]
    histogram = with_running_total(
        rows.groupBy(sort_columns).count(), sort_columns, "count", "reached"
    )
    routes = histogram.groupBy(ROUTE_KEY).agg(
        F.sum("count").alias("group_size"),
        F.expr("max(reached) - sum(count) div 2 AS middle"),
    )
    medians = heavy.join(histogram, routes).filter(
        "middle BETWEEN reached - count + 1 AND reached"
    )
    route_stats = medians.select(*ROUTE_KEY, "group_size", F.col(column).alias(name))
    return heavy.join(rows, materialize(route_stats))
