"""Each lane's typical cost per unit, computed by iterative outlier trimming (sigma clipping).

Bills are first aggregated to one row per lane and unit cost. The test for values more than three
standard deviations from the mean is exact. Its products exceed Spark's 38-digit precision, so the
limits are computed in arrays of arbitrary-precision integers, one bounded batch of lanes at a time.
"""

from __future__ import annotations

from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import UNIT_COST_PLACES, sum_where, sum_columns
from laneledger.functions.measures import bill_cost_per_unit, cost_per_unit
from laneledger.operators.reports import costed_shipments
from laneledger.operators.skew import GROUP_ROW_LIMIT, SkewedGroups, apply_by_group_size
from laneledger.runtime import ScratchTable, register_pickle_by_value
from laneledger.schemas import LANE_KEY

SIGMAS = 3

# Values are split into two digits in this base so that their products do not overflow a decimal.
_BASE = 10**10

# Limit the batch size: Python integers and their prefix sums use far more memory than Arrow values.
_VALUES_AT_ONCE = 20_000

register_pickle_by_value(__name__)


def sigma_limits(
    count: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max integers within `SIGMAS` sample standard deviations of each mean."""
    scaled_margin_sq = (
        SIGMAS**2 * count * (count * sum_squares - total**2) // np.maximum(count - 1, 1)
    )
    scaled_margin = np.frompyfunc(isqrt, 1, 1)(scaled_margin_sq)
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def trim(
    values: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trim lanes to convergence and return each lane's min and max retained value and round count.

    `values` concatenates the lanes' sorted values, with lengths given by `sizes`. With prefix sums,
    each round takes two binary searches per lane. Converged lanes are skipped in later rounds.
    """
    prefix_sums = [
        np.append(0, np.cumsum(counts * values**power)) for power in range(3)
    ]
    # Offset each lane above the previous one so that all values form a single sorted array.
    offsets = np.arange(len(sizes), dtype=object) * (values.max() - values.min() + 1)
    shifted = values + np.repeat(offsets, sizes)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    rounds = np.zeros(len(sizes), np.int64)
    lanes = np.arange(len(sizes))
    while len(lanes):
        start, stop = starts[lanes], stops[lanes]
        low, high = sigma_limits(*(sums[stop] - sums[start] for sums in prefix_sums))
        starts[lanes] = np.maximum(
            start, np.searchsorted(shifted, low + offsets[lanes])
        )
        stops[lanes] = np.minimum(
            stop, np.searchsorted(shifted, high + offsets[lanes], "right")
        )
        lanes = lanes[stops[lanes] - starts[lanes] < stop - start]
        rounds[lanes] += 1
    return values[starts], values[stops - 1], rounds


def trimmed_lane_rates(
    shipments: DataFrame, costs: DataFrame, group_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Compute each lane's cost per unit before and after iterative outlier trimming.

    Lanes with up to `group_limit` shipments are trimmed to convergence within one task. Larger
    lanes are never collected into one task: each round runs as a distributed aggregation.
    """
    nonempty_shipments = shipments.filter(F.col("units") > 0)
    scaled_unit_cost = (
        (bill_cost_per_unit() * 10**UNIT_COST_PLACES)
        .cast("decimal(20,0)")
        .alias("value")
    )
    histogram = (
        costed_shipments(nonempty_shipments, costs)
        .groupBy(*LANE_KEY, scaled_unit_cost)
        .agg(F.count("*").alias("count"), *sum_columns("units", "total_cost"))
    )
    heavy = SkewedGroups.find(nonempty_shipments, LANE_KEY, group_limit)
    return apply_by_group_size(histogram, heavy, _trim_within_task, _trim_across_tasks)


def _decimals_to_integers(numbers: pa.Array) -> np.ndarray:
    """Convert whole numbers to Python integers from the two 64-bit halves of each decimal128."""
    decimals = numbers.cast(pa.decimal128(38, 0))
    halves = np.frombuffer(
        decimals.buffers()[1], "<u8, <i8", len(decimals), 16 * decimals.offset
    )
    return halves["f0"].astype(object) + (halves["f1"].astype(object) << 64)


def _build_limits_struct(
    low: np.ndarray, high: np.ndarray, **extra_fields: np.ndarray
) -> pa.StructArray:
    bounds = [pa.array(bound, pa.decimal128(38, 0)) for bound in (low, high)]
    return pa.StructArray.from_arrays(
        [*bounds, *extra_fields.values()], ["low", "high", *extra_fields]
    )


def _batch_lanes(sizes: np.ndarray) -> list[slice]:
    """Split lanes into batches of under `_VALUES_AT_ONCE` values, not counting each last lane."""
    _, batch_starts = np.unique(
        (np.cumsum(sizes) - sizes) // _VALUES_AT_ONCE, return_index=True
    )
    return [slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)])]


def _trim_within_task(histogram: DataFrame) -> DataFrame:
    @F.arrow_udf("low decimal(38,0), high decimal(38,0), rounds long")
    def trim_batch(values: pa.Array, counts: pa.Array) -> pa.Array:
        sizes = values.value_lengths().to_numpy()
        limits = []
        for batch in _batch_lanes(sizes):
            numbers = (
                _decimals_to_integers(lists[batch].flatten())
                for lists in (values, counts)
            )
            low, high, rounds = trim(*numbers, sizes[batch])
            limits.append(_build_limits_struct(low, high, rounds=rounds))
        return pa.concat_arrays(limits)

    bins = F.sort_array(
        F.collect_list(F.struct("value", "count", "units", "total_cost"))
    )
    lanes = (
        histogram.repartition(*LANE_KEY)
        .groupBy("lane", "region")
        .agg(bins.alias("bars"))
    )
    trimmed = lanes.withColumn("limits", trim_batch("bars.value", "bars.count"))
    return _aggregate_trimmed_rates(
        trimmed.select(*LANE_KEY, "limits.*", F.inline("bars"))
    )


def _sigma_limits_agg() -> Column:
    """Return an aggregate expression that computes `sigma_limits` over the histogram values."""

    @F.arrow_udf("low decimal(38,0), high decimal(38,0)")
    def compute_limits(moments: pa.Array) -> pa.Array:
        count, total, upper, cross, lower = map(
            _decimals_to_integers, moments.flatten()
        )
        return _build_limits_struct(
            *sigma_limits(count, total, (upper * _BASE + 2 * cross) * _BASE + lower)
        )

    count = F.col("count").cast("decimal(16,0)")
    value = F.col("value")
    upper = F.expr(f"value div {_BASE}")
    lower = value % _BASE
    terms = (
        1,
        value,
        upper.cast("decimal(10,0)") * upper,
        lower * upper,
        lower * lower,
    )
    return compute_limits(F.struct(*[F.sum(count * term) for term in terms]))


def _trim_across_tasks(histogram: DataFrame, heavy: SkewedGroups) -> DataFrame:
    spark = histogram.sparkSession
    lane_table = ScratchTable(spark)
    value_table = ScratchTable(spark)
    lanes = lane_table.replace(
        histogram.groupBy(LANE_KEY)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumns({"rounds": F.lit(0), "unsettled": F.lit(True)})
    )
    values = histogram.select(*LANE_KEY, "value", "count")
    input_lane_count = lanes.count()
    while active_lane_count := lanes.filter("unsettled").count():
        remaining = heavy.join(values, lanes.filter("unsettled")).filter(
            "value BETWEEN low AND high"
        )
        if active_lane_count < input_lane_count:
            # Drop converged lanes so that later rounds do not scan them.
            values = value_table.replace(remaining.select(values.columns))
            input_lane_count = active_lane_count
        else:
            lanes = lane_table.replace(
                _run_trim_iteration(remaining).union(lanes.filter("NOT unsettled"))
            )
    return _aggregate_trimmed_rates(heavy.join(histogram, lanes))


def _run_trim_iteration(remaining: DataFrame) -> DataFrame:
    lane_stats = remaining.groupBy(*LANE_KEY, "rounds").agg(
        _sigma_limits_agg().alias("to"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    has_outliers = (F.col("least") < F.col("to.low")) | (
        F.col("greatest") > F.col("to.high")
    )
    return lane_stats.select(
        *LANE_KEY,
        F.greatest("least", "to.low").alias("low"),
        F.least("greatest", "to.high").alias("high"),
        (F.col("rounds") + has_outliers.cast("long")).alias("rounds"),
        has_outliers.alias("unsettled"),
    )


def _aggregate_trimmed_rates(histogram: DataFrame) -> DataFrame:
    """Aggregate raw and trimmed rates from rows with their lane's final `low` and `high` limits."""
    is_inlier = F.col("value").between(F.col("low"), F.col("high"))
    trimmed_rate = cost_per_unit(
        sum_where(is_inlier, "total_cost"), sum_where(is_inlier, "units")
    )
    return histogram.groupBy(LANE_KEY).agg(
        sum_where(is_inlier, "count").alias("kept_shipments"),
        sum_where(~is_inlier, "count").alias("removed_shipments"),
        F.max("rounds").alias("rounds"),
        cost_per_unit(F.sum("total_cost"), F.sum("units")).alias("raw_cost_per_unit"),
        trimmed_rate.alias("trimmed_cost_per_unit"),
    )
