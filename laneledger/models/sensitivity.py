"""Sensitivity of a lane's cost per unit to volume above or below plan.

Spark fits every lane in floating point and bounds the numerical error. A lane is refitted with
exact fractions only if the error could change a reported digit or mask constant ratios. A lane has
one row per week regardless of volume, so its weeks can safely be collected into a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import and_, mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import absolute_value, round_measure
from laneledger.operators.planning import with_plan_ratios
from laneledger.runtime import register_pickle_by_value
from laneledger.schemas import LANE_KEY

DECIMAL_PLACES = 6

_FIT_STATISTICS = ("slope", "intercept", "r_squared")
# Several hundred times the relative error of a double.
_RELATIVE_ERROR = 1e-13

register_pickle_by_value(__name__)


def rate_volume_sensitivity(bridge: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit a least-squares line of rate ratio on volume ratio (actual to plan) for each lane.

    A positive slope means that extra volume comes at a higher rate. Lanes with a constant volume
    ratio are excluded, and `r_squared` is null if the rate ratio is constant.
    """
    regr_functions = (F.regr_slope, F.regr_intercept, F.regr_r2)
    fit_stats = [regr_fn("rate_ratio", "volume_ratio") for regr_fn in regr_functions]
    error = _error_bound()
    is_precise = reduce(
        and_,
        (
            round_measure(x - error, DECIMAL_PLACES)
            == round_measure(x + error, DECIMAL_PLACES)
            for x in fit_stats
        ),
    )
    weeks = F.collect_list(
        F.struct("actual_units", "planned_units", "actual_cost", "planned_cost")
    )
    lanes = (
        with_plan_ratios(bridge.filter(F.col("missing_cost_shipments") == 0))
        .groupBy(LANE_KEY)
        .agg(
            F.count("*").alias("week_count"),
            *[
                round_measure(stat, DECIMAL_PLACES).alias(name)
                for name, stat in zip(_FIT_STATISTICS, fit_stats)
            ],
            F.when(~is_precise.eqNullSafe(True), weeks).alias("doubtful_weeks"),
        )
        .filter(F.col("week_count") >= min_weeks)
    )
    final_fits = lanes.mapInArrow(
        _refit_imprecise_lanes, lanes.drop("doubtful_weeks").schema
    )
    return final_fits.filter(F.col("slope").isNotNull())


def _error_bound() -> Column:
    """Return an aggregate bounding the fit's rounding error; null if a ratio appears constant."""
    max_x = F.max("volume_ratio")
    max_y = F.max(absolute_value("rate_ratio"))
    stddev_x = F.stddev_pop("volume_ratio")
    stddev_y = F.stddev_pop("rate_ratio")
    cancellation = F.try_divide(max_x, stddev_x) + F.try_divide(max_y, stddev_y)
    return (
        _RELATIVE_ERROR
        * cancellation
        * (1 + F.try_divide(stddev_y, stddev_x))
        * (1 + max_x)
    )


def _refit_imprecise_lanes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lanes = batch.drop_columns("doubtful_weeks")
        weeks = batch["doubtful_weeks"]
        yield lanes.filter(weeks.is_null())
        imprecise_lanes = zip(
            lanes.filter(weeks.is_valid()).to_pylist(), weeks.drop_null()
        )
        refitted = [
            lane | _exact_fit(lane_weeks.as_py())
            for lane, lane_weeks in imprecise_lanes
        ]
        yield pa.RecordBatch.from_pylist(refitted, lanes.schema)


def _exact_fit(weeks: list[dict]) -> dict[str, float | None]:
    xs = [Fraction(week["actual_units"], week["planned_units"]) for week in weeks]
    ys = [
        Fraction(w["actual_cost"]) / Fraction(w["planned_cost"]) / x
        for w, x in zip(weeks, xs)
    ]

    def scaled_covariance(left: list[Fraction], right: list[Fraction]) -> Fraction:
        return len(weeks) * sum(map(mul, left, right)) - sum(left) * sum(right)

    xx = scaled_covariance(xs, xs)
    xy = scaled_covariance(xs, ys)
    yy = scaled_covariance(ys, ys)
    if not xx:
        return dict.fromkeys(_FIT_STATISTICS)
    intercept = (sum(ys) - xy / xx * sum(xs)) / len(weeks)
    r_squared = _round_half_up(xy * xy / (xx * yy)) if yy else None
    return dict(
        zip(
            _FIT_STATISTICS,
            (_round_half_up(xy / xx), _round_half_up(intercept), r_squared),
        )
    )


def _round_half_up(value: Fraction) -> float:
    scaled = int(abs(value) * 10**DECIMAL_PLACES + Fraction(1, 2))
    return (scaled if value > 0 else -scaled) / 10**DECIMAL_PLACES
