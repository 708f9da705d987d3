"""Root cause analysis for lanes whose unit cost exceeded the plan rate.

A lane's rate-pressure weeks are compared with its *baseline*: its other planned, fully costed
weeks, or all of them if every week had rate pressure. The rate variance of the rate-pressure weeks
is then decomposed, to the cent, into:

- plan_rate: the lane costs more than planned even in baseline weeks
- service: volume shifted to more expensive modes
- carrier_mix: within a mode, volume shifted to more expensive or new carriers
- capacity: carriers raised linehaul rates in weeks with volume well above plan
- carrier_price: carriers raised linehaul rates in the other weeks
- fuel, accessorial: those charges were higher per unit
- billing: totals exceeded the sum of their components by more than in the baseline

Each effect is computed and rounded independently; `rounding` holds the residual.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import measures
from laneledger.functions.exact import coalesce_zero, sum_columns
from laneledger.functions.labels import is_rate_pressure
from laneledger.operators.ordering import lane_window
from laneledger.schemas import COST_COMPONENTS, LANE_KEY, LANE_WEEK_KEY, TOTAL


def rate_pressure_root_cause(detail: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rate variance by cause, and the primary cause, for each lane with rate pressure."""
    units = F.col("units")
    linehaul_cost = F.col("linehaul_cost")
    price_increase = linehaul_cost - units * F.col("carrier_haulage")
    is_high_volume = measures.is_tight_volume("actual_units", "planned_units")
    plan_rate = F.col("planned_cost").cast("double") / F.col("planned_units")
    baseline_billing_diff = measures.reconciliation_difference(
        "lane_total_cost", [f"lane_{cost_col}" for cost_col in COST_COMPONENTS]
    )
    effects = {
        "plan_rate": units * (F.col("lane_total_cost") - plan_rate),
        "service": units * (F.col("mode_haulage") - F.col("lane_linehaul_cost")),
        "carrier_mix": units * (F.col("carrier_haulage") - F.col("mode_haulage")),
        "capacity": F.when(is_high_volume, price_increase),
        "carrier_price": F.when(~is_high_volume, price_increase),
        "fuel": F.col("fuel_surcharge") - units * F.col("lane_fuel_surcharge"),
        "accessorial": F.col("accessorial_cost")
        - units * F.col("lane_accessorial_cost"),
        "billing": measures.reconciliation_difference() - units * baseline_billing_diff,
    }
    explained_variance = reduce(add, (F.col(f"{cause}_effect") for cause in effects))
    lane_effects = (
        _with_baseline_rates(_aggregate_service_weeks(detail, plan))
        .filter("pressured")
        .groupBy(LANE_KEY)
        .agg(
            F.count_if("speaks_for_week").alias("pressure_weeks"),
            F.sum(F.when(F.col("speaks_for_week"), F.col("rate_variance"))).alias(
                "rate_variance"
            ),
            *[
                coalesce_zero(F.sum(effect)).cast(TOTAL).alias(f"{cause}_effect")
                for cause, effect in effects.items()
            ],
        )
        .withColumn("rounding", F.col("rate_variance") - explained_variance)
    )
    effect_structs = [
        F.struct(F.col(f"{cause}_effect").alias("effect"), F.lit(cause).alias("cause"))
        for cause in effects
    ]
    return lane_effects.withColumn(
        "primary_cause", F.greatest(*effect_structs)["cause"]
    )


def _aggregate_service_weeks(detail: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate planned, fully costed lane-weeks by mode and carrier, adding a `pressured` flag.

    The result has at most weeks * modes * carriers rows per lane, regardless of shipment volume.
    """
    lane_week_window = Window.partitionBy(*LANE_WEEK_KEY).orderBy(
        "ship_mode", "carrier"
    )
    full_window = lane_week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unit_cols = ("actual_units", "planned_units")
    return (
        detail.groupBy(*LANE_WEEK_KEY, "ship_mode", "carrier")
        .agg(*sum_columns("units", *COST_COMPONENTS, "total_cost", "missing_cost_flag"))
        .join(plan, LANE_WEEK_KEY)
        .withColumns(
            {
                "actual_units": F.sum("units").over(full_window),
                "actual_cost": F.sum("total_cost").over(full_window),
                "missing_cost_shipments": F.sum("missing_cost_flag").over(full_window),
                "speaks_for_week": F.row_number().over(lane_week_window) == 1,
            }
        )
        .filter(F.col("missing_cost_shipments") == 0)
        .withColumns(
            {
                "volume_variance": measures.volume_variance(*unit_cols, "planned_cost"),
                "rate_variance": measures.rate_variance(
                    *unit_cols, "actual_cost", "planned_cost"
                ),
            }
        )
        .withColumn("pressured", is_rate_pressure())
    )


def _with_baseline_rates(service_weeks: DataFrame) -> DataFrame:
    """Add baseline unit costs for each row's lane, and baseline linehaul rates for its mode and
    carrier. Groups with no volume in a baseline week fall back to their rate over all weeks.
    """
    has_volume = F.col("units") > 0

    def baseline_rate(cost_col: str, *partition_cols: str) -> Column:
        def rate_where(condition: Column) -> Column:
            cost_sum, unit_sum = (
                F.sum(F.when(condition, F.col(name).cast("double"))).over(
                    lane_window(*partition_cols)
                )
                for name in (cost_col, "units")
            )
            return cost_sum / unit_sum

        return F.coalesce(
            rate_where(has_volume & ~F.col("pressured")),
            rate_where(has_volume),
            F.lit(0.0),
        )

    # Apply the windows from finest to coarsest grain so they share one shuffle and one sort.
    cost_cols = (*COST_COMPONENTS, "total_cost")
    return (
        service_weeks.repartition(*LANE_KEY)
        .withColumn(
            "carrier_haulage", baseline_rate("linehaul_cost", "ship_mode", "carrier")
        )
        .withColumn("mode_haulage", baseline_rate("linehaul_cost", "ship_mode"))
        .withColumns(
            {f"lane_{cost_col}": baseline_rate(cost_col) for cost_col in cost_cols}
        )
    )
