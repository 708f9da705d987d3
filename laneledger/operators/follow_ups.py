"""The full list of follow-up actions for a review. The commentary includes only examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger import schemas
from laneledger.operators.frames import columns_or_nulls, union_all
from laneledger.operators.ordering import with_row_numbers, shuffle_and_sort
from laneledger.operators.pressure import recurring_rate_pressure
from laneledger.operators.skew import join_lookup
from laneledger.schemas import LANE_WEEK_KEY

_DETAIL_SCHEMA = schemas.struct(
    week_start=schemas.DATE,
    region=schemas.TEXT,
    lane=schemas.TEXT,
    shipment_id=schemas.TEXT,
    item_count=schemas.COUNT,
    variance=schemas.TOTAL,
)


def review_follow_ups(
    summary: DataFrame, bridge: DataFrame, missing_costs: DataFrame
) -> DataFrame:
    """Return one row per recommended action, with `action_no` giving the order to perform them.

    First, hold the weeks with missing costs. Then, for each week, resolve its missing costs and
    refresh it. Finally, review the lanes under recurring rate pressure, highest variance first.
    `variance` refers to the action's lane-week, week or lane, and is null if there is no plan.
    """
    held_weeks = missing_costs.groupBy("week_start").agg(
        F.count("*").alias("item_count")
    )
    lane_week_variances = bridge.select(
        *LANE_WEEK_KEY, F.col("total_variance").alias("variance")
    )
    weekly_variances = summary.select(
        "week_start", F.col("cost_variance").alias("variance")
    )
    rate_pressure_lanes = recurring_rate_pressure(bridge).withColumnsRenamed(
        {"pressure_weeks": "item_count", "rate_variance": "variance"}
    )
    actions = [
        _build_recommendations(
            held_weeks.agg(F.count("*").alias("item_count")).filter(
                F.col("item_count") > 0
            ),
            "hold_weeks",
            "Hold back the weeks whose costs are incomplete: %s in all.",
            ["item_count"],
        ),
        _build_recommendations(
            join_lookup(missing_costs, lane_week_variances, LANE_WEEK_KEY, "left"),
            "resolve_cost",
            "Obtain the cost of shipment %s on %s (%s) in the week of %s.",
            ["shipment_id", "lane", "region", "week_start"],
        ),
        _build_recommendations(
            held_weeks.join(weekly_variances, "week_start", "left"),
            "refresh_week",
            "Refresh the week of %s once its missing costs (%s) are booked.",
            ["week_start", "item_count"],
        ),
        _build_recommendations(
            rate_pressure_lanes,
            "review_rate",
            "Review %s (%s) with transport operations; it was under rate pressure in %s weeks.",
            ["lane", "region", "item_count"],
        ),
    ]
    is_review = F.col("action") == "review_rate"
    review_sort_key = F.when(is_review, F.struct(-F.col("variance"), "lane", "region"))
    sort_keys = [
        is_review,
        "week_start",
        F.asc_nulls_last("shipment_id"),
        review_sort_key,
    ]
    numbered = with_row_numbers(
        shuffle_and_sort(union_all(actions), *sort_keys), "action_no"
    )
    return numbered.select("action_no", "action", *_DETAIL_SCHEMA.names, "commentary")


def _build_recommendations(
    df: DataFrame, action: str, template: str, template_columns: list[str]
) -> DataFrame:
    format_args = [F.col(name).cast("string") for name in template_columns]
    return df.select(
        F.lit(action).alias("action"),
        *columns_or_nulls(df, _DETAIL_SCHEMA.names, _DETAIL_SCHEMA),
        F.format_string(template, *format_args).alias("commentary"),
    )
