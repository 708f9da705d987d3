"""Data quality checks on the loaded tables, to be reviewed before interpreting variances."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import (
    MONEY_PLACES,
    absolute_value,
    round_measure,
    sum_where,
    sum_columns,
)
from laneledger.functions.labels import plain_id
from laneledger.functions.measures import (
    TOLERANCE,
    cost_per_unit,
    exceeds_tolerance,
    reconciliation_difference,
)
from laneledger.operators.frames import (
    explode_true_conditions,
    hint_sort_merge_join,
    anti_join,
)
from laneledger.operators.ordering import shuffle_and_sort
from laneledger.operators.reports import lane_week_sums
from laneledger.operators.skew import join_lookup
from laneledger.runtime import materialize
from laneledger.schemas import (
    COST_COMPONENTS,
    LANE_KEY,
    LANE_WEEK_KEY,
    SHIPMENTS,
    WEEKLY_PLAN,
)


def without_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Return shipments with no cost row. Only the ID column of `costs` is read."""
    return anti_join(shipments, hint_sort_merge_join(costs), SHIPMENTS.key)


def missing_cost_records(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Return uncosted shipments with the columns needed to follow up on their invoices."""
    uncosted = without_costs(shipments, costs)
    return uncosted.select(
        "shipment_id", *LANE_WEEK_KEY, "carrier", "ship_mode", "units"
    )


def compute_sums_and_missing_costs(detail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute `lane_week_sums` and `missing_cost_records` in a single pass over `detail`.

    The pass aggregates costed shipments and keeps a separate row for each uncosted shipment.
    """
    is_missing = F.col("missing_cost_flag") == 1
    shipment_columns = ["shipment_id", "carrier", "ship_mode"]
    extra_group_keys = [
        F.when(is_missing, F.col(name)).alias(name) for name in shipment_columns
    ]
    partial_sums = materialize(lane_week_sums(detail, *extra_group_keys))
    measures = partial_sums.drop(*LANE_WEEK_KEY, *shipment_columns).columns
    missing_costs = partial_sums.filter(F.col("missing_cost_shipments") > 0).select(
        "shipment_id",
        *LANE_WEEK_KEY,
        "carrier",
        "ship_mode",
        F.col("actual_units").alias("units"),
    )
    return (
        partial_sums.groupBy(LANE_WEEK_KEY).agg(*sum_columns(*measures)),
        missing_costs,
    )


def missing_cost_report(
    missing_costs: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Sort uncosted shipments by week and ID. Materialized input skips the pre-sort shuffle."""
    sort_keys = ("week_start", "shipment_id")
    return (
        missing_costs.orderBy(*sort_keys)
        if is_materialized
        else shuffle_and_sort(missing_costs, *sort_keys)
    )


def cost_reconciliation_issues(
    costs: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return invoices (including orphans) whose components and total differ beyond `tolerance`."""
    difference = reconciliation_difference().alias("difference")
    invoices = costs.select("shipment_id", *COST_COMPONENTS, "total_cost", difference)
    return invoices.filter(exceeds_tolerance("difference", tolerance))


def reconciliation_report(issues: DataFrame) -> DataFrame:
    """Sort reconciliation issues by shipment ID."""
    return shuffle_and_sort(issues, "shipment_id")


def orphan_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Return cost rows with no matching shipment. These are excluded from variance reports."""
    return anti_join(costs, shipments, SHIPMENTS.key)


def publish_readiness(detail: DataFrame) -> DataFrame:
    """Count uncosted shipments and units per week, planned or not. Weeks with none are ready."""
    is_missing = F.col("missing_cost_flag") == 1
    weekly_totals = detail.groupBy("week_start").agg(
        F.count_if(is_missing).alias("missing_cost_shipments"),
        sum_where(is_missing, "units").alias("missing_cost_units"),
    )
    return weekly_totals.withColumn("ready", F.col("missing_cost_shipments") == 0)


def _planned_lane_weeks(plan: DataFrame) -> DataFrame:
    return plan.select(*LANE_WEEK_KEY, F.lit(True).alias("planned"))


def weekly_integrity_summary(detail: DataFrame, plan: DataFrame) -> DataFrame:
    """Summarize uncosted, unreconciled and unplanned shipments and unused plan rows by week."""
    difference = reconciliation_difference()
    shipment_totals = detail.groupBy(LANE_WEEK_KEY).agg(
        F.count("*").alias("shipment_count"),
        F.sum("missing_cost_flag").alias("missing_cost_shipments"),
        F.count_if(exceeds_tolerance(difference)).alias("unreconciled_shipments"),
        sum_where(exceeds_tolerance(difference), absolute_value(difference)).alias(
            "unreconciled_amount"
        ),
    )
    return (
        shipment_totals.join(_planned_lane_weeks(plan), LANE_WEEK_KEY, "full")
        .groupBy("week_start")
        .agg(
            *sum_columns("shipment_count", "missing_cost_shipments"),
            *sum_columns("unreconciled_shipments", "unreconciled_amount"),
            sum_where(F.col("planned").isNull(), "shipment_count").alias(
                "unplanned_shipments"
            ),
            F.count_if(F.col("shipment_count").isNull()).alias("idle_plan_rows"),
        )
    )


def cost_tie_out(shipments: DataFrame, costs: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate all booked costs by week into `reported`, `unplanned` and `no_shipment` buckets."""
    booked_costs = (
        costs.join(shipments, "shipment_id", "left")
        .groupBy(LANE_WEEK_KEY)
        .agg(F.count("*").alias("cost_rows"), *sum_columns("total_cost"))
    )
    bucket = (
        F.when(F.col("week_start").isNull(), "no_shipment")
        .when(F.col("planned"), "reported")
        .otherwise("unplanned")
    )
    return (
        booked_costs.join(_planned_lane_weeks(plan), LANE_WEEK_KEY, "left")
        .groupBy("week_start", bucket.alias("bucket"))
        .agg(*sum_columns("cost_rows", "total_cost"))
    )


def unplanned_lane_weeks(actuals: DataFrame, plan: DataFrame) -> DataFrame:
    """Return shipped lane-weeks excluded from the review, with the reason no plan row matches.

    The broadcast table of weeks and each lane's set of weeks are both bounded by the date range.
    """
    planned_weeks = (
        plan.select("week_start").distinct().withColumn("week_planned", F.lit(True))
    )
    weeks_by_lane = plan.groupBy("lane").agg(
        F.collect_set("week_start").alias("weeks_of_lane")
    )
    reason = (
        F.when(F.col("week_planned").isNull(), "week_not_planned")
        .when(F.col("weeks_of_lane").isNull(), "lane_not_planned")
        .when(F.array_contains("weeks_of_lane", F.col("week_start")), "other_region")
        .otherwise("gap_in_lane_plan")
    )
    measures = [
        "shipment_count",
        "actual_units",
        "actual_cost",
        "missing_cost_shipments",
    ]
    return (
        anti_join(actuals, plan, LANE_WEEK_KEY)
        .join(weeks_by_lane, "lane", "left")
        .join(F.broadcast(planned_weeks), "week_start", "left")
        .select(*LANE_WEEK_KEY, *measures, reason.alias("reason"))
    )


def misspelt_lane_weeks(actuals: DataFrame, plan: DataFrame) -> DataFrame:
    """Return unplanned lane-weeks that match a plan row after trimming and lowercasing the keys.

    If several plan rows match (`plan_spellings` > 1), the first spelling in sort order is returned.
    """
    normalized_columns = {f"folded_{name}": F.lower(F.trim(name)) for name in LANE_KEY}
    join_keys = ["week_start", *normalized_columns]
    spelling = F.struct(*[F.col(name).alias(f"planned_{name}") for name in LANE_KEY])
    plan_spellings = (
        plan.withColumns(normalized_columns)
        .groupBy(join_keys)
        .agg(F.min(spelling).alias("spelling"), F.count("*").alias("plan_spellings"))
    )
    return (
        anti_join(actuals, plan, LANE_WEEK_KEY)
        .withColumns(normalized_columns)
        .join(plan_spellings, join_keys)
        .select(
            *LANE_WEEK_KEY,
            "spelling.*",
            "plan_spellings",
            "shipment_count",
            "actual_cost",
        )
    )


def match_orphan_costs(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Match uncosted shipments to orphan costs whose IDs differ only in case and punctuation.

    A match is `unambiguous` if it is one-to-one. A single full outer join finds the unmatched rows
    on both sides, and only those rows are considered for matching.
    """
    is_shipment = F.col("total_cost").isNull()
    unmatched = materialize(
        shipments.select("shipment_id", *LANE_WEEK_KEY)
        .join(costs.select("shipment_id", "total_cost"), "shipment_id", "full")
        .filter(is_shipment | F.col("week_start").isNull())
        .withColumn("plain_id", plain_id("shipment_id"))
    ).filter(F.col("plain_id") != "")
    unambiguous_flags = unmatched.groupBy("plain_id").agg(
        (F.count("*") == 2).alias("unambiguous")
    )
    uncosted = join_lookup(
        unmatched.filter(is_shipment).drop("total_cost"),
        unambiguous_flags,
        ["plain_id"],
    )
    orphans = unmatched.filter(~is_shipment).select(
        "plain_id", F.col("shipment_id").alias("cost_shipment_id"), "total_cost"
    )
    # Rebalance so Spark can split the skewed partition when a normalized ID has many variants.
    matches = uncosted.hint("rebalance").join(orphans, "plain_id")
    return matches.select(
        "shipment_id", "cost_shipment_id", *LANE_WEEK_KEY, "total_cost", "unambiguous"
    )


def shipment_consistency_audit(shipments: DataFrame) -> DataFrame:
    """Return one row for each consistency check that a shipment fails."""
    planned_days = F.col("planned_transit_days")
    actual_days = F.col("actual_transit_days")
    violations = {
        "flag_contradicts_days": F.col("on_time_flag")
        != (actual_days <= planned_days).cast("int"),
        "lane_contradicts_sites": F.col("lane")
        != F.concat_ws("->", "origin_fc", "destination_fc"),
        "week_not_monday": F.weekday("week_start") != 0,
        "units_not_positive": F.col("units") <= 0,
        "negative_transit": F.least(planned_days, actual_days) < 0,
    }
    inconsistent = shipments.filter(reduce(or_, violations.values()))
    return inconsistent.select(
        "shipment_id",
        explode_true_conditions(violations).alias("finding"),
        *LANE_WEEK_KEY,
    )


def plan_rate_mismatches(plan: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return plan rows whose budget differs from units times forecast rate beyond `tolerance`."""
    implied_cost = round_measure(
        F.col("planned_units") * F.col("forecast_cost_per_unit"), MONEY_PLACES
    )
    return plan.select(
        *WEEKLY_PLAN.columns,
        cost_per_unit("planned_cost", "planned_units").alias("plan_cost_per_unit"),
        implied_cost.alias("implied_cost"),
        (F.col("planned_cost") - implied_cost).alias("difference"),
    ).filter(exceeds_tolerance("difference", tolerance))
