"""Generate a draft of the weekly commentary from the reports.

The output is a short list of sentences regardless of data volume. Each row includes the week, lane
and value that its sentence describes, so readers can trace it back to the reports.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.exact import as_column, absolute_value, sum_columns
from laneledger.functions.labels import label_by_sign
from laneledger.operators import insights
from laneledger.operators.frames import columns_or_nulls, anti_join, union_all
from laneledger.operators.ordering import top_k
from laneledger.operators.pressure import recurring_rate_pressure
from laneledger.operators.reports import largest_variance_first
from laneledger.schemas import BRIDGE, LANE_WEEK_KEY

# Maximum lanes, weeks or shipments listed per section. `review_follow_ups` has the full list.
MAX_MENTIONS = 3


def business_narrative(
    summary: DataFrame,
    bridge: DataFrame,
    actuals: DataFrame,
    issues: DataFrame,
    missing_costs: DataFrame,
) -> DataFrame:
    """Build the commentary in order: result, data problems, drivers, movement and follow-ups."""
    sections = {
        "Latest result": _describe_latest_result(summary),
        "Data problems": _describe_data_quality_issues(bridge, actuals, issues),
        "Key drivers": _describe_key_drivers(summary, bridge),
        "Prior-week movement": _describe_cost_trend(summary),
        "Follow-ups": _describe_follow_ups(bridge, missing_costs),
    }
    paragraphs = [(section, df) for section, dfs in sections.items() for df in dfs]
    sentences = union_all(
        df.withColumns({"section": F.lit(section), "paragraph": F.lit(index)})
        for index, (section, df) in enumerate(paragraphs)
    )
    line_no = F.row_number().over(Window.orderBy("paragraph", "mention")).cast("long")
    return sentences.select(
        line_no.alias("line_no"), "section", *LANE_WEEK_KEY, "figure", "sentence"
    )


def render_markdown(narrative: DataFrame) -> DataFrame:
    """Render the commentary as Markdown lines in a single `text` column."""
    window = Window.orderBy("line_no")
    is_section_start = ~F.lag("section").over(window).eqNullSafe(F.col("section"))
    heading = F.when(is_section_start, F.format_string("\n## %s\n\n", "section"))
    title = F.when(F.col("line_no") == 1, "# Weekly freight cost commentary\n")
    return narrative.select(
        F.concat_ws("", title, heading, F.lit("- "), "sentence").alias("text")
    )


def _render_sentences(
    df: DataFrame, measure_column: str, template: str, *values: Column | str
) -> DataFrame:
    """Render one sentence per row by formatting `template` with `values`."""
    format_args = [as_column(value).cast("string") for value in values]
    return df.select(
        "mention" if "mention" in df.columns else F.lit(1).alias("mention"),
        *columns_or_nulls(df, LANE_WEEK_KEY, BRIDGE),
        F.col(measure_column).cast("double").alias("figure"),
        F.format_string(template, *format_args).alias("sentence"),
    )


def _format_amount(value: Column | str) -> Column:
    return F.format_number(value, 2)


def _format_count(value: Column | str) -> Column:
    return F.format_number(value, 0)


def _format_signed_amount(value: str) -> Column:
    return F.concat(
        label_by_sign(value, "+", "-", ""), _format_amount(absolute_value(value))
    )


def _format_plan_variance(variance: str) -> Column:
    suffix = label_by_sign(variance, " above plan", " below plan")
    return F.coalesce(
        F.concat(_format_amount(absolute_value(variance)), suffix),
        F.lit("exactly on plan"),
    )


def _describe_latest_result(summary: DataFrame) -> Iterator[DataFrame]:
    yield _render_sentences(
        insights.latest_week_snapshot(summary),
        "cost_variance",
        "In the week of %s the network moved %s units against a plan of %s. "
        "They cost %s against a budget of %s, which is %s.",
        "week_start",
        _format_count("actual_units"),
        _format_count("planned_units"),
        _format_amount("actual_cost"),
        _format_amount("planned_cost"),
        _format_plan_variance("cost_variance"),
    )
    yield _render_sentences(
        insights.peak_unfavorable_week(summary),
        "cost_variance",
        "The most unfavorable week of the period was that of %s, at %s.",
        "week_start",
        _format_plan_variance("cost_variance"),
    )


def _describe_data_quality_issues(
    bridge: DataFrame, actuals: DataFrame, issues: DataFrame
) -> Iterator[DataFrame]:
    yield _render_sentences(
        actuals.agg(*sum_columns("missing_cost_shipments", "shipment_count")),
        "missing_cost_shipments",
        "Shipments without a cost record: %s of %s. A missing cost counts as 0 until it is booked.",
        _format_count("missing_cost_shipments"),
        _format_count("shipment_count"),
    )
    unconfirmed_savings = bridge.filter(
        (F.col("missing_cost_shipments") > 0) & (F.col("total_variance") < 0)
    )
    yield _render_sentences(
        top_k(unconfirmed_savings, largest_variance_first(), 1, "mention"),
        "total_variance",
        "%s (%s) looks %s in the week of %s, but lacks the cost of %s of its shipments; "
        "do not read that as a saving yet.",
        "lane",
        "region",
        _format_plan_variance("total_variance"),
        "week_start",
        _format_count("missing_cost_shipments"),
    )
    issue_totals = issues.agg(
        F.count("*").alias("bills"), F.sum(absolute_value("difference")).alias("gap")
    )
    yield _render_sentences(
        issue_totals.filter(F.col("bills") > 0),
        "gap",
        "Bills that differ from the sum of their components: %s, by %s in all.",
        _format_count("bills"),
        _format_amount("gap"),
    )
    unplanned = anti_join(actuals, bridge, LANE_WEEK_KEY).agg(
        *sum_columns("shipment_count", "actual_cost")
    )
    yield _render_sentences(
        unplanned.filter(F.col("shipment_count") > 0),
        "actual_cost",
        "Shipments on lane-weeks without a plan: %s. Their cost of %s is not in this review.",
        _format_count("shipment_count"),
        _format_amount("actual_cost"),
    )


def _describe_key_drivers(summary: DataFrame, bridge: DataFrame) -> Iterator[DataFrame]:
    operating_drivers = insights.top_operating_drivers(bridge, MAX_MENTIONS).filter(
        "total_variance != 0"
    )
    breakdown_text = F.concat(
        F.lit(": "),
        _format_signed_amount("volume_variance"),
        F.lit(" from volume and "),
        _format_signed_amount("rate_variance"),
        F.lit(" from rate"),
    )
    yield _render_sentences(
        operating_drivers.withColumnRenamed("variance_rank", "mention"),
        "total_variance",
        "With all its costs booked, %s (%s) was %s in the week of %s%s.",
        "lane",
        "region",
        _format_plan_variance("total_variance"),
        "week_start",
        F.coalesce(breakdown_text, F.lit(", for which no units were planned")),
    )
    is_latest = F.col("week_start") == summary.agg(F.max("week_start")).scalar()
    above_plan = bridge.filter(is_latest & (F.col("total_variance") > 0))
    yield _render_sentences(
        top_k(above_plan, largest_variance_first(), 1, "mention"),
        "total_variance",
        "The largest overspend of the latest week was on %s (%s): %s against a budget of %s.",
        "lane",
        "region",
        _format_amount("actual_cost"),
        _format_amount("planned_cost"),
    )


def _describe_cost_trend(summary: DataFrame) -> Iterator[DataFrame]:
    change_column = "prior_week_cost_change"
    direction = label_by_sign(change_column, "rose by ", "fell by ")
    change_text = F.concat(
        direction, _format_amount(absolute_value(change_column)), F.lit(" to")
    )
    with_prior_week = summary.filter(F.col(change_column).isNotNull())
    yield _render_sentences(
        top_k(with_prior_week, [F.desc("week_start")], MAX_MENTIONS, "mention"),
        change_column,
        "In the week of %s cost %s %s and closed %s.",
        "week_start",
        F.coalesce(change_text, F.lit("stayed at")),
        _format_amount("actual_cost"),
        _format_plan_variance("cost_variance"),
    )


def _describe_follow_ups(
    bridge: DataFrame, missing_costs: DataFrame
) -> Iterator[DataFrame]:
    held_weeks = missing_costs.groupBy("week_start").agg(F.count("*").alias("open"))
    yield _render_sentences(
        held_weeks.agg(F.count("*").alias("weeks"), *sum_columns("open")).filter(
            F.col("weeks") > 0
        ),
        "weeks",
        "Weeks held for missing costs: %s. Shipments to resolve in them: %s.",
        _format_count("weeks"),
        _format_count("open"),
    )
    yield _render_sentences(
        top_k(missing_costs, [F.desc("units"), "shipment_id"], MAX_MENTIONS, "mention"),
        "units",
        "Start with shipment %s: %s moved %s units on %s (%s) in the week of %s without a bill.",
        "shipment_id",
        "carrier",
        _format_count("units"),
        "lane",
        "region",
        "week_start",
    )
    yield _render_sentences(
        top_k(held_weeks, [F.desc("open"), "week_start"], MAX_MENTIONS, "mention"),
        "open",
        "Resolve the missing costs of the week of %s (%s open), then refresh its variances.",
        "week_start",
        _format_count("open"),
    )
    sort_keys = [F.desc("rate_variance"), "lane", "region"]
    yield _render_sentences(
        top_k(recurring_rate_pressure(bridge), sort_keys, MAX_MENTIONS, "mention"),
        "rate_variance",
        "Go through carrier mix, extra charges and the plan rate of %s (%s) with transport "
        "operations: rate pressure cost it %s over %s weeks, most recently in that of %s.",
        "lane",
        "region",
        _format_amount("rate_variance"),
        "pressure_weeks",
        "last_week",
    )
