"""Tests for the physical plan properties that matter for performance on large tables."""

import re

import pytest

from laneledger import read_ledger
from laneledger.jobs.review import (
    build_check_reports,
    build_review_reports,
    standard_queries,
)
from laneledger.plans.catalog import get_named_queries
from laneledger.sources.colocation import colocate
from tests.builders import week
from tests.comparing import assert_matches_cross_check, explained_actions, final_plan

COST_COLUMNS = ["shipment_id", "total_cost"]


@pytest.fixture
def plan_of(spark, settings, small_dir):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return lambda name: final_plan(get_named_queries()[name](spark, small_dir))


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


def test_bridge_scans_each_table_once_with_column_pruning(plan_of):
    assert scanned_columns(plan_of("bridge_report")) == [
        COST_COLUMNS,
        ["shipment_id", "week_start", "region", "lane", "units"],
        ["week_start", "region", "lane", "planned_units", "planned_cost"],
    ]


def test_plan_join_reuses_lane_week_aggregate_partitioning(plan_of):
    plan = plan_of("lane_week_plan_actual")
    assert plan.count("Exchange hashpartitioning") == 4
    assert "partial_sum" in plan and "Broadcast" not in plan


def test_missing_costs_anti_join_reads_only_join_key_from_costs(plan_of):
    plan = plan_of("missing_cost_records")
    assert "LeftAnti" in plan and ["shipment_id"] in scanned_columns(plan)


def test_top_variances_avoid_global_sort(plan_of):
    plan = plan_of("top_operating_drivers")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["regional_top_drivers", "rate_pressure_shipments"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_drill_down_reuses_costs_exchange(plan_of):
    assert scanned_columns(plan_of("rate_pressure_shipments")).count(COST_COLUMNS) == 1


def test_each_csv_line_is_split_once(plan_of):
    assert plan_of("domain_violations").count("split(") == 3


@pytest.mark.parametrize(
    "name", ["carrier_mix_shift", "carrier_mix_price_bridge", "lane_quarter_to_date"]
)
def test_lane_windows_share_one_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning(lane") == 1


def test_colocated_tables_join_without_shuffle(spark, settings, awkward_dir, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for _ in range(2):
        bridge_df = colocate(
            read_ledger(spark, awkward_dir), str(tmp_path), buckets=3
        ).bridge
    assert "hashpartitioning(shipment_id" not in final_plan(bridge_df)
    assert_matches_cross_check(bridge_df, "variance_bridge", awkward_dir)


def test_week_filter_is_pushed_down_to_scans(spark, awkward_dir):
    plan = final_plan(
        read_ledger(spark, awkward_dir).for_weeks([week(1), week(2)]).bridge
    )
    assert len(re.findall(r"PushedFilters: \[[^\]]*In\(week_start", plan)) == 2


def test_constraint_summary_scans_each_table_once(plan_of):
    assert len(scanned_columns(plan_of("table_constraint_summary"))) == 3


def test_precomputed_reports_skip_joins_and_shuffle_only_to_sort(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir).precomputed(with_missing_costs=True)
    ledger.register_views()
    for reports in build_review_reports(ledger) | build_check_reports(
        ledger
    ), standard_queries(spark):
        for name in ("variance_bridge", "missing_cost_records"):
            plan = final_plan(reports[name])
            assert "Join" not in plan and plan.count("Exchange") == 1
            assert_matches_cross_check(reports[name], name, awkward_dir)


def test_audit_sample_shuffles_invoices_once_without_materializing(plan_of):
    plan = plan_of("invoice_audit_sample")
    assert plan.count("Exchange shufflepartitionidpassthrough") == 1
    assert "rangepartitioning" not in plan and "/step-" not in plan


def test_weekly_job_does_not_broadcast_tables(spark, awkward_dir):
    name = "weekly_review_package"
    with explained_actions() as plans:
        assert_matches_cross_check(
            get_named_queries()[name](spark, awkward_dir), name, awkward_dir
        )
    assert "cost_id#" in "".join(plans) and "BroadcastExchange" not in "".join(plans)
