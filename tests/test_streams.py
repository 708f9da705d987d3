"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random

import pytest

from laneledger import read_ledger
from laneledger.operators.frames import union_all
from laneledger.plans.catalog import get_named_queries
from laneledger.schemas import ACTUAL_COSTS, BASE_TABLES, LATE_COSTS, SHIPMENTS
from laneledger.sources.tables import read_changes_stream, read_lines_stream
from laneledger.streaming import lane_weeks, overdue, postings
from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    append_parquet_file,
    as_line,
    cost,
    make_csv_lines,
    timestamp_at,
    posting,
    shipment,
    write_tables,
)
from tests.comparing import assert_matches_cross_check, collect_sorted_rows
from tests.stopping import stopped_at

FEEDS = ("shipment_csv", "cost_csv", "plan_csv", "late_costs")

LARGE_TABLE_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.unionOutputPartitioning": "true",
}


@pytest.mark.parametrize(
    "name, table_name",
    [
        ("stream_shipment_intake", "shipments"),
        ("stream_variance_bridge", "quarantine/actual_costs"),
        ("stream_overdue_costs", "feed_clock"),
        ("stream_late_cost_refresh", "actual_costs"),
        ("stream_reconciliation_issues", "reconciliation_issues"),
        ("stream_daily_postings", "counted_postings"),
    ],
)
def test_out_of_order_feeds_match_batch_result_after_restart(
    spark, settings, tmp_path, warehouse, name, table_name
):
    settings(LARGE_TABLE_DEFAULT_SESSION_CONF)
    tables = generate_edge_case_tables(seed=2)
    feeds = {feed: tables.pop(feed) for feed in FEEDS}
    data_dir = write_tables(tmp_path / "data", **tables)
    run_query = get_named_queries()[name]
    for rows in feeds.values():
        random.Random(3).shuffle(rows)

    for batch_index in range(3):
        for feed, rows in feeds.items():
            append_parquet_file(data_dir, feed, rows[batch_index::3])
        if batch_index == 1:
            with stopped_at(table_name, after_writing=True):
                run_query(spark, data_dir, warehouse.root)
        else:
            result_df = run_query(spark, data_dir, warehouse.root)

    assert_matches_cross_check(result_df, name, data_dir)
    if name == "stream_variance_bridge":
        quarantine_df = union_all(
            warehouse.rejected_lines(table).read() for table in BASE_TABLES
        )
        assert_matches_cross_check(quarantine_df, "quarantine_rejected_lines", data_dir)


def test_late_arriving_earlier_line_removes_stale_lane_week(spark, tmp_path, warehouse):
    duplicate_lines = make_csv_lines(
        [as_line(shipment("a", lane="A->C"))], "second.csv", 10
    )
    data_dir = write_tables(tmp_path / "data", shipment_csv=duplicate_lines)
    lines_df = read_lines_stream(spark, data_dir, SHIPMENTS, files_per_batch=1)
    query = lane_weeks.start_shipment_intake(
        warehouse, lines_df, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(lane_weeks.lane_week_totals(warehouse), "lane") == [
            ("A->C",)
        ]
        append_parquet_file(
            data_dir, "shipment_csv", make_csv_lines([as_line(shipment("a"))])
        )
        query.processAllAvailable()
        append_parquet_file(
            data_dir, "shipment_csv", make_csv_lines([as_line(shipment("a"))])
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(lane_weeks.lane_week_totals(warehouse), "lane") == [
        ("A->B",)
    ]
    quarantine_df = warehouse.rejected_lines(SHIPMENTS).read()
    assert collect_sorted_rows(quarantine_df, "raw_line", "reason") == [
        (duplicate_lines[1]["raw_line"], "duplicate_key")
    ]


def test_overdue_alert_fires_after_deadline_and_records_cost_arrival(
    spark, tmp_path, warehouse
):
    shipment_lines = make_csv_lines(
        [
            as_line(shipment(shipment_id))
            for shipment_id in ("just in time", "late", "never")
        ]
    )
    deadline_cost_lines = make_csv_lines([as_line(cost("just in time", 1))], days=14)
    data_dir = write_tables(
        tmp_path / "data", shipment_csv=shipment_lines, cost_csv=deadline_cost_lines
    )

    def run_and_collect_alerts():
        feeds = (
            read_lines_stream(spark, data_dir, table)
            for table in (SHIPMENTS, ACTUAL_COSTS)
        )
        overdue.start_overdue_costs(warehouse, *feeds).awaitTermination()
        return collect_sorted_rows(
            overdue.overdue_costs(warehouse), "shipment_id", "cost_received_at"
        )

    assert run_and_collect_alerts() == []
    append_parquet_file(
        data_dir, "cost_csv", make_csv_lines([], "only a header.csv", 10, days=15)
    )
    assert run_and_collect_alerts() == [("late", None), ("never", None)]
    append_parquet_file(
        data_dir,
        "cost_csv",
        make_csv_lines([as_line(cost("late", 1))], "third.csv", 20, days=20),
    )
    assert run_and_collect_alerts() == [("late", timestamp_at(20)), ("never", None)]
    append_parquet_file(
        data_dir,
        "cost_csv",
        make_csv_lines([as_line(cost("late", 1))], "stray.csv", 5, days=14),
    )
    assert run_and_collect_alerts() == [("never", None)]


def test_warehouse_rejects_a_different_stream(spark, empty_dir, warehouse):
    get_named_queries()["stream_daily_postings"](spark, empty_dir, warehouse.root)
    with pytest.raises(ValueError, match="daily_postings"):
        get_named_queries()["stream_late_cost_refresh"](
            spark, empty_dir, warehouse.root
        )
    assert not warehouse.bridge().exists()


def test_batch_replay_after_write_preserves_state(spark, tmp_path, warehouse):
    unreconciled_posting = posting(2, 5, "a", 10, linehaul_cost=0)
    data_dir = write_tables(tmp_path / "data", late_costs=[unreconciled_posting])

    def run_stream():
        costs_df = read_ledger(spark, data_dir).costs
        postings_df = read_changes_stream(spark, data_dir, LATE_COSTS)
        postings.start_reconciliation_issues(
            warehouse, costs_df, postings_df
        ).awaitTermination()

    with stopped_at(
        "reconciliation_issues", after_writing=True, label="reconciliation_issues-0"
    ):
        run_stream()
    append_parquet_file(data_dir, "late_costs", [posting(1, 4, "a", 7)])
    run_stream()

    assert collect_sorted_rows(postings.reconciliation_issues(warehouse).read()) == [
        ("a", "open", 2, 10, 10)
    ]


def test_replayed_posting_updates_lane_week_exactly_once(spark, awkward_dir, warehouse):
    name = "stream_late_cost_refresh"
    run_query = get_named_queries()[name]
    with stopped_at("variance_bridge", after_writing=True, label="late_cost_refresh-0"):
        run_query(spark, awkward_dir, warehouse.root)
    assert_matches_cross_check(
        run_query(spark, awkward_dir, warehouse.root), name, awkward_dir
    )
