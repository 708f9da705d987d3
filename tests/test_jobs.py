"""Tests for batch job outputs, idempotency and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from laneledger import read_ledger
from laneledger.jobs import loading, merging, publishing, refreshing, review
from laneledger.plans.catalog import get_named_queries
from laneledger.schemas import BASE_TABLES, LATE_COSTS, PLAN_REVISIONS, SHIPMENTS
from laneledger.sources.tables import read_lines, read_table
from tests.builders import (
    as_line,
    cost,
    make_csv_lines,
    make_dataframe,
    make_ledger,
    plan_row,
    posting,
    shipment,
    week,
)
from tests.comparing import (
    assert_matches_cross_check,
    assert_matches_sql,
    final_plan,
    collect_sorted_rows,
)
from tests.stopping import stopped_at


@pytest.mark.parametrize(
    "name, table_name",
    [
        ("weekly_review_package", "quarantine/actual_costs"),
        ("append_delivered_files", "loaded_files/shipments"),
        ("quarantine_rejected_lines", "quarantine/weekly_plan"),
        ("merge_late_costs", "quarantine/late_costs"),
        ("merge_plan_revisions", "quarantine/plan_revisions"),
        ("refresh_affected_weeks", "weekly_wbr_summary"),
        ("publish_ready_weeks", "published_bridge"),
    ],
)
def test_jobs_recover_from_failure_and_are_idempotent(
    spark, awkward_dir, warehouse, name, table_name
):
    run_job = get_named_queries()[name]
    with stopped_at(table_name):
        run_job(spark, awkward_dir, warehouse.root)
    for _ in range(2):
        assert_matches_cross_check(
            run_job(spark, awkward_dir, warehouse.root), name, awkward_dir
        )


def test_rebuild_removes_stale_rows_and_accounts_for_all_lines(
    spark, small_dir, awkward_dir, warehouse
):
    name = "rebuild_reporting_tables"
    rebuild = get_named_queries()[name]
    rebuild(spark, small_dir, warehouse.root)
    assert_matches_cross_check(
        rebuild(spark, awkward_dir, warehouse.root), name, awkward_dir
    )
    for table in BASE_TABLES:
        outputs = (warehouse.base(table), warehouse.rejected_lines(table))
        stored_line_ids = sorted(
            row
            for output in outputs
            for row in collect_sorted_rows(output.read(), "line_id")
        )
        data_lines_df = read_lines(spark, awkward_dir, table).filter("line_no > 1")
        assert stored_line_ids == collect_sorted_rows(data_lines_df, "line_id")


def test_rebuilt_reports_do_not_use_broadcast_joins(spark, awkward_dir):
    plan = final_plan(
        get_named_queries()["rebuild_reporting_tables"](spark, awkward_dir)
    )
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_append_completes_interrupted_batch_before_new_files(spark, warehouse):
    warehouse.seed(
        {SHIPMENTS: make_dataframe(spark, "shipments", [shipment("old", 1)])}
    )
    first_batch = make_csv_lines(
        [as_line(shipment("old", 2)), as_line(shipment("new", 2)), "cut off"]
    )
    second_batch = make_csv_lines(
        [as_line(shipment(shipment_id, 3)) for shipment_id in ("new", "newer")],
        "second.csv",
        10,
    )
    with stopped_at("quarantine/shipments"):
        loading.append_new_files(
            warehouse, SHIPMENTS, make_dataframe(spark, "shipment_csv", first_batch)
        )

    lines_df = make_dataframe(spark, "shipment_csv", first_batch + second_batch)
    files_df = loading.append_new_files(warehouse, SHIPMENTS, lines_df)

    assert collect_sorted_rows(files_df) == [
        ("first.csv", 3, 1, 1, 1),
        ("second.csv", 2, 1, 1, 0),
    ]
    stored_df = warehouse.ledger().shipments
    assert collect_sorted_rows(stored_df, "shipment_id", "units") == [
        ("new", 2),
        ("newer", 3),
        ("old", 1),
    ]
    assert collect_sorted_rows(
        warehouse.rejected_lines(SHIPMENTS).read(), "line_id"
    ) == [(2,), (4,), (11,)]


@pytest.mark.parametrize(
    "feed", [LATE_COSTS, PLAN_REVISIONS], ids=lambda feed: feed.name
)
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, empty_dir, warehouse, feed
):
    warehouse.seed({feed.target: read_table(spark, awkward_dir, feed.target)})
    entries_df = read_table(spark, awkward_dir, feed)
    for batch_id in (2, 0, 1, 2):
        merging.merge_entries(
            warehouse, feed, entries_df.filter(f"{feed.id_column} % 3 = {batch_id}")
        )

    name = f"merge_{feed.name}"
    merged_df = get_named_queries()[name](spark, empty_dir, warehouse.root)
    assert_matches_cross_check(merged_df, name, awkward_dir)
    any_null = " OR ".join(f"{column} IS NULL" for column in feed.required_columns)
    incomplete_query = f"SELECT DISTINCT * FROM {feed.name} WHERE {any_null}"
    assert_matches_sql(
        warehouse.incomplete_entries(feed).read(), incomplete_query, awkward_dir
    )


def make_three_week_ledger(spark, uncosted=()):
    return make_ledger(
        spark,
        [shipment(f"s{n}", week_start=week(n)) for n in range(3)]
        + [shipment("off", lane="X->Y")],
        [
            cost(shipment_id, 100)
            for shipment_id in ("s0", "s1", "s2", "off")
            if shipment_id not in uncosted
        ],
        [plan_row(10, 100, week_start=week(n)) for n in range(3)],
    )


def test_refresh_overwrites_only_affected_week_partitions(spark, warehouse):
    ledger = make_three_week_ledger(spark)
    postings_df = make_dataframe(
        spark, "late_costs", [posting(1, 30, "s1", 130), posting(2, 30, "off", 1)]
    )
    refreshing.store_reports(warehouse, ledger)
    files_before = set(Path(warehouse.root).glob("bridge_by_week/*/*.parquet"))
    with stopped_at("weekly_wbr_summary"):
        refreshing.refresh_affected_weeks(warehouse, ledger, postings_df)

    summary_df = refreshing.refresh_affected_weeks(warehouse, ledger, postings_df)

    files_after = set(Path(warehouse.root).glob("bridge_by_week/*/*.parquet"))
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"week_start={week(1)}"
    }
    assert collect_sorted_rows(
        summary_df, "week_start", "actual_cost", "prior_week_cost_change", "refreshed"
    ) == [
        (week(0), 100, None, False),
        (week(1), 130, 30, True),
        (week(2), 100, -30, False),
    ]


def test_incremental_refreshes_are_cumulative(spark, warehouse):
    shipments = [shipment("a"), shipment("b")]
    costs = [cost("a", 100), cost("b", 100)]
    ledger = make_ledger(spark, shipments, costs, [plan_row(20, 200)])

    def refresh(*postings):
        postings_df = make_dataframe(spark, "late_costs", postings)
        return (
            refreshing.refresh_affected_weeks(warehouse, ledger, postings_df)
            .first()
            .actual_cost
        )

    assert refresh(posting(2, 30, "a", 130)) == 230
    assert refresh(posting(3, 31, "b", 150)) == 280
    assert refresh(posting(1, 29, "a", 999)) == 280


def test_week_is_unpublished_when_unplanned_shipment_has_no_cost(spark, warehouse):
    publishing.publish_ready_weeks(warehouse, make_three_week_ledger(spark))
    republished = publishing.publish_ready_weeks(
        warehouse, make_three_week_ledger(spark, uncosted=["off"])
    )
    assert collect_sorted_rows(republished.bridge, "week_start") == [
        (week(1),),
        (week(2),),
    ]
    assert collect_sorted_rows(republished.blockers, "shipment_id", "week_start") == [
        ("off", week(0))
    ]


def test_standard_query_outputs_are_complete_and_sorted(
    spark, settings, awkward_dir, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    read_ledger(spark, awkward_dir).precomputed().register_views()
    index_df = review.run_standard_queries(spark, str(tmp_path))
    assert_matches_cross_check(index_df, "core_query_suite", awkward_dir)
    for name, result_df in review.standard_queries(spark).items():
        part_files = sorted(tmp_path.glob(f"{name}/part-*"))
        stored_rows = [
            row for part in part_files for row in pq.read_table(part).to_pylist()
        ]
        assert stored_rows == [row.asDict() for row in result_df.collect()]
