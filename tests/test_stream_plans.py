"""Test that later micro-batches are incremental, reading unaffected weeks only for ID lookups."""

import re
from pathlib import Path

import pytest

from laneledger import Warehouse, read_ledger
from laneledger.plans.catalog import get_named_queries
from laneledger.runtime import STATE_STORE_SETTINGS
from laneledger.schemas import LATE_COSTS
from laneledger.sources.tables import read_changes_stream
from laneledger.streaming.postings import start_reconciliation_issues
from tests.builders import (
    append_parquet_file,
    as_line,
    cost,
    make_csv_lines,
    plan_row,
    posting,
    shipment,
    week,
    write_tables,
)
from tests.comparing import assert_matches_cross_check, explained_actions

# Columns a lookup may read from a table's full history, alongside its key. Parquet stores no
# values in the merge audit columns for rows that have never been merged.
MERGE_AUDIT_COLUMNS = {"posting_id", "posted_at", "merge_action", "original_amount"}
LOOKUP_COLUMNS = {
    "shipments": [{"shipment_id", "line_id"}, {"shipment_id", "week_start"}],
    "actual_costs": [
        {"shipment_id", "line_id"},
        {"shipment_id", "received_at"},
        {"shipment_id", "total_cost", *MERGE_AUDIT_COLUMNS},
    ],
    "overdue_costs": [{"shipment_id"}],
}
# The size of these tables is bounded by the date range, not the data volume.
SMALL_TABLES = {"feed_clock", "weekly_wbr_summary", "daily_postings"}

PARQUET_SCAN_PATTERN = re.compile(r"Scan parquet ?\n(?:\S.*\n)+")
# Matches paths written before the second batch, or the stream's initial shipments table.
HISTORY_PATH_PATTERN = re.compile(
    r"/(\w+)/\d+\.\w+(?:\.opening|\.\w+-0)?[\],]|/(shipments)\.parquet"
)


def append_input_batch(data_dir, weeks, first_line_id):
    """Append a shipment, a plan row, a cost line and a late posting for each of `weeks`."""
    days = 7 * weeks[-1]
    feeds = {
        "shipment_csv": [shipment(f"s{n}", week_start=week(n)) for n in weeks],
        "cost_csv": [cost(f"s{n - 1}", 5) for n in weeks],
        "plan_csv": [plan_row(9, 9, week_start=week(n)) for n in weeks],
    }
    for feed, rows in feeds.items():
        append_parquet_file(
            data_dir,
            feed,
            make_csv_lines(
                map(as_line, rows), f"{first_line_id}.csv", first_line_id, days
            ),
        )
    append_parquet_file(
        data_dir, "late_costs", [posting(n, 7 * n, f"s{n}", 7) for n in weeks]
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_shipment_intake",
        "stream_variance_bridge",
        "stream_overdue_costs",
        "stream_late_cost_refresh",
        "stream_daily_postings",
    ],
)
def test_second_batch_reads_history_only_by_week_or_id(
    spark, settings, tmp_path, warehouse, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    data_dir = write_tables(
        tmp_path / "data",
        shipments=[shipment(f"s{n}", week_start=week(n)) for n in range(6)],
        actual_costs=[cost(f"s{n}", 5) for n in range(6)],
        weekly_plan=[plan_row(9, 9, week_start=week(n)) for n in range(6)],
    )
    run_query = get_named_queries()[name]
    append_input_batch(data_dir, range(5), 1)
    run_query(spark, data_dir, warehouse.root)
    append_input_batch(data_dir, [5], 100)
    with explained_actions() as plans:
        result_df = run_query(spark, data_dir, warehouse.root)

    pruned_scan_count = 0
    for scan in PARQUET_SCAN_PATTERN.findall("\n".join(plans)):
        history_match = HISTORY_PATH_PATTERN.search(scan)
        if (
            not history_match
            or (table := history_match[1] or history_match[2]) in SMALL_TABLES
        ):
            continue
        if re.search(
            r"(Partition|Pushed)Filters: .*week_start[^)]*\d{4}-\d\d-\d\d", scan
        ):
            pruned_scan_count += 1
            assert str(week(0)) not in scan
        else:
            columns = set(re.findall(r"(\w+)#", scan.splitlines()[1])) - {
                "write_number"
            }
            assert any(
                columns <= allowed for allowed in LOOKUP_COLUMNS.get(table, ())
            ), scan
    assert pruned_scan_count
    assert_matches_cross_check(result_df, name, data_dir)


def test_stream_uses_rocksdb_state_store_in_default_session(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    assert all(session.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
    original_conf = session.conf.getAll
    warehouse = Warehouse(session, str(tmp_path))
    postings_df = read_changes_stream(session, awkward_dir, LATE_COSTS)

    query = start_reconciliation_issues(
        warehouse, read_ledger(session, awkward_dir).costs, postings_df
    )
    query.awaitTermination()

    offsets = Path(
        warehouse.path("checkpoints/reconciliation_issues/offsets/0")
    ).read_text()
    assert (
        "RocksDBStateStoreProvider" in offsets and session.conf.getAll == original_conf
    )
