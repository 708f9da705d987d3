"""Tests that incremental loads process each line exactly once when a feed changes between runs."""

import pytest

from laneledger.jobs.loading import append_new_files, load_table
from laneledger.schemas import SHIPMENTS
from laneledger.sources.csv_files import read_delivered_lines
from tests.builders import as_line, make_csv_lines, make_dataframe, shipment
from tests.comparing import explained_actions, collect_sorted_rows
from tests.stopping import stopped_at

A, B, C = (as_line(shipment(shipment_id)) for shipment_id in "abc")


@pytest.fixture
def deliver(spark, tmp_path):
    """Put lines into `shipments.csv` in place of what it held, and read it."""

    def write_and_read(*raw_lines):
        path = tmp_path / "shipments.csv"
        path.write_text("\n".join(["header", *raw_lines]))
        return read_delivered_lines(spark, str(path))

    return write_and_read


def get_stored_ids(warehouse):
    return "".join(
        shipment_id
        for (shipment_id,) in collect_sorted_rows(
            warehouse.ledger().shipments, "shipment_id"
        )
    )


def get_quarantined_lines(warehouse):
    rejected_rows = collect_sorted_rows(
        warehouse.rejected_lines(SHIPMENTS).read(), "line_id", "raw_line"
    )
    assert len(dict(rejected_rows)) == len(rejected_rows)
    return [raw_line for _, raw_line in rejected_rows]


def collect_file_counts(files_df):
    return collect_sorted_rows(files_df.drop("file_name"))


def test_append_completes_partially_loaded_file(spark, warehouse):
    lines = make_csv_lines([A, B, C])
    append_new_files(
        warehouse, SHIPMENTS, make_dataframe(spark, "shipment_csv", lines[:2])
    )
    files_df = append_new_files(
        warehouse, SHIPMENTS, make_dataframe(spark, "shipment_csv", lines)
    )
    assert collect_sorted_rows(files_df) == [("first.csv", 3, 3, 0, 0)]
    assert (get_stored_ids(warehouse), get_quarantined_lines(warehouse)) == ("abc", [])


def test_append_processes_only_new_lines_when_file_grows(warehouse, deliver):
    append_new_files(warehouse, SHIPMENTS, deliver(A, "bad"))
    files_df = append_new_files(warehouse, SHIPMENTS, deliver(A, "bad", B, A))
    assert collect_file_counts(files_df) == [(4, 2, 1, 1)]
    assert (get_stored_ids(warehouse), get_quarantined_lines(warehouse)) == (
        "ab",
        ["bad", A],
    )


def test_append_recovers_when_file_is_overwritten_after_failure(warehouse, deliver):
    with stopped_at("quarantine/shipments"):
        append_new_files(warehouse, SHIPMENTS, deliver(A, "bad"))
    for _ in range(2):
        files_df = append_new_files(warehouse, SHIPMENTS, deliver(B, "worse", C))
    assert collect_file_counts(files_df) == [(5, 3, 0, 2)]
    assert (get_stored_ids(warehouse), get_quarantined_lines(warehouse)) == (
        "abc",
        ["bad", "worse"],
    )


def test_full_load_resets_ingestion_state(warehouse, deliver):
    append_new_files(warehouse, SHIPMENTS, deliver(A, "bad", B))
    load_table(warehouse, SHIPMENTS, deliver(A, "bad"))
    files_df = append_new_files(warehouse, SHIPMENTS, deliver(A, "bad", B))
    assert collect_file_counts(files_df) == [(3, 2, 0, 1)]
    assert (get_stored_ids(warehouse), get_quarantined_lines(warehouse)) == (
        "ab",
        ["bad"],
    )


def test_append_does_not_broadcast_stored_keys_or_line_ids(spark, warehouse):
    load_table(
        warehouse, SHIPMENTS, make_dataframe(spark, "shipment_csv", make_csv_lines([A]))
    )
    lines_df = make_dataframe(spark, "shipment_csv", make_csv_lines([A, B, A, C]))
    with explained_actions() as plans:
        append_new_files(warehouse, SHIPMENTS, lines_df)
    assert get_stored_ids(warehouse) == "abc"
    assert "LeftAnti" in "".join(plans) and "BroadcastExchange" not in "".join(plans)
