"""Tests for CSV readers and exports."""

import csv
import os
from decimal import Decimal
from pathlib import Path

import pytest

from laneledger import read_ledger
from laneledger.jobs import loading, review
from laneledger.schemas import BASE_TABLES, WEEKLY_PLAN
from laneledger.sources import csv_files
from laneledger.sources.exports import export_csv, export_reports
from tests.builders import as_line, cost, plan_row, shipment
from tests.comparing import collect_sorted_rows


def read_exported_records(export_dir):
    records = []
    for part in sorted(Path(export_dir).glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_export_preserves_text_and_distinguishes_empty_from_null(spark, tmp_path):
    texts = [
        " padded ",
        "",
        None,
        'a "b", c',
        '"',
        "x\ny",
        "x\r\ny",
        "x\r",
        "back\\",
        "#1",
        "é🚚",
    ]
    rows = [(text, index) for index, text in enumerate(texts)]
    report_df = spark.createDataFrame(rows, "text string, place long").orderBy("place")

    assert collect_sorted_rows(
        export_csv(report_df, str(tmp_path), "texts")
    ) == collect_sorted_rows(report_df)
    records = read_exported_records(tmp_path / "texts")
    assert [record["text"] for record in records] == [text or "" for text in texts]


def test_export_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    export_csv(spark.range(9), str(tmp_path), "report")
    assert export_csv(spark.range(2), str(tmp_path), "report").count() == 2

    notes_path = tmp_path / "report" / "notes.txt"
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_csv(spark.range(1), str(tmp_path), "report")
    assert notes_path.exists()


@pytest.mark.parametrize(
    "session_limit, sizes", [(0, [500_000, 1]), (200_000, [200_000, 200_000, 100_001])]
)
def test_export_limits_records_per_part_file(
    spark, settings, tmp_path, session_limit, sizes
):
    settings({"spark.sql.files.maxRecordsPerFile": str(session_limit)})
    exported_df = export_csv(
        spark.range(500_001, numPartitions=1), str(tmp_path), "ids"
    )
    parts = [
        part.read_text().split() for part in sorted(tmp_path.glob("ids/part-*.csv"))
    ]
    assert [(part[0], len(part) - 1) for part in parts] == [
        ("id", size) for size in sizes
    ]
    assert [int(line) for part in parts for line in part[1:]] == list(range(500_001))
    assert exported_df.count() == 500_001


def test_exports_preserve_sort_order_across_part_files(
    spark, settings, awkward_dir, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ledger = read_ledger(spark, awkward_dir)
    review.export_review(ledger, str(tmp_path))
    export_reports(review.build_check_reports(ledger), str(tmp_path))

    sort_keys = {
        "wbr_summary": lambda r: r["week_start"],
        "variance_bridge": lambda r: (
            (
                r["week_start"],
                -abs(Decimal(r["total_variance"])),
                r["lane"],
                r["region"],
            )
        ),
        "top_variance_drivers": lambda r: int(r["variance_rank"]),
        "missing_cost_records": lambda r: (r["week_start"], r["shipment_id"]),
        "cost_reconciliation_issues": lambda r: r["shipment_id"],
    }
    for name, sort_key in sort_keys.items():
        records = read_exported_records(tmp_path / name)
        assert len(records) > 1 and records == sorted(records, key=sort_key), name
    assert len(list(tmp_path.glob("variance_bridge/part-*"))) > 1
    assert (
        read_exported_records(tmp_path / "wbr_summary")[0]["prior_week_actual_cost"]
        == ""
    )


@pytest.mark.parametrize(
    "read, row",
    [
        (csv_files.read_shipments, shipment("a")),
        (csv_files.read_actual_costs, cost("a", 12.5)),
        (csv_files.read_weekly_plan, plan_row(10, 25)),
    ],
)
def test_strict_readers_map_columns_by_position(spark, tmp_path, read, row):
    header = ",".join(f"any{index}" for index in range(len(row)))
    (tmp_path / "rows.csv").write_text(f"{header}\n{as_line(row)}\n")
    assert [actual.asDict() for actual in read(spark, str(tmp_path)).collect()] == [row]


@pytest.mark.parametrize("table", BASE_TABLES, ids=lambda table: table.name)
def test_strict_readers_preserve_newlines_and_empty_strings(
    spark, awkward_dir, tmp_path, table
):
    source_df = read_ledger(spark, awkward_dir).tables[table]
    export_csv(source_df, str(tmp_path), "rows")
    round_trip_df = csv_files.read_csv_table(
        spark, str(tmp_path / "rows"), table, multi_line=True
    )
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(source_df)


def test_default_strict_read_splits_files_and_distinguishes_empty_from_null(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        as_line(cost("a", 1, invoice_status=status)) for status in ('""', "")
    ] * 200
    (tmp_path / "rows.csv").write_text("\n".join(["header", *lines]))
    costs_df = csv_files.read_actual_costs(spark, str(tmp_path))
    assert costs_df.rdd.getNumPartitions() > 1
    assert (
        collect_sorted_rows(costs_df, "invoice_status")
        == [(None,)] * 200 + [("",)] * 200
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_files_use_same_validation_rules(tmp_path, warehouse, line_end):
    expected_outcomes = {
        '2025-01-06,"North"," A, ""the"" hub\nto B",10,"25.005",1': "accepted",
        '"2025-01-06",North,A->C,1,1,1': "accepted",
        '2025-01-06,"North","A->C",2,2,2': "duplicate_key",
        '2025-01-06,North,"",1,1,1': "missing_value",
        "2025-01-06,North,A->D,1,1,": "missing_value",
        '2025-01-06,North,A->D,"1,000",1,1': "bad_type",
        "2025-01-06,North,A->D,1,1": "field_count",
        f"2025-01-06,North,A->D,1,1,1,{'x' * 5000}": "field_count",
    }
    path = tmp_path / "plan.csv"
    path.write_bytes(line_end.join(["any,header", *expected_outcomes]).encode())

    for _ in range(2):
        ledger = loading.load_files(warehouse, {WEEKLY_PLAN: str(path)}, quoted=True)

    outcomes = collect_sorted_rows(
        loading.get_line_outcomes(warehouse), "line_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == list(expected_outcomes.values())
    assert collect_sorted_rows(ledger.plan, "region", "lane", "planned_cost") == [
        ("North", ' A, "the" hub\nto B', Decimal("25.01")),
        ("North", "A->C", 1),
    ]
    malformed_df = (
        warehouse.rejected_lines(WEEKLY_PLAN).read().filter("reason = 'field_count'")
    )
    assert [
        text.strip() for (text,) in collect_sorted_rows(malformed_df, "raw_line")
    ] == list(expected_outcomes)[-2:]


def test_strict_reader_fails_on_malformed_value(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(f"header\n{as_line(shipment('a', 'many'))}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_files.read_shipments(spark, str(tmp_path)).collect()


def test_line_numbers_are_sequential_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "z-early.csv": [f"z{n}" for n in range(900)],
        "a-late.csv": ["header", "", "last"],
    }
    for mtime_offset, (name, raw_lines) in enumerate(files.items()):
        (tmp_path / name).write_text("\r\n".join(raw_lines))
        os.utime(tmp_path / name, (1_700_000_000 + mtime_offset,) * 2)

    lines_df = csv_files.read_delivered_lines(spark, str(tmp_path))

    expected = [
        numbered_line
        for raw_lines in files.values()
        for numbered_line in enumerate(raw_lines, 1)
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(lines_df, "line_id", "line_no", "raw_line")
    ] == expected
