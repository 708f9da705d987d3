"""End-to-end CLI tests covering CSV ingestion, exports and SQL queries."""

import pytest

from laneledger import Warehouse, read_ledger
from laneledger.cli import main
from tests.builders import as_line, cost, plan_row, shipment
from tests.comparing import collect_sorted_rows


def write_feed_csvs(base_dir, file_name, **feeds):
    """Write one CSV file per feed and return the CLI arguments for the feed directories."""
    for name, rows in feeds.items():
        (base_dir / name).mkdir(exist_ok=True)
        lines = [",".join(rows[0]), *map(as_line, rows)]
        (base_dir / name / file_name).write_text("\n".join(lines) + "\n")
    return [f"--{name}={base_dir / name}" for name in feeds]


@pytest.fixture
def feeds(tmp_path):
    return write_feed_csvs(
        tmp_path,
        "first.csv",
        shipments=[shipment("a", 60), shipment("b", 50), shipment("c", "many")],
        costs=[cost("a", 150), cost("b", 125)],
        plan=[plan_row(100, 200)],
    )


def test_review_exports_reports_and_supports_sql_queries(
    spark, feeds, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    main(["review", *feeds, f"--output={output_dir}"])
    (drivers_path,) = output_dir.glob("exports/top_variance_drivers/part-*.csv")
    assert drivers_path.read_text().splitlines()[1:] == [
        "1,2025-01-06,North,A->B,100,110,200.00,275.00,75.00,20.00,55.00,0,Rate pressure"
    ]

    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT rate_variance FROM variance_bridge",
            f"--warehouse={output_dir}",
        ]
    )
    assert "55.00" in capsys.readouterr().out


def test_snapshot_includes_appended_files(spark, feeds, tmp_path):
    output_dir = tmp_path / "out"
    data_dir = tmp_path / "data"
    main(["append", *feeds, f"--output={output_dir}"])
    write_feed_csvs(
        tmp_path, "second.csv", shipments=[shipment("a", 1), shipment("c", 7)]
    )
    main(["append", *feeds, f"--output={output_dir}"])
    main(["snapshot", f"--warehouse={output_dir}", f"--data={data_dir}"])

    shipments_df = read_ledger(spark, str(data_dir)).shipments
    assert collect_sorted_rows(shipments_df, "shipment_id", "units") == [
        ("a", 60),
        ("b", 50),
        ("c", 7),
    ]


def test_review_and_append_support_quoted_values(spark, feeds, tmp_path):
    options = [*feeds, "--quoted", f"--output={tmp_path / 'out'}"]
    main(["review", *options])
    write_feed_csvs(
        tmp_path, "second.csv", shipments=[shipment("d", carrier='"Acme, Inc."')]
    )
    main(["append", *options])

    shipments_df = Warehouse(spark, str(tmp_path / "out")).ledger().shipments
    assert collect_sorted_rows(shipments_df, "carrier") == [
        ("Acme, Inc.",),
        ("Haulier",),
        ("Haulier",),
    ]


def test_lists_runs_and_saves_named_query(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "latest_week_snapshot" in capsys.readouterr().out
    main(
        ["run", "latest_week_snapshot", "--data", small_dir, "--output", str(tmp_path)]
    )
    assert "plan_status" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "results" / "latest_week_snapshot")).count()
        == 1
    )
