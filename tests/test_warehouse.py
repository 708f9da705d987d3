"""Tests for warehouse tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from laneledger.runtime import (
    RECOMMENDED_SETTINGS,
    ScratchTable,
    build_session,
    new_scratch_path,
    run_concurrently,
)
from laneledger.schemas import COUNT, TEXT, struct
from tests.comparing import collect_sorted_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table("stock", struct(item=TEXT, units=COUNT), ["item"])


@pytest.fixture
def stock(spark):
    return lambda **units: spark.sql(
        f"VALUES {str(list(units.items()))[1:-1]} AS t(item, units)"
    )


def test_replace_append_and_upsert_apply_in_order(table, stock):
    assert collect_sorted_rows(table.read()) == []
    table.replace(stock(gone=0))
    table.replace(stock(a=1, b=1))
    table.append(stock(c=1))
    table.upsert(stock(b=2, c=2, d=2))
    table.upsert(stock(c=3), "last")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3), ("d", 2)]
    assert collect_sorted_rows(table.read(before="last")) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("d", 2),
    ]


def test_labelled_write_is_idempotent(table, stock):
    table.append(stock(a=1), "batch-1")
    assert collect_sorted_rows(table.append(stock(a=2), "batch-1")) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, stock):
    table.replace(stock(a=1))
    units = (
        F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise(0).alias("units")
    )
    failing_df = spark.range(8, numPartitions=4).select(
        F.col("id").alias("item"), units
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.replace(stock(b=2), "second")
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_write_with_missing_schema_column_is_rejected(table, stock):
    with pytest.raises(AnalysisException, match="units"):
        table.replace(stock(a=1).drop("units"))


def test_compaction_preserves_rows_and_labels(table, stock, monkeypatch):
    monkeypatch.setattr("laneledger.sources.warehouse.MAX_LIVE_WRITES", 2)
    table.append(stock(a=1, b=1), "first")
    table.upsert(stock(b=2))
    assert table.superseded() == []
    table.upsert(stock(b=3), "third")
    table.append(stock(a=1, b=1), "first")

    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(table.read(before="third")) == [("a", 1), ("b", 2)]
    assert len(table.superseded()) == 3
    assert not any(
        old in path for old in table.superseded() for path in table.read().inputFiles()
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "step") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_table_keeps_only_latest_version(spark):
    table = ScratchTable(spark)
    first_df = table.replace(spark.range(3))
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert first_dir.exists()
    second_df = table.replace(first_df.filter("id > 0"))
    assert collect_sorted_rows(second_df) == [(1,), (2,)] and not first_dir.exists()


def mock_session_without_shared_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert new_scratch_path(mock_session_without_shared_dir("local[2]"), "step")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session_without_shared_dir("yarn"), "step")


def test_user_settings_override_recommended_settings(spark, settings):
    override_key = "spark.sql.sources.fileCompressionFactor"
    settings({override_key: "3"})
    session = build_session()
    actual = {name: session.conf.get(name) for name in RECOMMENDED_SETTINGS}
    assert actual == {**RECOMMENDED_SETTINGS, override_key: "3"}


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(2).count]) == [
        3,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
