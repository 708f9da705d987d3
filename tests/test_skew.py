"""Test that skew handling preserves results and that Spark can split joins on hot keys."""

import random
from itertools import accumulate

import pytest

from laneledger import read_ledger
from laneledger.models.rate_index import carrier_rate_index
from laneledger.models.shared import SERVICE_KEY, with_local_effect
from laneledger.operators import history, skew
from laneledger.operators.audit import unit_cost_outliers
from laneledger.operators.ordering import with_row_numbers, with_running_total
from laneledger.plans.catalog import get_named_queries
from laneledger.runtime import ScratchTable
from laneledger.schemas import LATE_COSTS
from laneledger.sources.csv_files import read_delivered_lines
from laneledger.sources.tables import read_table
from tests.builders import (
    append_parquet_file,
    billed,
    cost,
    timestamp_at,
    money,
    plan_row,
    shipment,
    write_tables,
)
from tests.comparing import assert_matches_cross_check, final_plan, collect_sorted_rows

MAX_AMOUNT = "9999999999999999.99"

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Thresholds that make a few thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_row_numbers_and_running_totals_span_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(500, numPartitions=3).selectExpr(
        "id * 37 % 500 AS key", "id - 9 AS amount"
    )
    amounts = [amount for _, amount in collect_sorted_rows(df)]

    numbered_df = with_row_numbers(df.orderBy("key"), "position")
    assert collect_sorted_rows(numbered_df, "key", "position") == [
        (key, key + 1) for key in range(500)
    ]
    totals_df = with_running_total(df, ["key"], "amount", "total")
    assert collect_sorted_rows(totals_df, "key", "total") == list(
        enumerate(accumulate(amounts))
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch, settings):
    settings(NO_COALESCE_CONF)
    if request.param == "salted":
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)


def test_unit_cost_outliers_with_skewed_routes(spark, awkward_dir, either_join):
    ledger = read_ledger(spark, awkward_dir)
    outliers_df = unit_cost_outliers(ledger.shipments, ledger.costs, group_limit=30)
    assert_matches_cross_check(outliers_df, "unit_cost_outliers", awkward_dir)


@pytest.mark.parametrize("group_limit", [100, 3])
@pytest.mark.parametrize(
    "total, units, median",
    [("5000000000000.00", 3, "1666666666666.6667"), (MAX_AMOUNT, 1, MAX_AMOUNT)],
)
def test_medians_are_exact_below_and_above_group_limit(
    spark, group_limit, total, units, median
):
    ledger = billed(spark, [(units, total, {})] * 10 + [(1, f"-{MAX_AMOUNT}", {})])
    (outlier,) = unit_cost_outliers(
        ledger.shipments, ledger.costs, 6, 10, group_limit
    ).collect()
    assert outlier[-4:] == (-money(MAX_AMOUNT), money(median), 0, "low")


def test_cost_version_history_with_skewed_keys(
    spark, awkward_dir, monkeypatch, either_join
):
    monkeypatch.setattr(history, "_VERSIONS_PER_STRETCH", 3)
    costs_df = read_ledger(spark, awkward_dir).costs
    postings_df = read_table(spark, awkward_dir, LATE_COSTS)
    versions_df = history.cost_version_history(costs_df, postings_df, group_limit=3)
    assert_matches_cross_check(versions_df, "cost_version_history", awkward_dir)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed dataset where one lane-week has about 40% of shipments and plan revisions."""
    rng = random.Random(4)
    lanes = [f"A->{n}" for n in range(200)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        weekly_plan=[plan_row(9, 9, lane=lane) for lane in lanes],
    )
    for file_index in range(8):
        lane_by_id = {
            n: lanes[0] if rng.random() < 0.4 else rng.choice(lanes)
            for n in range(file_index, 24_000, 8)
        }
        amounts = {n: rng.randrange(10**6, 10**9) for n in lane_by_id}
        revisions = [
            {
                "revision_id": n,
                "issued_at": timestamp_at(-9),
                **plan_row(n, amounts[n], lane=lane),
            }
            for n, lane in lane_by_id.items()
        ]
        append_parquet_file(
            data_dir,
            "shipments",
            [shipment(f"s{n}", n, lane=lane) for n, lane in lane_by_id.items()],
        )
        append_parquet_file(
            data_dir, "actual_costs", [cost(f"s{n}", amounts[n]) for n in lane_by_id]
        )
        append_parquet_file(data_dir, "plan_revisions", revisions)
    return data_dir


@pytest.mark.parametrize(
    "name",
    ["rate_variance_by_segment", "rate_pressure_shipments", "forecast_cycle_accuracy"],
)
def test_hot_lane_week_triggers_skew_join(spark, settings, hot_dir, name):
    settings(LARGE_TABLE_CONF)
    result_df = get_named_queries()[name](spark, hot_dir)
    assert "skew=true" in final_plan(result_df)
    assert_matches_cross_check(result_df, name, hot_dir)


def test_both_local_effect_joins_split_skewed_partitions(spark, settings, hot_dir):
    settings(LARGE_TABLE_CONF)
    shipments_df = read_ledger(spark, hot_dir).shipments
    errors_df = shipments_df.selectExpr(*SERVICE_KEY, "1.0 AS error", "1.0 AS weight")
    assert (
        final_plan(with_local_effect(shipments_df, errors_df, 1, 1)).count("skew=true")
        == 2
    )


def test_one_large_csv_file_triggers_skew_join(spark, settings, tmp_path):
    settings(LARGE_TABLE_CONF)
    for file_index, line_count in enumerate([20_000] + [50] * 20):
        (tmp_path / f"{file_index}.csv").write_text(
            "\n".join(map(str, range(line_count)))
        )
    assert "skew=true" in final_plan(read_delivered_lines(spark, str(tmp_path)))


def test_many_variants_of_one_id_trigger_skew_joins(spark, settings, tmp_path):
    settings(LARGE_TABLE_CONF)
    id_variants = [f"hot{n:b}".replace("0", "-").replace("1", ".") for n in range(9000)]
    other_ids = [f"id-{n}" for n in range(500)]
    data_dir = write_tables(
        tmp_path,
        shipments=map(shipment, id_variants + other_ids),
        actual_costs=[
            cost(shipment_id.upper(), 1) for shipment_id in ("hot", *other_ids)
        ],
    )
    matches_df = get_named_queries()["match_orphan_costs"](spark, data_dir)
    assert final_plan(matches_df).count("skew=true") == 2


@pytest.mark.parametrize("carrier_limit", [100, 1])
def test_hot_carrier_triggers_skew_join(spark, settings, monkeypatch, carrier_limit):
    settings(LARGE_TABLE_CONF)
    costed_df = spark.range(20_000).selectExpr(
        "'North' AS region",
        "string(id) AS lane",
        "'Road' AS ship_mode",
        "string(least(id % 60, 30)) AS carrier",
        "1 AS units",
        "id + 1 AS total_cost",
    )
    plans, original_replace = [], ScratchTable.replace

    def capture_plan_and_replace(table, df, *args):
        plans.append(final_plan(df))
        return original_replace(table, df, *args)

    monkeypatch.setattr(ScratchTable, "replace", capture_plan_and_replace)
    carrier_rate_index(costed_df, 1, carrier_limit)
    assert "skew=true" in plans[-1]
