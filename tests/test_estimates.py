"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

from math import ceil, floor, sqrt

import pytest

from laneledger import read_ledger
from laneledger.operators.estimates import QUANTILES, flash_cost_estimate
from laneledger.plans import estimates
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, query, key_length):
    rows = connect_duckdb(data_dir).sql(query).fetchall()
    return {row[:key_length]: row[key_length:] for row in rows}


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT ['lane', 'region', 'network'][grouping(region) + grouping(lane) + 1], region, lane,
            list_sort(list(total_cost / units))
        FROM shipments JOIN actual_costs USING (shipment_id) WHERE units > 0
        GROUP BY ROLLUP (region, lane) HAVING count(*) > 0"""
    exact_by_group = query_exact_values(data_dir, query, 3)
    rows = estimates.approx_unit_cost_percentiles(spark, data_dir).collect()
    assert len(rows) == len(exact_by_group)
    for row in rows:
        (values,) = exact_by_group[row[:3]]
        assert row.shipment_count == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            min_rank = max(floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(ceil((quantile + 0.005) * len(values)), len(values))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_active_lane_counts_are_within_five_percent(spark, data_dir):
    query = """
        SELECT kind, if(kind = 'week', week_start, date_trunc(kind, week_start)::DATE), carrier,
            count(*), count(DISTINCT (region, lane))
        FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS kind FROM shipments) GROUP BY ALL"""
    exact_by_period = query_exact_values(data_dir, query, 3)
    rows = estimates.approx_active_lanes(spark, data_dir).collect()
    assert len(rows) == len(exact_by_period)
    for row in rows:
        shipment_count, lane_count = exact_by_period[row[:3]]
        assert row[3:] == (shipment_count, pytest.approx(lane_count, rel=0.05))


def test_flash_estimate_is_within_three_standard_errors(spark, data_dir):
    query = """
        SELECT week_start, count(*), coalesce(sum(total_cost), 0)::DOUBLE,
            coalesce(sum(total_cost ^ 2), 0)
        FROM shipments LEFT JOIN actual_costs USING (shipment_id) GROUP BY ALL"""
    exact_by_week = query_exact_values(data_dir, query, 1)
    rows = estimates.flash_cost_estimate(spark, data_dir).collect()
    assert {row[:1]: row.shipment_count for row in rows} == {
        key: exact_by_week[key][0] for key in exact_by_week
    }

    within_tolerance = [
        abs(row.estimated_cost - exact_by_week[row[:1]][1])
        <= 9 * sqrt(exact_by_week[row[:1]][2])
        for row in rows
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)
    shipment_count = sum(row.shipment_count for row in rows)
    sample_size = sum(row.sampled_shipments for row in rows)
    assert abs(sample_size - shipment_count / 10) <= 1.5 * sqrt(shipment_count)


def test_flash_sampling_ignores_row_order_and_full_sample_is_exact(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    shuffled_df = flash_cost_estimate(
        ledger.shipments.repartition(5), ledger.costs.repartition(3)
    )
    baseline_df = flash_cost_estimate(ledger.shipments, ledger.costs)
    assert collect_sorted_rows(
        shuffled_df.drop("standard_error")
    ) == collect_sorted_rows(baseline_df.drop("standard_error"))

    full_sample_rows = flash_cost_estimate(
        ledger.shipments, ledger.costs, one_in=1
    ).collect()
    exact_total = ledger.costed.agg({"total_cost": "sum"}).first()[0]
    assert sum(row.estimated_cost for row in full_sample_rows) == exact_total
    assert {row.standard_error for row in full_sample_rows} == {0}
