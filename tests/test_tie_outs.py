"""Test that figures reconcile across reports on the edge-case dataset."""

import pytest
from pyspark.sql import functions as F

from laneledger import read_ledger
from laneledger.functions.labels import RATE_PRESSURE, driver_note
from laneledger.operators import carriers, insights, integrity, pressure
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def ledger(spark, awkward_dir):
    return read_ledger(spark, awkward_dir).precomputed()


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_no_shipment_cost_or_plan_row_is_dropped_or_duplicated(ledger):
    assert total(ledger.actuals, "shipment_count") == ledger.shipments.count()
    assert (
        total(ledger.actuals, "missing_cost_shipments")
        == ledger.missing_costs.count()
        > 0
    )
    assert ledger.bridge.count() == ledger.plan.count()
    orphans_df = integrity.orphan_costs(ledger.shipments, ledger.costs)
    assert ledger.costed.count() + orphans_df.count() == ledger.costs.count()


def test_volume_and_rate_variances_sum_to_total_within_one_cent(ledger):
    exceeds_tolerance = "abs(total_variance - volume_variance - rate_variance) > 0.01"
    null_mismatch = "(rate_variance IS NULL) != (planned_units = 0)"
    assert ledger.bridge.filter(f"{exceeds_tolerance} OR {null_mismatch}").isEmpty()


def test_booked_cost_reconciles_with_weekly_summary(ledger):
    buckets_df = integrity.cost_tie_out(ledger.shipments, ledger.costs, ledger.plan)
    assert total(buckets_df, "total_cost") == total(ledger.costs, "total_cost")
    reported_df = buckets_df.filter("bucket = 'reported'")
    assert total(reported_df, "total_cost") == total(ledger.summary, "actual_cost")


def test_each_rollup_level_and_period_reconciles_with_weekly_summary(ledger):
    grouped_rollup = insights.variance_rollup(ledger.bridge).groupBy(
        "period_type", "level"
    )
    variances = [row[-1] for row in grouped_rollup.sum("total_variance").collect()]
    assert variances == [total(ledger.summary, "cost_variance")] * 6


def test_rate_pressure_filter_matches_driver_note(ledger):
    expected_df = ledger.bridge.filter(driver_note() == RATE_PRESSURE)
    assert (
        collect_sorted_rows(pressure.filter_rate_pressure_weeks(ledger.bridge))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_volume_mix_and_price_effects_sum_to_cost_change(ledger):
    bridge_df = carriers.carrier_mix_price_bridge(ledger.costed)
    has_residual = (
        "volume_effect + mix_effect + price_effect != actual_cost - prior_cost"
    )
    assert bridge_df.filter(has_residual).isEmpty()
