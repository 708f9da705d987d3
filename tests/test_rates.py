"""Test rate analyses against brute-force reference implementations and known results."""

from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean, variance

import numpy as np
import pytest
from hypothesis import example, given, strategies
from hypothesis import settings as hypothesis_settings

from laneledger import read_ledger
from laneledger.models import trimmed_rates
from laneledger.models.rate_index import carrier_rate_index
from laneledger.models.sensitivity import rate_volume_sensitivity
from laneledger.models.trimmed_rates import trim, trimmed_lane_rates
from laneledger.operators import planning
from laneledger.operators.pressure import recurring_rate_pressure
from laneledger.operators.root_cause import rate_pressure_root_cause
from tests.builders import billed, cost, make_ledger, money, plan_row, shipment, week
from tests.comparing import round_half_up, collect_sorted_rows


def reference_trim_outliers(values):
    passes = 0
    while len(values) > 1:
        mean_value, max_squared_deviation = mean(values), 9 * variance(values)
        inliers = [
            value
            for value in values
            if (value - mean_value) ** 2 <= max_squared_deviation
        ]
        if inliers == values:
            break
        values, passes = inliers, passes + 1
    return min(values), max(values), passes


# The minimum and maximum are exactly three standard deviations from the mean.
VALUES_AT_THRESHOLD = [1] + [4] * 17 + [7]


@hypothesis_settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(-9, 9) | strategies.integers(), min_size=1))
@example(VALUES_AT_THRESHOLD)
@example([0] * 40 + [10**power for power in range(8)])
def test_trim_matches_exact_arithmetic_reference(values):
    lanes = [values, VALUES_AT_THRESHOLD, [-value for value in values]]
    histograms = [sorted(Counter(lane).items()) for lane in lanes]
    distinct_values, counts = np.array(
        [entry for hist in histograms for entry in hist], object
    ).T
    actual = trim(distinct_values, counts, np.array(list(map(len, histograms))))
    assert list(zip(*actual)) == [
        reference_trim_outliers(list(map(Fraction, lane))) for lane in lanes
    ]


@pytest.mark.parametrize("group_limit", [10**6, 15])
def test_trimmed_rates_within_and_across_tasks(spark, group_limit):
    totals = {
        "peeled": [2] * 30 + [3, 30, -300, 3 * 10**11],
        "on the limit": VALUES_AT_THRESHOLD,
        "equal": [5] * 20,
        "single": [7],
        "vast": [3 * 10**15] * 20 + [3 * 10**15 - 1, -3 * 10**15],
    }
    invoices = [
        (3, 3 * total, {"lane": lane}) for lane in totals for total in totals[lane]
    ]
    ledger = billed(
        spark, [*invoices, (0, 99, {"lane": "single"}), (-1, 99, {"lane": "returns"})]
    )
    rates_df = trimmed_lane_rates(ledger.shipments, ledger.costs, group_limit)
    assert collect_sorted_rows(rates_df.drop("region", "raw_cost_per_unit")) == [
        ("equal", 20, 0, 0, 5),
        ("on the limit", 19, 0, 0, 4),
        ("peeled", 30, 4, 4, 2),
        ("single", 1, 0, 0, 7),
        ("vast", 20, 2, 2, 3 * 10**15),
    ]


def test_lanes_in_one_task_are_trimmed_in_batches(spark, settings, monkeypatch):
    def trim_with_size_limit(values, counts, sizes):
        if len(values) > 25_000:
            raise MemoryError(f"{len(values)} values at once")
        return trim(values, counts, sizes)

    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(trimmed_rates, "trim", trim_with_size_limit)
    invoices_df = spark.range(90_000).selectExpr(
        "string(id) AS shipment_id",
        "'North' AS region",
        "string(id % 30) AS lane",
        "1L AS units",
        "CAST(if(id < 30, 1000000, id) AS decimal(18,2)) AS total_cost",
    )
    rates_df = trimmed_lane_rates(
        invoices_df.drop("total_cost"), invoices_df.select("shipment_id", "total_cost")
    )
    expected = sorted((str(lane), 2999, 1, 1, 45_000 + lane) for lane in range(30))
    assert collect_sorted_rows(rates_df.drop("region", "raw_cost_per_unit")) == expected


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "empty_dir"])
def test_trimmed_rates_match_brute_force(spark, request, folder):
    ledger = read_ledger(spark, request.getfixturevalue(folder))
    invoices_by_lane = defaultdict(list)
    for row in ledger.costed.filter("units > 0").collect():
        total = Fraction(row.total_cost)
        invoices_by_lane[row.region, row.lane].append(
            (round_half_up(total / row.units, 4), total, row.units)
        )

    def unit_cost(invoices):
        return round_half_up(
            sum(row[1] for row in invoices) / sum(row[2] for row in invoices), 4
        )

    expected = []
    for lane_key, invoices in sorted(invoices_by_lane.items()):
        low, high, passes = reference_trim_outliers([row[0] for row in invoices])
        inliers = [row for row in invoices if low <= row[0] <= high]
        expected.append(
            (
                *lane_key,
                len(inliers),
                len(invoices) - len(inliers),
                passes,
                unit_cost(invoices),
                unit_cost(inliers),
            )
        )
    assert (
        collect_sorted_rows(trimmed_lane_rates(ledger.shipments, ledger.costs))
        == expected
    )


@pytest.mark.parametrize("carrier_limit", [2, 1])
def test_rate_index_controls_for_route_mix(spark, carrier_limit):
    invoices = [
        (9, 9 * 1.2, {"carrier": "dear", "lane": "short"}),
        (1, 1, {"carrier": "cheap", "lane": "short"}),
        (5, 50 * 1.2, {"carrier": "dear", "lane": "long"}),
        (5, 50, {"carrier": "cheap", "lane": "long"}),
    ]
    costed_df = billed(
        spark, [(units, round(total, 2), fields) for units, total, fields in invoices]
    ).costed
    index = dict(
        collect_sorted_rows(
            carrier_rate_index(costed_df, 4, carrier_limit), "carrier", "rate_index"
        )
    )
    assert index["dear"] / index["cheap"] == pytest.approx(1.2, abs=1e-5)


def test_rate_index_matches_below_and_above_carrier_limit(spark, awkward_dir):
    costed_df = read_ledger(spark, awkward_dir).costed
    below_limit, above_limit = (
        collect_sorted_rows(carrier_rate_index(costed_df, 3, limit))
        for limit in (100, 1)
    )
    assert above_limit == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in below_limit
    ]


def make_weekly_invoices(lane, rates, units=None):
    return [
        (count, round(count * rate, 2), {"lane": lane, "week_start": week(week_index)})
        for week_index, (rate, count) in enumerate(
            zip(rates, units or [10] * len(rates))
        )
    ]


def test_rate_shifts_break_ties_by_earliest_change_point(spark):
    series = {
        "step": [1.1] * 5 + [1.7] * 4,
        "tie": [1.1] * 4 + [1.2] + [1.3] * 4,
        "flat": [1.1] * 9,
        "short": [1] * 4 + [2] * 3,
        "exactly three quarters left": [1.1] * 4 + [1.7] * 4 + [1.1] * 4,
    }
    ledger = billed(
        spark,
        [
            invoice
            for lane in series
            for invoice in make_weekly_invoices(lane, series[lane])
        ],
    )
    assert collect_sorted_rows(
        planning.lane_rate_shifts(ledger.actuals).drop("region")
    ) == [
        ("step", week(5), 5, 4, pytest.approx(1.1), pytest.approx(1.7)),
        ("tie", week(4), 4, 5, pytest.approx(1.1), pytest.approx(1.28)),
    ]


def test_sensitivity_for_rising_and_constant_rates(spark):
    units = list(range(7, 16))
    invoices = [
        *make_weekly_invoices(
            "rising", [0.35 + 0.07 * count for count in units], units
        ),
        *make_weekly_invoices("constant rate", [0.11] * 9, units),
        *make_weekly_invoices("constant volume", range(1, 10)),
    ]
    ledger = billed(
        spark, invoices, [plan_row(10, 7, **lane_week) for _, _, lane_week in invoices]
    )
    assert collect_sorted_rows(
        rate_volume_sensitivity(ledger.bridge).drop("region")
    ) == [
        ("constant rate", 9, 0.0, 0.157143, None),
        ("rising", 9, 1.0, 0.5, 1.0),
    ]


def test_slopes_round_half_away_from_zero(spark):
    invoices, expected = [], []
    for half_steps in range(-19, 21, 2):
        lane = f"{half_steps + 50}"
        slope = Fraction(half_steps, 2 * 10**6)
        for units in range(1, 9):
            total = 2 * 10**6 * units + half_steps * units**2
            invoices.append((units, total, {"lane": lane, "week_start": week(units)}))
        expected.append((lane, 8, float(round_half_up(slope, 6)), 1.0, 1.0))
    ledger = billed(
        spark,
        invoices,
        [plan_row(1, 2 * 10**6, **lane_week) for _, _, lane_week in invoices],
    )
    assert (
        collect_sorted_rows(rate_volume_sensitivity(ledger.bridge).drop("region"))
        == expected
    )


def test_sensitivity_distinguishes_ratios_beyond_double_precision(spark):
    large_value = 10**15
    invoices = [
        (100 * large_value + n % 2, 1, {"lane": "volume", "week_start": week(n)})
        for n in range(8)
    ]
    plan = [plan_row(100 * large_value, 1, **lane_week) for _, _, lane_week in invoices]
    for n in range(8):
        lane_week = {"lane": "rate", "week_start": week(n)}
        invoices.append(
            (2, f"{2 * large_value}.01", lane_week)
            if n % 2
            else (1, large_value, lane_week)
        )
        plan.append(plan_row(1, large_value, **lane_week))
    result_df = rate_volume_sensitivity(billed(spark, invoices, plan).planned)
    assert collect_sorted_rows(result_df.drop("region")) == [
        ("rate", 8, 0, 1, 1),
        ("volume", 8, -1, 2, 1),
    ]


def test_detects_each_injected_cause_of_rate_pressure(spark):
    baseline = [
        ("cheap", "Road", 10, 10),
        ("dear", "Road", 10, 20),
        ("dear", "Air", 10, 30),
    ]
    doubled_rates = [
        (carrier, mode, units, 2 * linehaul)
        for carrier, mode, units, linehaul in baseline
    ]
    second_week_by_cause = {
        "carrier_mix": [("dear", "Road", 20, 40), ("dear", "Air", 10, 30)],
        "service": [("dear", "Air", 30, 90)],
        "carrier_price": doubled_rates,
        "capacity": doubled_rates * 2,
        "fuel": baseline,
        "accessorial": baseline,
        "billing": baseline,
        "plan_rate": baseline,
    }
    charge_columns = {"fuel": "fuel_surcharge", "accessorial": "accessorial_cost"}
    shipments, costs, plan = [], [], []
    for lane, second_week in second_week_by_cause.items():
        for week_index, loads in enumerate([baseline, second_week]):
            lane_week = {"lane": lane, "week_start": week(week_index)}
            surcharges = (
                {charge_columns[lane]: money(5)}
                if week_index and lane in charge_columns
                else {}
            )
            plan.append(
                plan_row(
                    30, 50 if week_index and lane == "plan_rate" else 60, **lane_week
                )
            )
            for carrier, mode, units, linehaul in loads:
                shipment_id = f"s{len(costs)}"
                total = linehaul + sum(surcharges.values())
                total += 5 * (week_index and lane == "billing")
                shipments.append(
                    shipment(
                        shipment_id, units, carrier=carrier, ship_mode=mode, **lane_week
                    )
                )
                costs.append(
                    cost(
                        shipment_id, total, linehaul_cost=money(linehaul), **surcharges
                    )
                )
    ledger = make_ledger(spark, shipments, costs, plan)

    causes = rate_pressure_root_cause(ledger.detail, ledger.plan).collect()

    assert {row.lane: row.primary_cause for row in causes} == {
        lane: lane for lane in second_week_by_cause
    }
    assert all(row[f"{row.lane}_effect"] == row.rate_variance for row in causes)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_root_cause_effects_sum_to_lane_rate_pressure(spark, request, folder):
    ledger = read_ledger(spark, request.getfixturevalue(folder))
    causes = collect_sorted_rows(
        rate_pressure_root_cause(ledger.detail, ledger.plan).drop("primary_cause")
    )
    pressure_df = recurring_rate_pressure(ledger.bridge, min_weeks=1).drop(
        "first_week", "last_week"
    )
    assert [(*row[:3], sum(row[4:])) for row in causes] == collect_sorted_rows(
        pressure_df
    )
    # Each week's variance and each of the eight effects is independently rounded to the cent.
    assert all(
        abs(rounding) <= (weeks + 8) / 200 for _, _, weeks, *_, rounding in causes
    )
