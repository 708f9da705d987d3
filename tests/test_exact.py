"""Tests for exact decimal arithmetic, using Python's `Fraction` as the reference."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from laneledger.functions.exact import percentage, safe_ratio
from laneledger.functions.labels import driver_note
from laneledger.functions.measures import plan_variance, rate_variance, volume_variance
from tests.comparing import round_half_up


def assert_exact_division(spark, pairs, divisor_type="long"):
    rows = [(Decimal(f"{cents}e-2"), divisor) for cents, divisor in pairs]
    df = spark.createDataFrame(rows, f"amount decimal(38,2), divisor {divisor_type}")
    scales = (1, 2, 4)
    ratios = [safe_ratio("amount", "divisor", scale) for scale in scales]
    for amount, divisor, *results in df.select("*", *ratios).collect():
        quotient = Fraction(amount) / Fraction(divisor or 1)
        expected = [
            round_half_up(quotient, scale) if divisor else None for scale in scales
        ]
        assert results == expected, (amount, divisor)


def integers_up_to_digits(digits):
    return strategies.integers(0, digits).flatmap(
        lambda n: strategies.integers(-(10**n), 10**n)
    )


@hypothesis_settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.tuples(integers_up_to_digits(30), integers_up_to_digits(18)),
        min_size=100,
    )
)
def test_ratios_are_exact_across_magnitudes(spark, pairs):
    assert_exact_division(spark, pairs)


@pytest.mark.parametrize("kind, digits", [("decimal(18,4)", 17), ("decimal(38,4)", 26)])
@hypothesis_settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(data=strategies.data())
def test_ratios_are_exact_for_divisors_with_scale_four(spark, kind, digits, data):
    pair_strategy = strategies.tuples(
        integers_up_to_digits(26), integers_up_to_digits(digits)
    )
    edge_cases = [(10000, 12399), (10000, 50), (-1, 1), (1, -32), (7, 0)]
    pairs = edge_cases + data.draw(strategies.lists(pair_strategy, min_size=100))
    assert_exact_division(
        spark, [(cents, Decimal(f"{unscaled}e-4")) for cents, unscaled in pairs], kind
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratios_are_exact_at_half_up_rounding_boundaries(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    pairs = [
        (sign * (numerator * units // denominator + offset), units)
        for units in (200, 2 * 10**9, 2 * 10**18)
        for denominator in (2, 200)
        for numerator in (1, 201)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    assert_exact_division(spark, [*pairs, (10000, 20001), (5, 0), (0, -3)])


def test_percentage_handles_rounding_and_zero_denominator(spark):
    pairs = [("0.01", "20.00"), ("-0.01", "20.01"), ("1e24", "3e24"), ("1.00", "0.00")]
    rows = [tuple(map(Decimal, pair)) for pair in pairs]
    df = spark.createDataFrame(rows, "part decimal(38,2), whole decimal(38,2)")
    percentages = [row[0] for row in df.select(percentage("part", "whole")).collect()]
    assert percentages == [Decimal("0.1"), 0, Decimal("33.3"), None]


@pytest.mark.parametrize(
    "lane_week, expected",
    [
        (
            (1000, 2300, 1010, 1175, 1),
            (-1125, 23, -1148, "Data quality: missing cost record"),
        ),
        ((1250, 3125, 1350, 3730, 0), (605, 250, 355, "Rate pressure")),
        ((1200, 2880, 1260, 3080, 0), (200, 144, 56, "Volume above plan")),
        ((950, 1995, 900, 1925, 0), (-70, -105, 35, "Volume below plan")),
    ],
)
def test_variance_bridge_matches_worked_examples(spark, lane_week, expected):
    columns = "planned_units, budget, units, cost, missing_cost_shipments"
    variances_df = spark.sql(f"VALUES {lane_week} AS lane_week({columns})").withColumns(
        {
            "total_variance": plan_variance("cost", "budget"),
            "volume_variance": volume_variance("units", "planned_units", "budget"),
            "rate_variance": rate_variance("units", "planned_units", "cost", "budget"),
        }
    )
    assert tuple(variances_df.select("*", driver_note()).first())[-4:] == expected
