"""Test named queries on small inputs against manually calculated expected results."""

from datetime import date

import pytest

from laneledger.plans.catalog import get_named_queries
from tests.builders import (
    commitment,
    cost,
    money,
    plan_row,
    posting,
    revision,
    shipment,
    week,
    write_tables,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_named_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_carrier_mix_shift_skips_zero_volume_weeks(run):
    mix_shift_df = run(
        "carrier_mix_shift",
        shipments=[
            shipment("a", 10, carrier="Stays"),
            shipment("b", 20, carrier="Leaves"),
            shipment("c", 0, carrier="Idle", week_start=week(1)),
            shipment("d", 6, carrier="Stays", week_start=week(2)),
            shipment("e", 9, carrier="Stays", week_start=week(2)),
            shipment("f", 1, carrier="New", week_start=week(2)),
        ],
        actual_costs=[cost("a", 25), cost("d", 10)],
    )
    assert collect_sorted_rows(mix_shift_df.drop("region", "lane")) == [
        (week(0), "Leaves", None, 20, 66.7, None, None, None),
        (week(0), "Stays", None, 10, 33.3, None, None, 2.5),
        (week(2), "Leaves", week(0), 0, 0.0, 66.7, -66.7, None),
        (week(2), "New", week(0), 1, 6.3, 0.0, 6.3, None),
        (week(2), "Stays", week(0), 15, 93.8, 33.3, 60.5, 1.6667),
    ]


def test_carrier_scorecard(run):
    scorecard_df = run(
        "carrier_scorecard",
        shipments=[
            shipment("early", 10, actual_transit_days=1),
            shipment(
                "late", 20, actual_transit_days=4, on_time_flag=0, week_start=week(3)
            ),
            shipment("unbilled", 30),
            shipment("next month", 5, week_start=week(4)),
        ],
        actual_costs=[
            cost("early", 40, linehaul_cost=money("39.99")),
            cost("late", 60, linehaul_cost=money("60.02")),
        ],
    )
    assert collect_sorted_rows(scorecard_df.drop("carrier", "ship_mode")) == [
        (date(2025, 1, 1), 3, 60, 100.0, 3.3333, 66.7, 0.67, 1, 1),
        (date(2025, 2, 1), 1, 5, 0.0, None, 100.0, 0.0, 1, 0),
    ]


def test_variance_as_known_counts_postings_strictly_before_each_cutoff(run):
    variance_df = run(
        "weekly_variance_as_known",
        shipments=[shipment("a"), shipment("b"), shipment("off", lane="X->Y")],
        actual_costs=[cost("a", 100)],
        weekly_plan=[plan_row(20, 150)],
        late_costs=[
            posting(1, 7, "a", 110),
            posting(3, 20, "b", 45),
            posting(2, 20, "b", 40),
            posting(4, 50, "a", 1, invoice_status=None),
            posting(5, 111.5, "a", 90),
            posting(6, 1, "off", 999),
        ],
    )
    assert collect_sorted_rows(variance_df.drop("week_start")) == [
        (7, 100, -50, 1),
        (14, 110, -40, 1),
        (28, 155, 5, 0),
        (56, 155, 5, 0),
        (112, 135, -15, 0),
    ]


def test_resolution_lag(run):
    lag_days = {"a": -2, "b": 3.9, "c": 10, "d": 40}
    resolution_lag_df = run(
        "missing_cost_resolution_lag",
        shipments=[
            *map(shipment, [*lag_days, "billed"]),
            shipment("open", week_start=week(2)),
            shipment("other", carrier="Silent"),
        ],
        actual_costs=[cost("billed", 1)],
        late_costs=[
            *[
                posting(index, lag_days[id_], id_, 1)
                for index, id_ in enumerate(lag_days)
            ],
            posting(8, 90, "a", 2),
            posting(9, 99, "billed", 2),
        ],
    )
    assert collect_sorted_rows(resolution_lag_df) == [
        ("Haulier", 5, 4, 1, 3, 40, 40, week(2)),
        ("Silent", 1, 0, 1, None, None, None, week(0)),
    ]


def test_reforecast_uses_four_week_lookback(run):
    week_offsets = {"too old": 0, "oldest": 1, "unbilled": 3, "latest": 4, "itself": 5}
    reforecast_df = run(
        "plan_rate_reforecast",
        shipments=[
            shipment(id_, 15, week_start=week(n)) for id_, n in week_offsets.items()
        ],
        actual_costs=map(
            cost, ["too old", "oldest", "latest", "itself"], [999, 40, 60, 9]
        ),
        weekly_plan=[plan_row(8, 20), plan_row(1000, 3000, week_start=week(5))],
    )
    assert collect_sorted_rows(
        reforecast_df.drop("region", "lane", "planned_units", "planned_cost")
    ) == [
        (week(0), 0, 0, "plan", 2.5, 20, 0),
        (week(5), 30, 100, "history", 3.3333, 3333.33, 333.33),
    ]


def test_outliers_strictly_exceed_six_median_absolute_deviations(run):
    road_costs = [3, 4, 9, 9, 10, 10, 10, 11, 11, 16, "16.01"]
    small_group_costs = [1] * 8 + [500]
    outliers_df = run(
        "unit_cost_outliers",
        shipments=[
            shipment(f"s{n}", 1, ship_mode="Road" if n < 11 else "Air")
            for n in range(20)
        ],
        actual_costs=[
            cost(f"s{n}", total)
            for n, total in enumerate(road_costs + small_group_costs)
        ],
    )
    assert collect_sorted_rows(
        outliers_df.drop("week_start", "region", "lane", "ship_mode")
    ) == [
        ("s0", 3, 10, 1, "low"),
        ("s10", 16.01, 10, 1, "high"),
    ]


def test_orphan_costs_match_on_normalized_shipment_id(run):
    matches_df = run(
        "match_orphan_costs",
        shipments=map(shipment, ["S-1", "S-2", "s2", "S-3", "--"]),
        actual_costs=[cost(id_, 5) for id_ in (" s1", "S.2", "S-3", "s3", "++")],
    )
    assert collect_sorted_rows(
        matches_df, "shipment_id", "cost_shipment_id", "unambiguous"
    ) == [
        ("S-1", " s1", True),
        ("S-2", "S.2", False),
        ("s2", "S.2", False),
    ]


def test_audit_sample(run):
    totals = {
        "A": "49999.99",
        "B": "0.01",
        "C": -70_000,
        "D": 120_000,
        "a": 29_999,
        "b": 2,
    }
    sample_df = run(
        "invoice_audit_sample", actual_costs=[cost(*item) for item in totals.items()]
    )
    assert collect_sorted_rows(sample_df, "shipment_id", "running_cost", "hits") == [
        ("B", 50_000, 1),
        ("D", 170_000, 2),
        ("b", 200_001, 1),
    ]


def test_accrual_true_up(run):
    true_up_df = run(
        "accrual_true_up",
        shipments=map(shipment, "abcd"),
        actual_costs=[
            cost("d", 1),
            *(cost(id_, 100, invoice_status="accrued ") for id_ in "abc"),
        ],
        late_costs=[
            posting(1, 9, "a", 130),
            posting(2, 9, "b", 90),
            posting(3, 9, "c", 500),
            posting(4, 10, "c", 500, invoice_status="Disputed"),
            posting(5, 9, "d", 2),
        ],
    )
    assert collect_sorted_rows(true_up_df) == [
        (week(0), "Haulier", 2, 200, 220, 20, 40)
    ]


def test_capacity_utilization(run):
    lanes = ["as planned", "extra", "unconfirmed", "unplanned", "within"]
    utilization_df = run(
        "capacity_utilization",
        shipments=[
            *(shipment(lane, 10, lane=lane) for lane in lanes),
            shipment("spot", 5, lane="within", carrier="Spot"),
        ],
        weekly_plan=[plan_row(7, 1, lane="as planned"), plan_row(6, 1, lane="extra")],
        lane_capacity=[
            *(commitment(n, 6, lane=lanes[n]) for n in (0, 1, 3, 4)),
            commitment(5, 9, lane="within"),
            commitment(6, None, lane="unconfirmed"),
            commitment(7, 0, lane="idle"),
            commitment(8, None, lane="never"),
        ],
    )
    assert collect_sorted_rows(utilization_df.drop("week_start", "region")) == [
        ("as planned", 6, 7, 10, 166.7, 4, 0, "tight_as_planned"),
        ("extra", 6, 6, 10, 166.7, 4, 0, "tight_from_extra_volume"),
        ("idle", 0, None, 0, None, 0, 0, "within_capacity"),
        ("unconfirmed", None, None, 10, None, 10, 0, "no_commitment"),
        ("unplanned", 6, None, 10, 166.7, 4, 0, "tight_unplanned"),
        ("within", 15, None, 15, 100.0, 5, 5, "within_capacity"),
    ]


def test_quarter_end_outlook_uses_revisions_as_of_each_review(run):
    outlook_df = run(
        "quarter_end_outlook",
        shipments=[shipment("a"), shipment("b", week_start=week(1))],
        actual_costs=[cost("a", 90)],
        weekly_plan=[plan_row(10, 100, week_start=week(n)) for n in (0, 1, 2, 13)],
        plan_revisions=[
            revision(2, 6.9, 120, week_start=week(2)),
            revision(1, 6.9, 777, week_start=week(2)),
            revision(3, 7, 150, week_start=week(2)),
            revision(4, -30, 555),
            revision(5, 0, 999, week_start=week(2), lane="unplanned"),
            revision(6, 0, None, week_start=week(1)),
        ],
    )
    assert collect_sorted_rows(outlook_df.drop("region")) == [
        (week(0), date(2025, 1, 1), 300, 90, 0, 220, 1, 310, 10),
        (week(1), date(2025, 1, 1), 300, 90, 1, 150, 1, 240, -60),
        (week(2), date(2025, 1, 1), 300, 90, 1, 0, 0, 90, -210),
        (week(13), date(2025, 4, 1), 100, 0, 0, 0, 0, 0, -100),
    ]


def test_follow_ups_are_sorted_by_priority(run):
    over_plan_keys = [(lane, n) for lane in ("dear", "dearer") for n in (0, 1)]
    follow_ups_df = run(
        "review_follow_ups",
        shipments=[
            shipment("z"),
            shipment("b", lane="unplanned"),
            shipment("a", week_start=week(5)),
            *(
                shipment(f"{lane}{n}", lane=lane, week_start=week(n))
                for lane, n in over_plan_keys
            ),
        ],
        actual_costs=[
            cost(f"{lane}{n}", 100 + len(lane)) for lane, n in over_plan_keys
        ],
        weekly_plan=[
            plan_row(10, 100),
            *(
                plan_row(10, 100, lane=lane, week_start=week(n))
                for lane, n in over_plan_keys
            ),
        ],
    )
    rows = follow_ups_df.drop("region").collect()
    assert [row[:-1] for row in rows] == [
        (1, "hold_weeks", None, None, None, 2, None),
        (2, "resolve_cost", week(0), "unplanned", "b", None, None),
        (3, "resolve_cost", week(0), "A->B", "z", None, -100),
        (4, "refresh_week", week(0), None, None, 2, -90),
        (5, "resolve_cost", week(5), "A->B", "a", None, None),
        (6, "refresh_week", week(5), None, None, 1, None),
        (7, "review_rate", None, "dearer", None, 2, 12),
        (8, "review_rate", None, "dear", None, 2, 8),
    ]
    assert all(
        str(value) in row.commentary for row in rows for value in row[2:6] if value
    )


def test_no_follow_ups_without_findings(run):
    assert run("review_follow_ups").collect() == []
