"""Test reports against hand-calculated results, with each lane-week covering one rule."""

from typing import NamedTuple

import pytest

from laneledger.operators import insights, integrity, reports
from laneledger.operators.restatement import late_cost_restatement
from tests.builders import (
    cost,
    make_dataframe,
    make_ledger,
    money,
    plan_row,
    posting,
    shipment,
    week,
)
from tests.comparing import collect_sorted_rows


class Case(NamedTuple):
    name: str
    week: int
    lane: str
    plan: tuple | None
    units: int | None
    cost: float | None
    variances: tuple | None
    rank: int | None
    note: str | None
    region: str = "North"

    @property
    def place(self):
        return {"week_start": week(self.week), "region": self.region, "lane": self.lane}


ABOVE = "Volume above plan"
BELOW = "Volume below plan"
DEARER = "Rate pressure"
CHEAPER = "Rate favorability"
MISSING_COST_LABEL = "Data quality: missing cost record"

CASES = [
    Case(
        "unrounded rate",
        0,
        "A->B",
        (3000, 1000),
        6000,
        2100,
        (1100, 1000, 100),
        1,
        ABOVE,
    ),
    Case("on plan", 0, "A->C", (100, 200), 100, 200, (0, 0, 0), 10, BELOW),
    Case("idle", 0, "A->D", (100, 200), None, None, (-200, -200, 0), 2, BELOW),
    Case("zero plan", 0, "A->E", (0, 0), 10, 50, (50, None, None), 4, BELOW),
    Case(
        "uncosted",
        0,
        "A->F",
        (100, 200),
        100,
        None,
        (-200, 0, -200),
        3,
        MISSING_COST_LABEL,
    ),
    Case("equal effects", 0, "A->G", (100, 200), 110, 240, (40, 20, 20), 5, DEARER),
    Case(
        "region tie",
        0,
        "A->G",
        (100, 200),
        90,
        160,
        (-40, -20, -20),
        6,
        CHEAPER,
        "South",
    ),
    Case("unplanned", 1, "A->B", None, 5, 25, None, None, None),
    Case("lost cent", 2, "A->B", (2, 0.01), 3, 1, (0.99, 0.01, 0.99), 9, DEARER),
    Case("near half", 2, "A->C", (20001, 100), 20002, 100, (0, 0, 0), 11, BELOW),
    Case("zero units", 2, "A->D", (10, 20), 0, 30, (10, -20, 30), 8, DEARER),
    Case("zero cost", 2, "A->E", (10, 20), 10, 0, (-20, 0, -20), 7, CHEAPER),
]

# Linehaul costs that differ from the total cost by exactly one cent and two cents.
LINEHAUL_COSTS = {"on plan": 199.99, "equal effects": 240.02}


@pytest.fixture(scope="module")
def ledger(spark):
    costs = [
        cost(
            case.name,
            case.cost,
            linehaul_cost=money(LINEHAUL_COSTS.get(case.name, case.cost)),
        )
        for case in CASES
        if case.cost is not None
    ]
    return make_ledger(
        spark,
        [
            shipment(case.name, case.units, **case.place)
            for case in CASES
            if case.units is not None
        ],
        [*costs, cost("orphan", 15, linehaul_cost=money(10))],
        [plan_row(*case.plan, **case.place) for case in CASES if case.plan],
    )


def test_bridge_has_exactly_one_row_per_plan_row(ledger):
    expected = [(*c.place.values(), *map(money, c.variances)) for c in CASES if c.plan]
    variance_columns = ("total_variance", "volume_variance", "rate_variance")
    assert collect_sorted_rows(
        ledger.bridge, "week_start", "region", "lane", *variance_columns
    ) == sorted(expected)


@pytest.mark.parametrize("k", [10, 3, 2000])
def test_top_variance_driver_ranks_and_notes(ledger, k):
    expected = [(c.rank, c.lane, c.note) for c in CASES if c.plan and c.rank <= k]
    ranked_df = reports.top_variance_drivers(ledger.bridge, k)
    assert collect_sorted_rows(
        ranked_df, "variance_rank", "lane", "driver_note"
    ) == sorted(expected)


def test_prior_week_comparison_skips_unplanned_weeks(ledger):
    columns = (
        "actual_cost",
        "planned_cost",
        "prior_week_actual_cost",
        "prior_week_cost_change",
    )
    assert collect_sorted_rows(ledger.summary, "week_start", *columns) == [
        (week(0), 2750, 2000, None, None),
        (week(2), 131, money("140.01"), 2750, -2619),
    ]


def test_plan_row_without_shipments_has_zero_sums_and_null_ratios(ledger):
    no_shipments_df = ledger.plan_actual.filter("shipment_count = 0")
    ratio_columns = (
        "actual_cost_per_unit",
        "on_time_rate_pct",
        "avg_actual_transit_days",
    )
    assert collect_sorted_rows(
        no_shipments_df, "actual_units", "actual_cost", *ratio_columns
    ) == [(0, 0, None, None, None)]


def test_chained_report_functions_match_ledger_reports(ledger):
    detail_df = reports.shipment_cost_detail(
        ledger.shipments.repartition(5), ledger.costs
    )
    plan_actual_df = reports.lane_week_plan_actual(
        ledger.plan, reports.lane_week_actuals(detail_df)
    )
    assert collect_sorted_rows(
        reports.weekly_wbr_summary(plan_actual_df)
    ) == collect_sorted_rows(ledger.summary)
    assert collect_sorted_rows(
        reports.variance_bridge(plan_actual_df)
    ) == collect_sorted_rows(ledger.precomputed().bridge)


def test_missing_costs_include_only_shipments_without_cost_row(ledger):
    assert collect_sorted_rows(ledger.missing_costs, "shipment_id") == [("uncosted",)]
    assert collect_sorted_rows(integrity.publish_readiness(ledger.detail)) == [
        (week(0), 1, 100, False),
        (week(1), 0, 0, True),
        (week(2), 0, 0, True),
    ]


def test_reconciliation_tolerates_one_cent_and_checks_orphan_costs(ledger):
    assert collect_sorted_rows(
        ledger.reconciliation_issues, "shipment_id", "difference"
    ) == [
        ("equal effects", money("-0.02")),
        ("orphan", 5),
    ]


def test_late_cost_restates_favorable_variance_as_unfavorable(spark, ledger):
    postings = [
        posting(1, 9, "uncosted", 210),
        posting(2, 8, "uncosted", 999),
        posting(3, 10, "uncosted", 5, invoice_status=None),
        posting(4, 9, "unplanned", 1),
    ]
    late_costs_df = make_dataframe(spark, "late_costs", postings * 2)
    assert collect_sorted_rows(
        late_cost_restatement(ledger.detail, ledger.plan, late_costs_df)
    ) == [(week(0), "North", "A->F", 1, 0, 210, -200, 10, -200, 10, 1, 0)]


def test_weekly_plan_variance_and_week_over_week_trend(spark):
    weekly_costs = dict(
        enumerate([(9015, 9935), (10255, 10134), (11260, 10405), (10815, 10564)])
    )
    summary_df = make_ledger(
        spark,
        [shipment(f"s{n}", week_start=week(n)) for n in weekly_costs],
        [cost(f"s{n}", actual) for n, (actual, _) in weekly_costs.items()],
        [
            plan_row(10, planned, week_start=week(n))
            for n, (_, planned) in weekly_costs.items()
        ],
    ).summary

    percentages = [
        row.cost_variance_pct for row in reports.wbr_report(summary_df).collect()
    ]
    assert percentages == [money(pct) for pct in (-9.3, 1.2, 8.2, 2.4)]
    assert [
        row[3:] for row in collect_sorted_rows(insights.weekly_cost_trend(summary_df))
    ] == [
        (-920, None, "favorable", None),
        (121, 1240, "unfavorable", "increased"),
        (855, 1005, "unfavorable", "increased"),
        (251, -445, "unfavorable", "declined"),
    ]
    assert collect_sorted_rows(
        insights.peak_unfavorable_week(summary_df), "week_start"
    ) == [(week(2),)]


def test_peak_unfavorable_week_and_latest_week_snapshot(ledger):
    assert collect_sorted_rows(
        insights.peak_unfavorable_week(ledger.summary), "cost_variance"
    ) == [(750,)]
    latest_df = insights.latest_week_snapshot(ledger.summary)
    assert collect_sorted_rows(
        latest_df, "week_start", "plan_status", "cost_direction"
    ) == [(week(2), "favorable", "declined")]


def test_operating_drivers_exclude_uncosted_lane_weeks_without_rank_gaps(ledger):
    ranked_df = insights.top_operating_drivers(ledger.bridge, 3)
    assert collect_sorted_rows(ranked_df, "variance_rank", "lane") == [
        (1, "A->B"),
        (2, "A->D"),
        (3, "A->E"),
    ]


def test_concentration_ignores_favorable_lanes(ledger):
    shares = collect_sorted_rows(
        insights.variance_concentration(ledger.bridge), "week_rank", "share_pct"
    )
    expected = [(1, 91.0), (1, 92.4), (2, 4.2), (2, 9.0), (3, 3.4)]
    assert shares == [(rank, money(share)) for rank, share in expected]


def test_reports_are_registered_as_sql_views(spark, ledger):
    assert len(ledger.register_views()) == 11
    top_driver_df = spark.sql(
        "SELECT lane FROM top_variance_drivers WHERE variance_rank = 1"
    )
    assert collect_sorted_rows(top_driver_df) == [("A->B",)]


def test_constraint_violations_are_counted(spark):
    invalid_ledger = make_ledger(
        spark,
        [
            shipment("a", None, carrier=None),
            shipment("b", on_time_flag=2),
            shipment("b"),
        ],
        [cost("a", 1)] * 3,
        [plan_row(1, 1), plan_row(1, 1, region="South")],
    )
    assert collect_sorted_rows(invalid_ledger.constraint_summary()) == [
        ("actual_costs", 3, 0, 1, 0),
        ("shipments", 3, 2, 1, 1),
        ("weekly_plan", 2, 0, 0, 0),
    ]
