"""Tests that the generated commentary matches the report data."""

from laneledger.plans.insights import business_narrative
from tests.builders import cost, plan_row, shipment, week, write_tables
from tests.comparing import collect_sorted_rows


def test_generates_expected_commentary_for_small_network(spark, tmp_path):
    def make_lane_week(week_index, lane):
        return {"week_start": week(week_index), "lane": lane}

    lane_weeks = [
        make_lane_week(0, "A->B"),
        make_lane_week(1, "A->B"),
        make_lane_week(0, "A->C"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        shipments=[
            shipment(f"s{n}", 100, **lane_week)
            for n, lane_week in enumerate([*lane_weeks, make_lane_week(1, "X->Y")])
        ],
        actual_costs=[
            cost("s0", 1300),
            cost("s1", 1050, linehaul_cost=1000),
            cost("s3", 40),
        ],
        weekly_plan=[plan_row(100, 1000, **lane_week) for lane_week in lane_weeks],
    )

    narrative_df = business_narrative(spark, data_dir, str(tmp_path))

    assert [
        row[1:]
        for row in collect_sorted_rows(
            narrative_df, "line_no", "section", "lane", "figure"
        )
    ] == [
        ("Latest result", None, 50),
        ("Latest result", None, 50),
        ("Data problems", None, 1),
        ("Data problems", "A->C", -1000),
        ("Data problems", None, 50),
        ("Data problems", None, 40),
        ("Key drivers", "A->B", 300),
        ("Key drivers", "A->B", 50),
        ("Key drivers", "A->B", 50),
        ("Prior-week movement", None, -250),
        ("Follow-ups", None, 1),
        ("Follow-ups", "A->C", 100),
        ("Follow-ups", None, 1),
        ("Follow-ups", "A->B", 350),
    ]
    (export_path,) = tmp_path.glob("exports/business_narrative/part-*")
    text = export_path.read_text()
    assert text.startswith("# Weekly freight cost commentary\n\n## Latest result\n")
    assert (
        "## Prior-week movement\n\n"
        "- In the week of 2025-01-13 cost fell by 250.00 to 1,050.00 and closed 50.00 above plan.\n"
    ) in text
    assert (
        "Weeks held for missing costs: 1." in text and "Start with shipment s2:" in text
    )


def test_commentary_contains_no_nulls_for_edge_case_data(spark, awkward_dir):
    sentences = [
        row.sentence for row in business_narrative(spark, awkward_dir).collect()
    ]
    assert len(sentences) > 10 and not any("null" in sentence for sentence in sentences)
