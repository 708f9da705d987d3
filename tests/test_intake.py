"""Tests for ingestion validation rules. The malformed lines are synthetic test data."""

from laneledger.jobs.loading import load_table
from laneledger.operators import intake
from laneledger.schemas import ACTUAL_COSTS, SHIPMENTS, WEEKLY_PLAN
from tests.builders import as_line, make_csv_lines, make_dataframe, money, shipment
from tests.comparing import collect_sorted_rows


def line(shipment_id, **fields):
    return as_line(shipment(shipment_id, **fields))


SHIPMENT_LINES = [
    (line("good"), None),
    (line("GOOD"), None),
    (line("negative", units=-5, week_start="2025-01-07"), None),
    (line("padded", on_time_flag="01"), None),
    (line("quoted", carrier=' "as is" '), None),
    (None, "field_count"),
    ("", "field_count"),
    (line("extra") + ",", "field_count"),
    (line("comma", carrier='"a,b"'), "field_count"),
    (line(""), "missing_value"),
    (line("empty and bad", region="", units="many"), "missing_value"),
    (line("no such day", week_start="2025-02-30"), "bad_type"),
    (line("short month", week_start="2025-1-06"), "bad_type"),
    (line("fraction", units="1.0"), "bad_type"),
    (line("space", units=" 1"), "bad_type"),
    (line("line break", on_time_flag="1\n"), "bad_type"),
    (line("foreign digit", units="٣"), "bad_type"),
    (line("too long", units="1" * 13, on_time_flag=2), "bad_type"),
    (",".join(SHIPMENTS.columns), "bad_type"),
    (line("beyond int", on_time_flag=2**32 + 1), "bad_flag"),
    (line("mended", on_time_flag=2), "bad_flag"),
    (line("mended"), None),
    (line("good", units=99), "duplicate_key"),
    (line("good", units="x"), "bad_type"),
]


def test_lines_are_accepted_or_rejected_with_first_validation_error(spark, warehouse):
    lines_df = make_dataframe(
        spark,
        "shipment_csv",
        make_csv_lines([raw_line for raw_line, _ in SHIPMENT_LINES]),
    )
    loaded_df = load_table(warehouse, SHIPMENTS, lines_df)

    assert collect_sorted_rows(
        warehouse.rejected_lines(SHIPMENTS).read(), "line_no", "raw_line", "reason"
    ) == [
        (line_no, *test_case)
        for line_no, test_case in enumerate(SHIPMENT_LINES, 2)
        if test_case[1]
    ]
    assert collect_sorted_rows(
        loaded_df, "shipment_id", "carrier", "units", "on_time_flag"
    ) == [
        ("GOOD", "Haulier", 10, 1),
        ("good", "Haulier", 10, 1),
        ("mended", "Haulier", 10, 1),
        ("negative", "Haulier", -5, 1),
        ("padded", "Haulier", 10, 1),
        ("quoted", ' "as is" ', 10, 1),
    ]


def test_amounts_are_rounded_once_half_away_from_zero(spark):
    just_under_half = "1.004" + "9" * 60
    cost_lines = make_csv_lines(
        [f"a,1.005,-1.005,{just_under_half},999999999999.995,Closed"]
    )
    accepted_df = intake.get_accepted_lines(
        make_dataframe(spark, "cost_csv", cost_lines), ACTUAL_COSTS
    )
    assert collect_sorted_rows(accepted_df)[0][1:5] == (
        money("1.01"),
        money("-1.01"),
        1,
        10**12,
    )

    plan_lines = make_csv_lines(["2025-01-06,North,A->B,-0,7,2.00005"])
    accepted_df = intake.get_accepted_lines(
        make_dataframe(spark, "plan_csv", plan_lines), WEEKLY_PLAN
    )
    assert collect_sorted_rows(accepted_df)[0][3:6] == (0, 7, money("2.0001"))


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    raw_lines = [
        line("resent"),
        line("resent"),
        line("changed"),
        line("changed", units="x"),
    ]
    lines_df = make_dataframe(
        spark,
        "shipment_csv",
        make_csv_lines([*raw_lines, line(""), line(""), line("once")]),
    )
    duplicates_df = intake.repeated_keys(lines_df, SHIPMENTS).drop("table_name")
    assert collect_sorted_rows(duplicates_df) == [
        ("changed", 2, 2, 4, 5),
        ("resent", 2, 1, 2, 3),
    ]


def test_reports_all_invalid_fields_in_line(spark):
    raw_line = line(
        "", region=" ", lane="", week_start="soon", units="", on_time_flag=7
    )
    lines_df = make_dataframe(spark, "shipment_csv", make_csv_lines([raw_line]))
    assert collect_sorted_rows(
        intake.empty_fields(lines_df, SHIPMENTS), "record_key", "column_name"
    ) == [
        ("", "lane"),
        ("", "shipment_id"),
        ("", "units"),
    ]
    assert collect_sorted_rows(
        intake.unfit_fields(lines_df, SHIPMENTS), "field_value", "problem"
    ) == [
        ("7", "bad_flag"),
        ("soon", "bad_type"),
    ]
