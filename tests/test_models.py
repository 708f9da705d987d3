"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

from math import isfinite
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from laneledger import read_ledger
from laneledger.models.lateness import late_delivery_risk
from laneledger.models.segments import FEATURES, lane_segments
from laneledger.models.shared import with_age
from laneledger.models.shipment_cost import missing_cost_model
from laneledger.models.volume_forecast import lane_volume_forecast
from laneledger.plans import estimates
from tests.builders import cost, make_ledger, plan_row, shipment, week
from tests.comparing import connect_duckdb, collect_sorted_rows

HOLDOUT_SPLIT_CTE = """
    aged AS (
        SELECT *, (SELECT max(week_start) FROM shipments) - week_start < 56 AS held_out
        FROM shipments LEFT JOIN actual_costs USING (shipment_id)
    )"""


def query_metrics(data_dir, result_df, query):
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(query).fetchall()[0]


def test_cost_model_outperforms_lane_average_baseline(spark, medium_dir):
    query = f"""
        WITH {HOLDOUT_SPLIT_CTE},
        rated AS (
            SELECT *, coalesce(
                sum(total_cost) FILTER (NOT held_out) OVER lane
                    / sum(units) FILTER (NOT held_out AND total_cost IS NOT NULL) OVER lane,
                sum(total_cost) OVER () / sum(units) OVER ()) AS rate
            FROM aged WINDOW lane AS (PARTITION BY region, lane)
        )
        SELECT sum(abs(predicted_cost - rated.total_cost)),
            sum(abs(units * rate - result.total_cost)),
            bool_and(row_kind IS NOT DISTINCT FROM
                if(rated.total_cost IS NULL, 'missing', if(held_out, 'holdout', NULL)))
        FROM rated LEFT JOIN result USING (shipment_id)"""
    result_df = estimates.missing_cost_model(spark, medium_dir)
    error, baseline_error, has_expected_rows = query_metrics(
        medium_dir, result_df, query
    )
    assert has_expected_rows and error < 0.7 * baseline_error


def test_lateness_model_outperforms_base_rate(spark, medium_dir):
    query = f"""
        WITH {HOLDOUT_SPLIT_CTE}
        SELECT sum((late_probability - was_late::INTEGER) ^ 2),
            sum(((SELECT avg(on_time_flag) FROM aged WHERE NOT held_out) - on_time_flag) ^ 2),
            bool_and(was_late IS NOT DISTINCT FROM (on_time_flag = 0))
        FROM (FROM aged WHERE held_out) FULL JOIN result USING (shipment_id)"""
    result_df = estimates.late_delivery_risk(spark, medium_dir)
    error, baseline_error, has_expected_rows = query_metrics(
        medium_dir, result_df, query
    )
    assert has_expected_rows and error < 0.9 * baseline_error


def test_forecast_outperforms_naive_baseline(spark, medium_dir):
    query = """
        WITH weeks AS (
            SELECT week_start, region, lane, sum(units) AS units FROM shipments GROUP BY ALL
        )
        SELECT sum(abs(forecast_units - actual_units)),
            sum(abs(coalesce(origin.units, 0) - actual_units)),
            count(*) = 8 * (SELECT count(DISTINCT (region, lane)) FROM weekly_plan)
                AND count(*) = 2 * count(*) FILTER (actual_units = coalesce(weeks.units, 0))
        FROM result LEFT JOIN weeks USING (week_start, region, lane)
        LEFT JOIN weeks origin(origin_week) USING (origin_week, region, lane)"""
    result_df = estimates.lane_volume_forecast(spark, medium_dir)
    error, baseline_error, has_expected_rows = query_metrics(
        medium_dir, result_df, query
    )
    assert has_expected_rows and error < 0.9 * baseline_error


def test_holdout_costs_do_not_leak_into_cost_model(spark, awkward_dir):
    ledger = read_ledger(spark, awkward_dir)
    perturbed_df = ledger.costs.join(
        with_age(ledger.shipments), "shipment_id"
    ).selectExpr("shipment_id", "if(held_out, 1, total_cost) AS total_cost")
    original_preds, perturbed_preds = (
        dict(
            collect_sorted_rows(
                missing_cost_model(ledger.shipments, costs_df),
                "shipment_id",
                "predicted_cost",
            )
        )
        for costs_df in (ledger.costs, perturbed_df)
    )
    assert perturbed_preds == pytest.approx(original_preds) and all(
        map(isfinite, original_preds.values())
    )


def test_outcomes_do_not_leak_into_lateness_model(spark, awkward_dir):
    shipments_df = read_ledger(spark, awkward_dir).shipments
    perturbed_df = with_age(shipments_df).withColumns(
        {
            "on_time_flag": F.expr("if(held_out, 0, on_time_flag)"),
            "actual_transit_days": F.lit(99),
        }
    )
    original_preds, perturbed_preds = (
        dict(
            collect_sorted_rows(
                late_delivery_risk(df), "shipment_id", "late_probability"
            )
        )
        for df in (shipments_df, perturbed_df)
    )
    assert perturbed_preds == pytest.approx(original_preds) and all(
        0 < prob < 1 for prob in original_preds.values()
    )


def test_models_fall_back_to_defaults_without_training_data(spark):
    ledger = make_ledger(
        spark, [shipment("a"), shipment("b", week_start=week(7))], [cost("a", 5)]
    )
    predictions_df = missing_cost_model(ledger.shipments, ledger.costs)
    assert collect_sorted_rows(
        predictions_df, "row_kind", "total_cost", "predicted_cost"
    ) == [
        ("holdout", 5, 0),
        ("missing", None, 0),
    ]
    assert collect_sorted_rows(
        late_delivery_risk(ledger.shipments), "late_probability"
    ) == [(0.5,), (0.5,)]


def test_models_score_unseen_lane_with_single_training_row(spark):
    unseen_shipment = shipment(
        "new", 20, week_start=week(8), lane="X->Y", carrier="New"
    )
    ledger = make_ledger(
        spark, [shipment("old", 10), unseen_shipment], [cost("old", 5)]
    )
    predictions_df = missing_cost_model(ledger.shipments, ledger.costs)
    assert collect_sorted_rows(predictions_df, "predicted_cost") == [
        (pytest.approx(10),)
    ]
    assert 0 < late_delivery_risk(ledger.shipments).first().late_probability < 0.5


def test_backtest_has_no_lookahead_bias(spark):
    history = {"A->B": [10] * 4 + [90] * 4, "returns": [-5] * 8, "idle": []}
    ledger = make_ledger(
        spark,
        [
            shipment(
                f"{lane}{week_index}", units, lane=lane, week_start=week(week_index)
            )
            for lane in history
            for week_index, units in enumerate(history[lane])
        ],
        plan=[
            plan_row(999, 1, lane=lane, week_start=week(n))
            for lane in history
            for n in (7, 9)
        ],
    )
    forecast_df = lane_volume_forecast(ledger.shipments, ledger.plan)
    backtest_df = forecast_df.where(F.col("origin_week") == week(3))
    assert collect_sorted_rows(
        backtest_df, "lane", "actual_units", "forecast_units"
    ) == [
        *[("A->B", 90, pytest.approx(10))] * 4,
        *[("idle", 0, 0)] * 4,
        *[("returns", -5, 0)] * 4,
    ]


def test_segments_are_compact_and_lanes_map_to_nearest_centroid(spark, medium_dir):
    lanes_pdf = estimates.lane_segments(spark, medium_dir).toPandas()
    features = lanes_pdf[FEATURES].to_numpy()
    labels = lanes_pdf.segment.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.7 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "totals, segments",
    [([3] * 5, 1), ([3, 3, 3, 4, 5], 3), ([3] * 30 + [4, 10**5, 10**10], 4)],
)
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, totals, segments):
    cost_by_lane = {f"lane {index}": total for index, total in enumerate(totals)}
    ledger = make_ledger(
        spark,
        [shipment(lane, lane=lane) for lane in cost_by_lane],
        [cost(lane, total) for lane, total in cost_by_lane.items()],
        [plan_row(30, 7, lane=lane) for lane in cost_by_lane],
    )
    assert set(collect_sorted_rows(lane_segments(ledger.planned), "segment")) == {
        (n,) for n in range(segments)
    }


def test_empty_segment_raises_error(spark, awkward_dir, monkeypatch):
    stub_model = SimpleNamespace(summary=SimpleNamespace(clusterSizes=[5, 1, 1, 0]))
    monkeypatch.setattr("laneledger.models.segments.KMeans.fit", lambda *_: stub_model)
    with pytest.raises(RuntimeError, match="empty"):
        estimates.lane_segments(spark, awkward_dir)


@pytest.mark.parametrize(
    "run",
    [
        estimates.missing_cost_model,
        estimates.late_delivery_risk,
        estimates.lane_volume_forecast,
        estimates.lane_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, run):
    assert run(spark, empty_dir).collect() == []
