"""Predict the probability of late delivery from features available at booking time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import sum_columns
from laneledger.models.shared import (
    SERVICE_KEY,
    with_age,
    with_hashed_features,
    with_local_effect,
)
from laneledger.runtime import materialize

_CATEGORIES = ["carrier", "ship_mode", "planned_transit_days", "month"]

# Additive smoothing for both labels of each feature combination, so no probability is exactly 0 or 1.
_PSEUDO_COUNT = 0.01


def late_delivery_risk(shipments: DataFrame) -> DataFrame:
    """Predict each recent shipment's probability of being late, training on all earlier shipments.

    The log odds are the sum of carrier, mode, planned transit days and month effects, plus local
    lane and service effects. The probability defaults to 0.5 if there is no training data.
    """
    labeled = with_age(shipments).withColumns(
        {"was_late": F.col("on_time_flag") == 0, "month": F.month("week_start")}
    )
    history = materialize(
        labeled.filter(~F.col("held_out"))
        .groupBy(*SERVICE_KEY, "planned_transit_days", "month")
        .agg(F.count("*").alias("shipments"), F.count_if("was_late").alias("late"))
    )
    holdout = labeled.filter("held_out")
    if history.isEmpty():
        scored = holdout.withColumn("late_probability", F.lit(0.5))
    else:
        scored = _score(holdout, history)
    return scored.select(
        "shipment_id", "week_start", "carrier", "was_late", "late_probability"
    )


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _score(holdout: DataFrame, history: DataFrame) -> DataFrame:
    shipment_count = F.col("shipments")
    late_count = F.col("late")
    training_data = (
        history.groupBy(_CATEGORIES)
        .agg(*sum_columns("shipments", "late"))
        .select(
            *_CATEGORIES,
            F.posexplode(F.array(shipment_count - late_count, late_count)).alias(
                "label", "cases"
            ),
        )
        .withColumn("cases", F.col("cases") + _PSEUDO_COUNT)
    )
    global_model = LogisticRegression(
        weightCol="cases", regParam=0.005, maxIter=10
    ).fit(with_hashed_features(training_data, _CATEGORIES))

    def with_log_odds(df: DataFrame) -> DataFrame:
        scored = global_model.transform(with_hashed_features(df, _CATEGORIES))
        return scored.withColumn("log_odds", vector_to_array("rawPrediction")[1])

    p_late = _chance(F.col("log_odds"))
    residuals = with_log_odds(history).withColumns(
        {
            "error": late_count - shipment_count * p_late,
            "weight": shipment_count * p_late * (1 - p_late),
        }
    )
    holdout_with_effects = with_local_effect(
        holdout, residuals, lane_prior=10.0, service_prior=30.0
    )
    return with_log_odds(holdout_with_effects).withColumn(
        "late_probability", _chance(F.col("log_odds") + F.col("local_effect"))
    )
