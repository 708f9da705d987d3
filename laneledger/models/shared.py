"""Shared helpers for the cost and lateness models.

Both models have two layers. A fixed-size regression learns network-wide effects, such as those of
carrier and mode. Lane-specific effects are then estimated by aggregation and stored in a table,
because the number of lanes grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import coalesce_zero, sum_columns
from laneledger.operators.ordering import lane_window
from laneledger.operators.skew import join_lookup
from laneledger.runtime import materialize
from laneledger.schemas import LANE_KEY, ROUTE_KEY

# Shipments within this many days of the latest week are held out of training for evaluation.
HOLDOUT_DAYS = 56

# A service is one carrier on one route.
SERVICE_KEY = [*ROUTE_KEY, "carrier"]

_NUM_HASH_FEATURES = 2**14


def with_age(shipments: DataFrame) -> DataFrame:
    """Add `age_days`, relative to the latest week, and the `held_out` flag."""
    latest_week = shipments.agg(F.max("week_start")).first()[0]
    age = F.datediff(F.lit(latest_week), "week_start")
    return shipments.withColumns({"age_days": age, "held_out": age < HOLDOUT_DAYS})


def with_hashed_features(
    df: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Add a `features` vector. Hashing needs no vocabulary and handles unseen categories."""
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(categorical_columns),
        categoricalCols=list(categorical_columns),
        outputCol="features",
    )
    return hasher.transform(df)


def with_local_effect(
    df: DataFrame, residuals: DataFrame, lane_prior: float, service_prior: float
) -> DataFrame:
    """Add `local_effect`, the correction to the network model for each row's lane and service.

    `residuals` holds the model's summed `error` and the corresponding sample `weight`. An effect is
    their ratio, shrunk towards 0 by a prior weight. Unseen lanes and services contribute 0.
    """
    window = lane_window()
    lane_effect = F.sum("error").over(window) / (
        F.sum("weight").over(window) + lane_prior
    )
    service_residual = F.col("error") - F.col("weight") * F.col("lane_effect")
    effects = materialize(
        residuals.groupBy(SERVICE_KEY)
        .agg(*sum_columns("error", "weight"))
        .withColumn("lane_effect", lane_effect)
        .withColumn(
            "service_effect", service_residual / (F.col("weight") + service_prior)
        )
    )
    lane_effects = effects.groupBy(LANE_KEY).agg(
        F.max("lane_effect").alias("lane_effect")
    )
    joined = join_lookup(
        df, effects.select(*SERVICE_KEY, "service_effect"), SERVICE_KEY, "left"
    )
    return join_lookup(joined, lane_effects, LANE_KEY, "left").withColumn(
        "local_effect", coalesce_zero("lane_effect") + coalesce_zero("service_effect")
    )
