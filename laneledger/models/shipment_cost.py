"""Shipment cost prediction, used to accrue for shipments with missing invoices."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import MONEY_PLACES, round_measure
from laneledger.models.shared import (
    HOLDOUT_DAYS,
    SERVICE_KEY,
    with_age,
    with_hashed_features,
    with_local_effect,
)
from laneledger.runtime import materialize

# Rates drift, so a bill's training weight decays with this half-life.
HALF_LIFE_DAYS = 56
_MIN_WEIGHT = 1e-6

# Planned transit days are a proxy for distance. The relationship varies by mode, so `haul` has both.
_CATEGORICAL_COLUMNS = ["carrier", "ship_mode", "haul"]


def missing_cost_model(shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Predict costs for uncosted shipments and for a holdout set of recent costed shipments.

    `row_kind` distinguishes the two. Predictions have their own column and never enter booked costs.
    """
    inputs = shipments.select(
        "shipment_id", "week_start", *SERVICE_KEY, "units", "planned_transit_days"
    )
    joined = with_age(inputs).join(
        costs.select("shipment_id", "total_cost"), "shipment_id", "left"
    )
    row_kind = F.when(F.col("total_cost").isNull(), "missing").when(
        F.col("held_out"), "holdout"
    )
    # Materialize by `row_kind` so the join runs once and each consumer reads only its partitions.
    dataset = materialize(
        joined.withColumn("row_kind", row_kind.otherwise("training")), "row_kind"
    )
    is_training = F.col("row_kind") == "training"
    predictions = predict_costs(
        dataset.filter(is_training), dataset.filter(~is_training)
    )
    return predictions.select(
        "shipment_id", "week_start", "row_kind", "total_cost", "predicted_cost"
    )


def predict_costs(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add `predicted_cost` to `scoring_df`; it is 0 if `training_df` has no positive bill.

    The model is log cost = elasticity * log units + carrier, mode and haul effects + local effects.
    The log transform makes the effects multiplicative and limits the influence of large outliers.
    """
    service_stats = materialize(_aggregate_service_stats(training_df))
    fit = service_stats.agg(
        F.try_divide(F.sum("size_price_spread"), F.sum("size_spread")).alias(
            "elasticity"
        ),
        F.sum("size_spread").alias("size_spread"),
        F.try_divide(F.sum(F.col("weight") * F.col("size")), F.sum("weight")).alias(
            "usual_size"
        ),
    ).first()
    if fit.usual_size is None:
        return scoring_df.withColumn("predicted_cost", F.lit(0.0))
    elasticity = (
        min(max(fit.elasticity, 0.0), 1.5) if fit.size_spread > _MIN_WEIGHT else 1.0
    )

    rates = service_stats.withColumn(
        "label", F.col("price") - F.col("size") * elasticity
    )
    model = _fit_network_model(rates)
    residuals = model.transform(_with_cost_features(rates)).withColumn(
        "error", F.col("weight") * (F.col("label") - F.col("prediction"))
    )
    enriched = with_local_effect(
        scoring_df, residuals, lane_prior=0.02, service_prior=0.3
    )
    log_units = F.coalesce(_log_units(), F.lit(fit.usual_size))
    log_cost = F.col("prediction") + F.col("local_effect") + log_units * elasticity
    predicted_cost = round_measure(F.exp(log_cost), MONEY_PLACES)
    return model.transform(_with_cost_features(enriched)).withColumn(
        "predicted_cost", predicted_cost
    )


def _log_units() -> Column:
    """Return log units, treating a negative count as a sign error and zero as unknown (null)."""
    return F.log(F.abs("units"))


def _with_cost_features(df: DataFrame) -> DataFrame:
    haul = F.concat_ws(":", "ship_mode", "planned_transit_days")
    return with_hashed_features(df.withColumn("haul", haul), _CATEGORICAL_COLUMNS)


def _fit_network_model(rates: DataFrame) -> LinearRegressionModel:
    """Fit on weighted means per feature combination, so the input does not grow with lane count."""
    weight = F.sum("weight")
    group_means = rates.groupBy("carrier", "ship_mode", "planned_transit_days").agg(
        weight.alias("weight"),
        (F.sum(F.col("weight") * F.col("label")) / weight).alias("label"),
    )
    regression = LinearRegression(
        weightCol="weight", regParam=0.002, maxIter=15, solver="l-bfgs"
    )
    return regression.fit(_with_cost_features(group_means))


def _aggregate_service_stats(training_df: DataFrame) -> DataFrame:
    """Compute age-weighted means and co-moments of log units and log cost for each service."""
    log_units = _log_units()
    log_cost = F.log("total_cost")
    weight = (
        F.pow(0.5, (F.col("age_days") - HOLDOUT_DAYS) / HALF_LIFE_DAYS) + _MIN_WEIGHT
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_comoment(x: Column, y: Column) -> Column:
        return F.sum(weight * x * y) - F.sum(weight * x) * weighted_mean(y)

    return (
        training_df.filter((F.col("units") != 0) & (F.col("total_cost") > 0))
        .groupBy(*SERVICE_KEY, "planned_transit_days")
        .agg(
            F.sum(weight).alias("weight"),
            weighted_mean(log_units).alias("size"),
            weighted_mean(log_cost).alias("price"),
            weighted_comoment(log_units, log_units).alias("size_spread"),
            weighted_comoment(log_units, log_cost).alias("size_price_spread"),
        )
    )
