"""Cluster lanes with similar performance so that finance can review them together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import sum_columns
from laneledger.operators.planning import with_plan_ratios
from laneledger.operators.reports import ADDITIVE_ACTUALS
from laneledger.runtime import materialize
from laneledger.schemas import LANE_KEY

FEATURES = ["volume_ratio", "rate_ratio", "on_time_share"]

_MAX_FIT_ATTEMPTS = 5
_LANES_PER_PARTITION = 100_000


def lane_profiles(plan_actual: DataFrame) -> DataFrame:
    """Compute each lane's volume and rate versus plan and its on-time share over fully costed weeks."""
    totals = (
        plan_actual.filter(F.col("missing_cost_shipments") == 0)
        .groupBy(LANE_KEY)
        .agg(*sum_columns("planned_units", "planned_cost", *ADDITIVE_ACTUALS))
    )
    on_time_share = F.col("on_time_shipments") / F.col("shipment_count")
    profiles = with_plan_ratios(totals).withColumn("on_time_share", on_time_share)
    return profiles.select(*LANE_KEY, *FEATURES)


def lane_segments(
    plan_actual: DataFrame, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each lane profile a `segment` by running k-means on the standardized features.

    Returns fewer segments than requested only if there are too few distinct profiles.
    """
    profiles = materialize(lane_profiles(plan_actual))
    standardized = _standardize_features(profiles)
    num_clusters = standardized.select("point").distinct().limit(segments).count()
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))
    # k-means initialization depends on row position, so pin partitioning and order for reproducibility.
    num_partitions = 1 + profiles.count() // _LANES_PER_PARTITION
    partitioned = standardized.repartition(
        num_partitions, *LANE_KEY
    ).sortWithinPartitions(LANE_KEY)
    vectors = partitioned.withColumn("features", array_to_vector("point"))
    return (
        _fit(vectors, num_clusters, seed)
        .transform(vectors)
        .select(*profiles.columns, "segment")
    )


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add a `point` array of features scaled to mean 0 and variance 1. Constant features become 0."""

    def compute_stats(name: str) -> Column:
        return F.struct(
            F.avg(name), F.when(F.max(name) > F.min(name), F.stddev_pop(name))
        )

    stats = profiles.agg(*map(compute_stats, FEATURES)).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    return profiles.withColumn("point", F.array(*z_scores))


def _fit(vectors: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new initialization in the rare case that a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=0.005,
            maxIter=50,
            predictionCol="segment",
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"{_MAX_FIT_ATTEMPTS} starts of k-means all left one of {num_clusters} segments empty."
    )
