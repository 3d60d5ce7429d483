"""Cluster trucks into usage segments by activity level, geographic coverage and time of day."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import utc_date, utc_hour
from milepost.functions.geo import map_cell
from milepost.sources.scratch import cached, materialize

NIGHT_ENDS_UTC = 10
FEATURES = ("ln(pings)", "active_days", "ln(cells)", "night_share")
# Thresholds on the fraction of unexplained variance: stop early at or below the first, warn above the second.
ACCEPTED_UNEXPLAINED, MAX_UNEXPLAINED = 0.4, 0.5


class WeakSegmentsWarning(UserWarning):
    """The trucks do not form well-separated usage clusters."""


def compute_usage_features(pings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute each truck's ``pings``, ``active_days``, distinct map ``cells`` and ``night_share``."""
    return (
        pings.withColumns(map_cell(cells_per_degree))
        .groupBy(
            "truck_id", utc_date("event_ts").alias("event_date"), "cell_y", "cell_x"
        )
        .agg(
            F.count("*").alias("pings"),
            F.count_if(utc_hour("event_ts") < NIGHT_ENDS_UTC).alias("at_night"),
        )
        .groupBy("truck_id")
        .agg(
            F.sum("pings").alias("pings"),
            F.count_distinct("event_date").alias("active_days"),
            F.count_distinct("cell_y", "cell_x").alias("cells"),
            F.expr("sum(at_night) / sum(pings) AS night_share"),
        )
    )


def with_segment(
    trucks: DataFrame, n_segments: int = 4, attempts: int = 4
) -> DataFrame:
    """Add a ``segment`` to the output of ``compute_usage_features`` by running k-means on the standardised features.

    k-means is sensitive to initialisation, so up to ``attempts`` seeds are tried while unexplained variance is high.
    If the best fit leaves over half the variance unexplained, its segments are returned with a ``WeakSegmentsWarning``.
    """
    trucks = materialize(trucks)
    stat_exprs = [f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURES]
    count, *feature_stats = trucks.selectExpr("count(*)", *stat_exprs).first()
    standardised = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev is not None and stddev > 1e-12
    ]
    if not standardised:
        return trucks.withColumn("segment", F.lit(0))
    models_by_cost = {}
    with cached(
        trucks.withColumn("features", array_to_vector(F.array(*standardised)))
    ) as features_df:
        for seed in range(attempts):
            model = KMeans(
                k=n_segments, seed=seed, tol=0.01, predictionCol="segment"
            ).fit(features_df)
            models_by_cost[model.summary.trainingCost / (count * len(standardised))] = (
                model
            )
            if min(models_by_cost) <= ACCEPTED_UNEXPLAINED:
                break
    if min(models_by_cost) > MAX_UNEXPLAINED:
        warnings.warn(
            f"segments leave {min(models_by_cost):.0%} of the variance unexplained",
            WeakSegmentsWarning,
            stacklevel=2,
        )
    return models_by_cost[min(models_by_cost)].transform(features_df).drop("features")
