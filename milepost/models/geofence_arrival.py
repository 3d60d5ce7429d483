"""Predict which trucks outside a geofence are about to enter it."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import MAX_KPH, IS_OBSERVED, compute_steps
from milepost.fleet.validation import PING_COLUMNS, PING_KEY
from milepost.functions.clock import seconds_between, utc_hour
from milepost.functions.geo import Box, distance_km
from milepost.models.classifier import NEUTRAL_SCORE, has_both_classes
from milepost.operators.timeline import agg_reverse_cumulative, agg_cumulative
from milepost.sources.scratch import materialize

HORIZON_SECONDS = 1800

# All features are available at ping time, and large sentinel values mean "never". Each is bucketed into a few dozen
# levels, so the aggregated training table stays bounded regardless of the number of examples.
FEATURES = {
    "distance": "round(4 * ln(1 + least(km_away, 200)))",
    "speed": f"round(if({IS_OBSERVED}, least(kph, {MAX_KPH}), 0) / 20)",
    "approach": f"round(greatest(least(closing_kph, {MAX_KPH}), -{MAX_KPH}) / 20)",
    "time_to_go": "round(3 * ln(1 + least(if(closing_kph > 0, 60 * km_away / closing_kph, NULL), 120)))",
    "time_since_inside": "round(ln(1 + least(seconds_since_inside / 60, 20000)))",
    "time_of_day": "floor(hour / 4)",
}


def build_arrival_examples(pings: DataFrame, box: Box) -> DataFrame:
    """Return each ping outside ``box`` with its ``FEATURES`` and whether the truck ``arrived`` within the horizon."""
    marked = pings.select(
        *PING_COLUMNS, F.when(box.contains(), F.col("event_ts")).alias("inside_ts")
    )
    closing_km = _distance_to_box_km(box, "prev_latitude", "prev_longitude") - F.col(
        "km_away"
    )
    derived_columns = {
        "closing_kph": F.when(
            F.expr(IS_OBSERVED), closing_km * 3600 / F.col("seconds")
        ).otherwise(0),
        "seconds_since_inside": seconds_between("last_inside_ts", "event_ts"),
        "hour": utc_hour("event_ts"),
        "arrived": F.coalesce(
            seconds_between("event_ts", "next_inside_ts") <= HORIZON_SECONDS,
            F.lit(False),
        ),
    }
    return (
        compute_steps(
            marked,
            last_inside_ts=agg_cumulative(F.max, "inside_ts"),
            next_inside_ts=agg_reverse_cumulative(F.min, "inside_ts"),
        )
        .filter("inside_ts IS NULL")
        .withColumn("km_away", _distance_to_box_km(box, "latitude", "longitude"))
        .withColumns(derived_columns)
        .selectExpr(
            *PING_KEY,
            "arrived",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def fit_arrival_model(
    examples: DataFrame, cutoff: datetime, embargo_seconds: int = HORIZON_SECONDS
) -> PipelineModel:
    """Fit a decision tree on the examples before ``cutoff``, excluding the last ``embargo_seconds``.

    An example's label depends on pings up to one horizon later. The default embargo therefore prevents leakage of
    post-cutoff data into the model; with 0, every example before the cutoff is used.
    """
    train_df = examples.filter(
        F.col("event_ts") < F.lit(cutoff - timedelta(seconds=embargo_seconds))
    )
    weighted_df = materialize(
        train_df.groupBy(
            *FEATURES, F.col("arrived").cast("double").alias("label")
        ).count()
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if not has_both_classes(weighted_df, "label"):
        return PipelineModel([assembler])
    tree = DecisionTreeRegressor(
        maxDepth=8, weightCol="count", minWeightFractionPerNode=0.0005, seed=0
    )
    return Pipeline(stages=[assembler, tree]).fit(weighted_df)


def with_arrival_score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``arrival_score``, the arrival rate among similar training examples. Scoring does not use ``arrived``."""
    scored = model.transform(examples)
    score = (
        F.expr("greatest(0, least(1, prediction))")
        if "prediction" in scored.columns
        else F.lit(NEUTRAL_SCORE)
    )
    return scored.select(*examples.columns, score.alias("arrival_score"))


def _distance_to_box_km(box: Box, latitude: str, longitude: str) -> Column:
    """Return the distance in km to the box's nearest point (nearest in degrees), or 0 inside the box."""
    nearest_latitude = f"greatest({box.lat_min}D, least({box.lat_max}D, {latitude}))"
    nearest_longitude = f"greatest({box.lon_min}D, least({box.lon_max}D, {longitude}))"
    return distance_km(latitude, longitude, nearest_latitude, nearest_longitude)
