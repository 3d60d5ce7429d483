"""Predict a trip's duration from its endpoints, departure time and truck."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.fleet.trucks import with_details
from milepost.functions.clock import seconds_between, utc_hour
from milepost.functions.geo import distance_km
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

# Number of trips at which a truck's own pace has the same weight as its capacity class prior.
PRIOR_TRIPS = 3
# Clamp exponents to this magnitude to avoid overflow or underflow.
_MAX_EXPONENT = 700

FEATURES = {
    "log_km": "ln(direct_km + 0.5)",
    "nearness": "1 / (direct_km + 0.5)",
    "slowness": "coalesce(slowness, 0)",
    "hour_sin": "sin(hour * pi() / 12)",
    "hour_cos": "cos(hour * pi() / 12)",
}


@dataclass(frozen=True)
class DurationModel:
    """A log-duration regression with a lookup table of each truck's slowness relative to the fleet."""

    regression: PipelineModel
    trucks: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, details: DataFrame) -> "DurationModel":
        examples = _with_distance_and_hour(trips).withColumn(
            "label", F.ln(seconds_between("start_ts", "end_ts"))
        )
        trucks = materialize(_estimate_slowness(examples, details))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        if trips.isEmpty():
            return cls(PipelineModel([assembler]), trucks)
        estimator = LinearRegression(regParam=1e-3, solver="normal")
        return cls(
            Pipeline(stages=[assembler, estimator]).fit(
                _with_features(examples, trucks)
            ),
            trucks,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        return cls(
            PipelineModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/trucks"),
        )

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.trucks.write.parquet(f"{path}/trucks")

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is null only if the training set was empty."""
        scored = self.regression.transform(
            _with_features(_with_distance_and_hour(trips), self.trucks)
        )
        seconds = f"exp(greatest(least(prediction, {_MAX_EXPONENT}), -{_MAX_EXPONENT}))"
        predicted = (
            F.expr(seconds)
            if "prediction" in scored.columns
            else F.lit(None).cast("double")
        )
        return scored.select(*trips.columns, predicted.alias("predicted_seconds"))


def _with_distance_and_hour(trips: DataFrame) -> DataFrame:
    direct_km = distance_km(
        "start_latitude", "start_longitude", "end_latitude", "end_longitude"
    )
    return trips.withColumns({"direct_km": direct_km, "hour": utc_hour("start_ts")})


def _with_features(trips: DataFrame, trucks: DataFrame) -> DataFrame:
    features = {name: F.expr(expr) for name, expr in FEATURES.items()}
    return join_lookup(trips, trucks, ["truck_id"], "left").withColumns(features)


def _estimate_slowness(examples: DataFrame, details: DataFrame) -> DataFrame:
    """Estimate each truck's mean log pace minus the fleet's, shrunk toward its capacity class given few or no trips."""
    log_pace = f"label - {FEATURES['log_km']}"
    truck_totals = examples.groupBy("truck_id").agg(
        F.count("*").alias("trips"), F.expr(f"sum({log_pace}) AS total")
    )
    fleet_pace = examples.selectExpr(f"avg({log_pace})").scalar()
    class_paces = (
        with_details(truck_totals, details, "capacity_lbs")
        .groupBy("capacity_lbs")
        .agg(F.expr("sum(total) / sum(trips) AS class_pace"))
    )
    trucks = truck_totals.join(
        details.select("truck_id", "capacity_lbs"), "truck_id", "full"
    ).fillna(0, ["trips", "total"])
    prior = F.coalesce("class_pace", fleet_pace)
    smoothed_pace = (F.col("total") + PRIOR_TRIPS * prior) / (
        F.col("trips") + PRIOR_TRIPS
    )
    trucks_with_class_pace = join_lookup(trucks, class_paces, ["capacity_lbs"], "left")
    return trucks_with_class_pace.select(
        "truck_id", (smoothed_pace - fleet_pace).alias("slowness")
    )
