"""Detect anomalous trips by their deviation from truck and depot baselines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import (
    ENDPOINT_MEASURES,
    MIN_TRIP_KM,
    IS_MOVING,
    IS_STATIONARY,
    sessionize_steps,
    compute_steps,
)
from milepost.fleet.trucks import coalesce_unknown, with_details
from milepost.functions.clock import seconds_between, utc_hour
from milepost.functions.geo import distance_km, grid_index
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize


class TripMetric(NamedTuple):
    """A trip metric. ``least_spread`` floors the standard deviation so that low variance does not inflate z-scores."""

    aspect: str
    value: str
    least_spread: float


METRICS = {
    "length": TripMetric("path", "ln(km)", 0.2),
    "detour": TripMetric("path", "ln(km / (direct_km + 0.5))", 0.15),
    "northing": TripMetric("path", "end_latitude", 0.02),
    "easting": TripMetric("path", "end_longitude", 0.02),
    "hour_sin": TripMetric("timing", "sin(hour * pi() / 12)", 0.2),
    "hour_cos": TripMetric("timing", "cos(hour * pi() / 12)", 0.2),
    "pace": TripMetric("timing", "ln(seconds / km)", 0.1),
    "halt": TripMetric("stop", "sqrt(stop_seconds / 60)", 1),
    "seclusion": TripMetric("stop", "coalesce(1 / sqrt(stops_there), 0)", 0.15),
}
ASPECTS = tuple(dict.fromkeys(metric.aspect for metric in METRICS.values()))

# Weight of the depot baseline, as an equivalent number of the truck's own trips.
DEPOT_WEIGHT = 5
CELLS_PER_DEGREE = 100

# Per-trip terms summed into a baseline: 1 for the count, each metric, and each metric's square.
_TERMS = (
    {"count": "1"}
    | {name: name for name in METRICS}
    | {f"{name}_sq": f"pow({name}, 2)" for name in METRICS}
)


def score_trips(pings: DataFrame, details: DataFrame) -> DataFrame:
    """Return each trip with per-aspect scores, a combined ``score`` and its top-scoring aspect, ``stands_out_in``.

    An aspect's score is the largest absolute z-score among its metrics. Baselines are leave-one-out: they exclude
    the trip being scored, which scores 0 if there are no other trips to compare it with.
    """
    trips = materialize(_compute_trip_metrics(pings))

    def score_aspect(aspect: str) -> Column:
        z_scores = [
            _abs_z_score(name)
            for name, metric in METRICS.items()
            if metric.aspect == aspect
        ]
        return F.greatest(F.lit(0.0), *z_scores).alias(f"{aspect}_score")

    scores = [
        F.struct(F.col(f"{aspect}_score").alias("score"), F.lit(aspect).alias("aspect"))
        for aspect in ASPECTS
    ]
    return (
        join_lookup(
            trips, materialize(_compute_baselines(trips, details)), ["truck_id"]
        )
        .select(
            "truck_id",
            "start_ts",
            "end_ts",
            "home_depot",
            "km",
            "stop_seconds",
            *map(score_aspect, ASPECTS),
        )
        .withColumn(
            "score", F.sqrt(sum(F.pow(f"{aspect}_score", 2) for aspect in ASPECTS))
        )
        .withColumn("stands_out_in", F.greatest(*scores)["aspect"])
    )


def _compute_trip_metrics(pings: DataFrame) -> DataFrame:
    """Sessionize pings into trips and compute their metrics.

    ``stop_seconds`` is the observed duration of the stop after the trip, and ``stops_there`` is the fleet-wide number
    of stops in that map cell.
    """
    known_steps = (
        compute_steps(pings)
        .filter(f"({IS_MOVING}) OR ({IS_STATIONARY})")
        .withColumn("moving", F.expr(IS_MOVING))
    )
    sessions = materialize(
        sessionize_steps(known_steps, "moving", km=(F.sum, "km"), **ENDPOINT_MEASURES)
    )
    sessions = sessions.withColumn("seconds", seconds_between("start_ts", "end_ts"))
    direct_km = distance_km(
        "start_latitude", "start_longitude", "end_latitude", "end_longitude"
    )
    return (
        sessions.filter(f"moving AND km >= {MIN_TRIP_KM}")
        .join(
            _stops_by_trip_end(sessions.filter("NOT moving")),
            ["truck_id", "end_ts"],
            "left",
        )
        .fillna({"stop_seconds": 0})
        .withColumns({"hour": utc_hour("start_ts"), "direct_km": direct_km})
        .withColumns({name: F.expr(metric.value) for name, metric in METRICS.items()})
    )


def _stops_by_trip_end(stationary_sessions: DataFrame) -> DataFrame:
    """Return each stop with its start time as ``end_ts``, the join key to any preceding trip."""
    cell = F.struct(
        *(
            grid_index(f"start_{axis}", CELLS_PER_DEGREE)
            for axis in ("latitude", "longitude")
        )
    )
    stops = stationary_sessions.withColumn("cell", cell)
    stop_counts = stops.groupBy("cell").agg(F.count("*").alias("stops_there"))
    return join_lookup(stops, stop_counts, ["cell"]).selectExpr(
        "truck_id", "start_ts AS end_ts", "seconds AS stop_seconds", "stops_there"
    )


def _compute_baselines(trips: DataFrame, details: DataFrame) -> DataFrame:
    """For each truck, sum ``_TERMS`` over its own trips and over its depot's trips."""
    truck_totals = trips.groupBy("truck_id").agg(
        *(F.expr(f"sum({expr}) AS truck_{term}") for term, expr in _TERMS.items())
    )
    trucks = materialize(
        with_details(truck_totals, details, "home_depot").withColumn(
            "home_depot", coalesce_unknown("home_depot")
        )
    )
    depot_totals = trucks.groupBy("home_depot").agg(
        *(F.expr(f"sum(truck_{term}) AS depot_{term}") for term in _TERMS)
    )
    return join_lookup(trucks, depot_totals, ["home_depot"])


def _baseline_mean(term: str) -> Column:
    """Return the truck's leave-one-out mean of ``term``, shrunk toward the depot's leave-one-out mean."""
    depot_mean = f"try_divide(depot_{term} - {_TERMS[term]}, depot_count - 1)"
    return F.expr(
        f"(truck_{term} - {_TERMS[term]} + {DEPOT_WEIGHT} * {depot_mean}) / (truck_count - 1 + {DEPOT_WEIGHT})"
    )


def _abs_z_score(name: str) -> Column:
    variance = F.greatest(
        _baseline_mean(f"{name}_sq") - _baseline_mean(name) ** 2,
        F.lit(METRICS[name].least_spread ** 2),
    )
    return F.abs(F.col(name) - _baseline_mean(name)) / F.sqrt(variance)
