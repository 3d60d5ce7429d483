"""Truck movement: steps between consecutive pings, sessionized into trips, stops and speeding episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.trucks import build_state_history, with_attribute_as_of
from milepost.functions.clock import seconds_between, utc_date, to_local_time
from milepost.functions.geo import distance_km, grid_index
from milepost.operators.joins import join_lookup
from milepost.operators.ranking import exact_median
from milepost.operators.timeline import (
    Aggregate,
    WindowExpression,
    Timeline,
    at_end,
    at_start,
    lag_columns,
)
from milepost.sources.scratch import materialize

TRUCK_TIMELINE = Timeline(("truck_id",), "event_ts")
GPS_FIX_COLUMNS = ("event_ts", "latitude", "longitude")

# Longer gaps between pings are treated as unobserved.
MAX_STEP_SECONDS = 600
# Speeds below MIN_KPH are treated as GPS noise, and speeds above MAX_KPH as position errors.
MIN_KPH, MAX_KPH = 5, 200
MIN_TRIP_KM = 1

# SQL predicates on a step.
IS_OBSERVED = f"seconds <= {MAX_STEP_SECONDS}"
IS_MOVING = f"{IS_OBSERVED} AND kph BETWEEN {MIN_KPH} AND {MAX_KPH}"
IS_STATIONARY = f"{IS_OBSERVED} AND kph < {MIN_KPH}"

# Aggregations for the start and end coordinates of a run of steps.
ENDPOINT_MEASURES = {
    "start_latitude": (at_start, "prev_latitude"),
    "start_longitude": (at_start, "prev_longitude"),
    "end_latitude": (at_end, "latitude"),
    "end_longitude": (at_end, "longitude"),
}


def compute_steps(pings: DataFrame, **window_exprs: WindowExpression) -> DataFrame:
    """Add the previous ping (``prev_*``) to each ping, with the ``km``, ``seconds`` and ``kph`` between the two.

    These are null for a truck's first ping. Any additional ``window_exprs`` share the same shuffle.
    """
    lagged_pings = TRUCK_TIMELINE.annotate(
        pings, **lag_columns(*GPS_FIX_COLUMNS), **window_exprs
    )
    steps = lagged_pings.withColumns(
        {
            "km": distance_km(
                "prev_latitude", "prev_longitude", "latitude", "longitude"
            ),
            "seconds": seconds_between("prev_event_ts", "event_ts"),
        }
    )
    return steps.withColumn("kph", F.expr("try_divide(km * 3600, seconds)"))


def sessionize_steps(
    steps: DataFrame, *group_cols: str, **measures: tuple[Aggregate, str]
) -> DataFrame:
    """Merge consecutive steps into runs with ``truck_id``, ``start_ts``, ``end_ts``, ``pings`` and the given measures.

    Steps in a run share the same ``group_cols`` values. Each measure is an (aggregate function, source column) pair.
    """
    source_cols = {"start_ts": "prev_event_ts", "end_ts": "event_ts"} | {
        name: source for name, (_, source) in measures.items()
    }
    spans = steps.withColumns(
        {name: F.col(source) for name, source in source_cols.items()}
        | {"pings": F.lit(1)}
    )
    aggregates = {"pings": F.sum} | {
        name: aggregate for name, (aggregate, _) in measures.items()
    }
    runs = Timeline((*TRUCK_TIMELINE.keys, *group_cols), TRUCK_TIMELINE.order).runs(
        spans, aggregates
    )
    return runs.withColumn("pings", F.col("pings") + 1)


def trips(pings: DataFrame) -> DataFrame:
    """Return runs of moving steps that cover at least ``MIN_TRIP_KM``, with their start and end coordinates."""
    runs = sessionize_steps(
        compute_steps(pings).filter(IS_MOVING), km=(F.sum, "km"), **ENDPOINT_MEASURES
    )
    return runs.filter(F.col("km") >= MIN_TRIP_KM).select(
        "truck_id", "start_ts", "end_ts", *ENDPOINT_MEASURES, "pings", "km"
    )


def detect_stops(pings: DataFrame, min_seconds: int = 300) -> DataFrame:
    """Return runs of stationary steps lasting at least ``min_seconds``, with the position of their first ping."""
    stationary_steps = compute_steps(pings).filter(IS_STATIONARY)
    runs = sessionize_steps(
        stationary_steps,
        latitude=(at_start, "prev_latitude"),
        longitude=(at_start, "prev_longitude"),
    )
    return runs.filter(seconds_between("start_ts", "end_ts") >= min_seconds)


def detect_speeding(
    pings: DataFrame, details: DataFrame, limit_kph: float = 100, min_seconds: int = 120
) -> DataFrame:
    """Return episodes above ``limit_kph`` lasting at least ``min_seconds``, with the driver from ``details``."""
    speeding_steps = compute_steps(pings).filter(f"{IS_MOVING} AND kph > {limit_kph}")
    runs = sessionize_steps(speeding_steps, km=(F.sum, "km"), max_kph=(F.max, "kph"))
    episodes = runs.filter(seconds_between("start_ts", "end_ts") >= min_seconds).drop(
        "pings"
    )
    return join_lookup(
        episodes, details.select("truck_id", "driver"), ["truck_id"], "left"
    )


def summarize_daily_driving(pings: DataFrame) -> DataFrame:
    """Aggregate distance, driving time and top speed per truck and UTC date, attributing each step to its end date."""
    return (
        compute_steps(pings)
        .groupBy("truck_id", utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("pings"),
            F.expr(f"sum(if({IS_MOVING}, km, 0)) AS km"),
            F.expr(f"sum(if({IS_MOVING}, seconds, 0)) AS moving_seconds"),
            F.expr(f"max(if({IS_MOVING}, kph, NULL)) AS max_kph"),
        )
    )


def get_driving_spans(
    pings: DataFrame, details: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each moving step as a span with the ``driver`` as of ``start_ts``, dropping steps that have no driver."""
    spans = (
        compute_steps(pings)
        .filter(IS_MOVING)
        .selectExpr("truck_id", "prev_event_ts AS start_ts", "event_ts AS end_ts")
    )
    driver_history = build_state_history(details, updates).select(
        "truck_id", "changed_at", "driver"
    )
    spans_with_driver = with_attribute_as_of(
        materialize(spans), "start_ts", materialize(driver_history), "driver"
    )
    return spans_with_driver.filter("driver IS NOT NULL")


def merge_consecutive_spans(driving_spans: DataFrame) -> DataFrame:
    """Compact the output of ``get_driving_spans`` by merging consecutive spans with the same driver and truck."""
    return Timeline(TRUCK_TIMELINE.keys, "start_ts").join_spans(driving_spans, "driver")


def compute_driver_hours(
    pings: DataFrame, details: DataFrame, updates: DataFrame, time_zone: str
) -> DataFrame:
    """Aggregate driving time per driver and local date."""
    return (
        get_driving_spans(pings, details, updates)
        .groupBy(
            "driver",
            to_local_time("start_ts", time_zone).cast("date").alias("local_date"),
        )
        .agg(
            F.count_distinct("truck_id").alias("trucks"),
            (F.sum(seconds_between("start_ts", "end_ts")) / 3600).alias(
                "driving_hours"
            ),
            F.min("start_ts").alias("first_ts"),
            F.max("end_ts").alias("last_ts"),
        )
    )


def aggregate_origin_destination_flows(
    all_trips: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Count trips per origin and destination grid cell, with their mean distance and exact median duration."""
    cell_cols = {
        "from_y": "start_latitude",
        "from_x": "start_longitude",
        "to_y": "end_latitude",
        "to_x": "end_longitude",
    }
    cell_exprs = [
        grid_index(coordinate, cells_per_degree).alias(name)
        for name, coordinate in cell_cols.items()
    ]
    seconds = seconds_between("start_ts", "end_ts").alias("seconds")
    gridded_trips = materialize(
        all_trips.select(*cell_exprs, "truck_id", "km", seconds)
    )
    totals = gridded_trips.groupBy(*cell_cols).agg(
        F.count("*").alias("trips"),
        F.count_distinct("truck_id").alias("trucks"),
        F.avg("km").alias("mean_km"),
    )
    medians = exact_median(
        gridded_trips, list(cell_cols), "seconds", bin_width=1
    ).withColumnRenamed("median", "median_seconds")
    return totals.join(medians, list(cell_cols))
