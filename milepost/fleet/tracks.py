"""Prepare tracks for downstream tools: fixed-interval resampling, daily polylines and line simplification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import IS_OBSERVED, compute_steps
from milepost.functions.clock import (
    MINUTE,
    floor_time,
    micros_between,
    round_down,
    utc_date,
)
from milepost.operators.simplify import simplify_lines


def resample_tracks(pings: DataFrame, interval_micros: int = MINUTE) -> DataFrame:
    """Resample each truck's position every ``interval_micros``, interpolating linearly except across long gaps."""
    event_micros = F.unix_micros("event_ts")
    # Each ping covers the ticks since the previous ping. After a long gap, it covers only its own timestamp.
    start_micros = F.when(
        F.expr(IS_OBSERVED), F.unix_micros("prev_event_ts")
    ).otherwise(event_micros - 1)
    first_tick = round_down(start_micros, interval_micros) + interval_micros
    last_tick = round_down(event_micros, interval_micros)
    return (
        compute_steps(pings)
        .withColumn(
            "tick",
            F.explode(
                F.when(
                    first_tick <= last_tick,
                    F.sequence(first_tick, last_tick, F.lit(interval_micros)),
                )
            ),
        )
        .withColumn("tick_ts", F.timestamp_micros("tick"))
        .withColumn(
            "share",
            micros_between("prev_event_ts", "tick_ts")
            / micros_between("prev_event_ts", "event_ts"),
        )
        .selectExpr(
            "truck_id",
            "tick_ts",
            *(
                f"if(tick_ts = event_ts, {axis}, prev_{axis} + ({axis} - prev_{axis}) * share) AS {axis}"
                for axis in ("latitude", "longitude")
            ),
            "tick_ts != event_ts AS interpolated",
        )
    )


def build_daily_polylines(pings: DataFrame) -> DataFrame:
    """Build one polyline per truck and UTC date from the first ping of each minute (at most 1440 points)."""
    first_per_minute = pings.groupBy(
        "truck_id", floor_time("event_ts", MINUTE).alias("minute")
    ).agg(
        *(
            F.min_by(column, "event_ts").alias(column)
            for column in ("event_ts", "latitude", "longitude")
        )
    )
    return (
        first_per_minute.groupBy("truck_id", utc_date("minute").alias("event_date"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("event_ts", "longitude", "latitude"))
            ).alias("track")
        )
        .selectExpr(
            "truck_id",
            "event_date",
            "array_min(track.event_ts) AS start_ts",
            "array_max(track.event_ts) AS end_ts",
            "transform(track, ping -> array(ping.longitude, ping.latitude)) AS coordinates",
        )
    )


def simplify_tracks(pings: DataFrame, tolerance_degrees: float = 0.001) -> DataFrame:
    """Simplify each truck's daily track so that every dropped ping is within ``tolerance_degrees`` of the result."""
    points = pings.select(
        "truck_id",
        F.unix_date(utc_date("event_ts")).alias("day"),
        F.unix_micros("event_ts").alias("position"),
        F.col("longitude").alias("x"),
        F.col("latitude").alias("y"),
    )
    simplified_points = simplify_lines(points, ["truck_id", "day"], tolerance_degrees)
    return simplified_points.selectExpr(
        "truck_id",
        "timestamp_micros(position) AS event_ts",
        "y AS latitude",
        "x AS longitude",
    )
