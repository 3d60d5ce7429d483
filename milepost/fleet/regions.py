"""Ping volume and active trucks per region over time.

Counts are pre-aggregated per truck. This reduces skew from high-volume trucks before any shuffle, keeps the join with
the truck details small, and turns the exact distinct truck count into a plain row count.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.trucks import (
    UNKNOWN,
    coalesce_unknown,
    build_state_history,
    with_attribute_as_of,
    with_region,
)
from milepost.functions.clock import (
    HOUR,
    MINUTE,
    min_timestamp,
    floor_time,
    hours_from,
    shift_time,
    utc_hour,
)
from milepost.functions.geo import Box
from milepost.operators.conform import create_null_row
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize


def validate_window_minutes(minutes: int) -> int:
    if isinstance(minutes, bool) or not isinstance(minutes, int) or minutes < 1:
        raise ValueError(
            f"a window size is a positive whole number of minutes, got {minutes!r}"
        )
    return minutes


def window_start(minutes: int) -> Column:
    return floor_time("event_ts", validate_window_minutes(minutes) * MINUTE).alias(
        "window_start"
    )


def window_end(minutes: Column | int) -> Column:
    return shift_time("window_start", F.lit(minutes).cast("long") * MINUTE).alias(
        "window_end"
    )


def aggregate_truck_counts(
    per_truck: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Sum ``pings`` and count ``trucks`` per key. The input must have one row per key and truck."""
    return per_truck.groupBy(*keys).agg(
        F.sum("pings").alias("pings"), F.count("*").alias("trucks"), *extra_aggregates
    )


def region_windows(
    pings: DataFrame, details: DataFrame, *window_sizes: int
) -> DataFrame:
    """Count pings and distinct trucks per region and tumbling window, for all window sizes (in minutes) in one pass."""
    windows = [
        F.struct(F.lit(minutes).alias("window_minutes"), window_start(minutes))
        for minutes in window_sizes
    ]
    per_truck = (
        pings.select("truck_id", F.inline(F.array(*windows)))
        .groupBy("truck_id", "window_minutes", "window_start")
        .agg(F.count("*").alias("pings"))
    )
    return aggregate_truck_counts(
        with_region(per_truck, details), ["window_minutes", "window_start", "region"]
    ).select(
        "window_minutes",
        "window_start",
        window_end(F.col("window_minutes")),
        "region",
        "pings",
        "trucks",
    )


def filter_to_latest_windows(pings: DataFrame, minutes: int, count: int) -> DataFrame:
    """Keep pings in the latest ``count`` non-empty windows, which is enough for the latest ``count`` result rows."""
    latest_windows = (
        pings.select(window_start(minutes))
        .distinct()
        .orderBy(F.desc("window_start"))
        .limit(count)
    )
    return pings.filter(
        F.col("event_ts") >= latest_windows.agg(F.min("window_start")).scalar()
    )


def aggregate_region_windows_as_of(
    pings: DataFrame, details: DataFrame, updates: DataFrame, minutes: int
) -> DataFrame:
    """Aggregate like ``region_windows``, but attribute each ping to its truck's region as of the event time.

    Only pings from trucks that change region are sorted for the as-of join. The rest are pre-aggregated as usual.
    """
    history = build_state_history(details, updates).select(
        "truck_id", "changed_at", coalesce_unknown("region").alias("region")
    )
    covers_full_history = (F.min("changed_at") == min_timestamp()) | (
        F.min("region") == UNKNOWN
    )
    has_region_change = (F.min("region") != F.max("region")) | ~covers_full_history
    truck_regions = materialize(
        history.groupBy("truck_id").agg(
            F.min("region").alias("region"), has_region_change.alias("moves")
        )
    )
    pings = pings.select("truck_id", "event_ts")

    ping_counts = pings.groupBy("truck_id", window_start(minutes)).agg(
        F.count("*").alias("pings")
    )
    fixed_region_counts = ping_counts.join(truck_regions, "truck_id", "left").filter(
        "moves IS NOT TRUE"
    )
    reassigned_truck_pings = join_lookup(
        pings, truck_regions.filter("moves").select("truck_id"), ["truck_id"]
    )
    reassigned_counts = (
        with_attribute_as_of(reassigned_truck_pings, "event_ts", history, "region")
        .groupBy(
            "truck_id",
            window_start(minutes),
            coalesce_unknown("region").alias("region"),
        )
        .agg(F.count("*").alias("pings"))
    )
    per_truck = reassigned_counts.union(
        fixed_region_counts.select(
            "truck_id", "window_start", coalesce_unknown("region"), "pings"
        )
    )
    return aggregate_truck_counts(per_truck, ["window_start", "region"])


def explode_sliding_window_starts(
    timestamp_col: str, minutes: int, slide_minutes: int
) -> Column:
    """Generate one row with the start of each sliding window that contains ``timestamp_col``."""
    if validate_window_minutes(minutes) % validate_window_minutes(slide_minutes):
        raise ValueError(
            f"a window of {minutes} minutes cannot be made of steps of {slide_minutes}"
        )
    latest_start = floor_time(timestamp_col, slide_minutes * MINUTE)
    return F.explode(
        F.array(
            *(
                shift_time(latest_start, -offset * MINUTE)
                for offset in range(0, minutes, slide_minutes)
            )
        )
    )


def aggregate_sliding_windows(
    pings: DataFrame, details: DataFrame, box: Box, minutes: int, slide_minutes: int
) -> DataFrame:
    """Count pings, trucks and trucks in ``box`` per region and window of ``minutes``, sliding by ``slide_minutes``."""
    per_slide = pings.groupBy("truck_id", window_start(slide_minutes)).agg(
        F.count("*").alias("pings"), F.bool_or(box.contains()).alias("inside")
    )
    per_truck = (
        with_region(per_slide, details)
        .withColumn(
            "window_start",
            explode_sliding_window_starts("window_start", minutes, slide_minutes),
        )
        .groupBy("truck_id", "region", "window_start")
        .agg(F.sum("pings").alias("pings"), F.bool_or("inside").alias("inside"))
    )
    return aggregate_truck_counts(
        per_truck,
        ["window_start", "region"],
        F.count_if("inside").alias("trucks_in_geofence"),
    ).select(
        "window_start",
        window_end(minutes),
        "region",
        "pings",
        "trucks",
        "trucks_in_geofence",
    )


def compute_hourly_volume(
    pings: DataFrame, details: DataFrame, start: datetime, hours: int
) -> DataFrame:
    """Count ``pings`` per hour from ``start`` for every region with pings in that range, zero-filling empty hours."""
    event_ts = F.col("event_ts")
    per_truck = (
        pings.filter(
            (event_ts >= F.lit(start))
            & (event_ts < shift_time(F.lit(start), hours * HOUR))
        )
        .groupBy("truck_id", floor_time("event_ts", HOUR).alias("hour_start"))
        .count()
    )
    hourly_counts = (
        with_region(per_truck, details)
        .groupBy("region", "hour_start")
        .agg(F.sum("count").alias("pings"))
    )
    return (
        hourly_counts.groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_start", "pings"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour_start", F.explode(hours_from(start, hours)))
        .selectExpr("region", "hour_start", "coalesce(by_hour[hour_start], 0) AS pings")
    )


def detect_volume_anomalies(
    pings: DataFrame, details: DataFrame, week_start: datetime, mad_multiplier: int = 5
) -> DataFrame:
    """Compare each hour's ping volume over a week with the region's median for that hour of day.

    An hour is a surge or a drop if it is more than ``mad_multiplier`` median absolute deviations from that median.
    """
    hour_of_day_window = Window.partitionBy("region", "time_of_day")
    threshold = f"{mad_multiplier} * greatest(spread, 1)"
    return (
        compute_hourly_volume(pings, details, week_start, 7 * 24)
        .withColumn("time_of_day", utc_hour("hour_start").cast("int"))
        .withColumn("usual", F.median("pings").over(hour_of_day_window).cast("long"))
        .withColumn(
            "spread",
            F.expr("median(abs(pings - usual))").over(hour_of_day_window).cast("long"),
        )
        .selectExpr(
            "* EXCEPT (time_of_day)",
            f"""CASE WHEN pings - usual > {threshold} THEN 'surge'
                     WHEN usual - pings > {threshold} THEN 'drop'
                     ELSE 'normal' END AS verdict""",
        )
    )


def compute_utilisation(details: DataFrame, pings: DataFrame) -> DataFrame:
    """Roll up truck and capacity utilisation for the trucks in ``details`` by depot, by region and fleet-wide."""
    active_hours = (
        pings.select("truck_id", floor_time("event_ts", HOUR))
        .distinct()
        .groupBy("truck_id")
        .count()
    )
    trucks = details.join(active_hours.toDF("truck_id", "hours"), "truck_id", "left")
    measures = {
        "trucks": "count(truck_id)",
        "active_trucks": "count(hours)",
        "active_hours": "sum(hours)",
        "capacity_lbs": "sum(capacity_lbs)",
        "idle_capacity_lbs": "sum(capacity_lbs) FILTER (WHERE hours IS NULL)",
    }
    # Add a null row so the rollup still returns the fleet total for empty input.
    return (
        trucks.union(create_null_row(trucks.sparkSession, trucks.schema))
        .withColumns(
            {name: coalesce_unknown(name) for name in ("region", "home_depot")}
        )
        .rollup("region", "home_depot")
        .agg(
            F.expr(
                "array('depot', 'region', 'fleet')[grouping(region) + grouping(home_depot)] AS grain"
            ),
            *(
                F.expr(f"coalesce({agg_expr}, 0) AS {name}")
                for name, agg_expr in measures.items()
            ),
        )
        .filter("trucks > 0 OR grain = 'fleet'")
        .select("grain", "region", "home_depot", *measures)
    )
