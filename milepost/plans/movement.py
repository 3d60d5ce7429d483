"""Truck movement and tracker data quality analytics over the ping history."""

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet import movement, trackers, tracks
from milepost.fleet.duty import duty_periods
from milepost.fleet.geofencing import compute_mileage_by_area, with_site
from milepost.fleet.positions import DOWNTOWN, build_hourly_snapshots
from milepost.functions.clock import EASTERN
from milepost.sources.geojson import export_tracks, read_tracks
from milepost.sources.inputs import load, load_all
from milepost.sources.scratch import new_scratch_path


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, driving time and top speed per truck and day.

    Gaps, GPS noise and implausible jumps are excluded, so the distance is suitable for maintenance planning.
    """
    return movement.summarize_daily_driving(load(spark, data_dir, "ping_history"))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its endpoints, distance and ping count.

    A trip is at least one kilometre of continuous driving. Flows, routes and duration models are built on trips.
    """
    return movement.trips(load(spark, data_dir, "ping_history"))


def stop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops of at least five minutes and match each to a customer site or yard.

    Stops at a site measure service time; unmatched stops may need investigation.
    """
    pings, geofences = load_all(spark, data_dir, "ping_history", "geofences")
    return with_site(movement.detect_stops(pings), geofences)


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of at least two minutes above 100 km/h, with the driver from the truck details.

    A single fast segment could be a GPS error, so only sustained speeding is reported.
    """
    return movement.detect_speeding(
        *load_all(spark, data_dir, "ping_history", "truck_details")
    )


def driver_hours(spark: SparkSession, data_dir: str, zone: str = EASTERN) -> DataFrame:
    """Compute driving time per driver and local day, using point-in-time driver assignments.

    Trucks are reassigned during the week, so the current truck details would attribute time to the wrong drivers.
    """
    tables = load_all(spark, data_dir, "ping_history", "truck_details", "truck_updates")
    return movement.compute_driver_hours(*tables, zone)


def driver_rest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's duty periods between ten-hour rests, and when any reached the eleven-hour driving limit.

    Rest rules apply per driver, so neither midnight nor a change of truck starts a new period.
    """
    tables = load_all(spark, data_dir, "ping_history", "truck_details", "truck_updates")
    return duty_periods(
        movement.merge_consecutive_spans(movement.get_driving_spans(*tables))
    )


def territory_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each truck's daily distance and driving time in each territory and zone.

    Road charges and fuel taxes depend on where the distance was driven, so segments are split at boundaries.
    """
    return compute_mileage_by_area(
        *load_all(spark, data_dir, "ping_history", "geofences")
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips between 0.1-degree grid cells, with their typical distance and duration.

    These flows represent the demand used for depot and schedule planning.
    """
    return movement.aggregate_origin_destination_flows(
        movement.trips(load(spark, data_dir, "ping_history"))
    )


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pings that pass validation but are implausible: zero coordinates and isolated jumps.

    Validation is row-level; detecting a spike requires the previous and next pings.
    """
    return trackers.find_implausible_pings(load(spark, data_dir, "ping_history"))


def frozen_tracker_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive pings in which a tracker reported an identical position.

    A working GPS receiver jitters even when parked, so these positions are probably stale.
    """
    return trackers.find_frozen_position_runs(load(spark, data_dir, "ping_history"))


def clock_rollover_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings dated about twenty years early by a GPS week rollover, with corrected timestamps.

    These pings pass validation, and their trackers need a firmware update.
    """
    return trackers.find_week_rollover_pings(load(spark, data_dir, "ping_history"))


def hourly_fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's last known position and geofence flag as of the start of every hour.

    The snapshots reconstruct the fleet map for any past hour. A truck is excluded after six hours without a ping.
    """
    return build_hourly_snapshots(load(spark, data_dir, "ping_history"), DOWNTOWN)


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one-minute intervals, filling short gaps.

    Trackers report at different rates; a common time grid lets trucks be compared minute by minute.
    """
    return tracks.resample_tracks(load(spark, data_dir, "ping_history"))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each daily track to the pings that define its shape.

    Every dropped ping is within about 100 metres of the simplified line, which is much cheaper to render.
    """
    return tracks.simplify_tracks(load(spark, data_dir, "ping_history"))


def track_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export daily tracks as GeoJSON to ``export_dir`` (a scratch path by default) and read them back.

    Mapping tools read these files directly. A track has at most one point per minute.
    """
    path = export_dir or new_scratch_path(spark, "tracks")
    export_tracks(
        tracks.build_daily_polylines(load(spark, data_dir, "ping_history")), path
    )
    return read_tracks(spark, path)
