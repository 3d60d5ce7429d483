"""Fleet dashboard queries and regional reports, computed directly from a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.fleet import dashboard, regions
from milepost.fleet.positions import (
    DOWNTOWN,
    get_current_positions,
    with_geofence_flag,
    get_latest_pings,
)
from milepost.fleet.validation import classify
from milepost.functions.clock import utc
from milepost.sources.inputs import load, load_all
from milepost.warehouse.tables import Warehouse

WEEK_START = utc("2025-10-29")


def dashboard_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's latest position and details for the fleet table and map, by region and truck.

    Times are shown in US Eastern time, the time zone that dispatch uses.
    """
    return dashboard.build_fleet_table(
        get_current_positions(*_load_pings_and_details(spark, data_dir), DOWNTOWN)
    )


def dashboard_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracked trucks in total, inside the geofence and outside it.

    These are the dashboard's headline metrics; only each truck's latest ping is used.
    """
    return dashboard.count_trucks_by_geofence_status(
        with_geofence_flag(
            get_latest_pings(load(spark, data_dir, "ping_history")), DOWNTOWN
        )
    )


def dashboard_region_chart(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (5, 10)
) -> DataFrame:
    """Append each window size to the window table in turn, and chart the most recently written size.

    This lets the chart pick up a change of window size without separate configuration.
    """
    pings, details = _load_pings_and_details(spark, data_dir)
    windows = Warehouse.in_scratch(spark).region_windows
    for minutes in sizes:
        windows.append(
            regions.region_windows(pings, details, minutes).withColumn(
                "updated_at", F.current_timestamp()
            )
        )
    return dashboard.build_region_chart(windows.read())


def dashboard_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality tile from the backlog alone.

    A rising reject rate is often the first sign of a bad firmware release.
    """
    return dashboard.compute_expected_quality(
        classify(load(spark, data_dir, "bronze_backlog"))
    )


def latest_region_windows(
    spark: SparkSession, data_dir: str, minutes: int = 5, count: int = 8
) -> DataFrame:
    """Return the latest rows of ping volume by region.

    These give a quick check that every region is still reporting.
    """
    pings, details = _load_pings_and_details(spark, data_dir)
    recent_pings = regions.filter_to_latest_windows(pings, minutes, count)
    return dashboard.get_latest_windows(
        regions.region_windows(recent_pings, details, minutes), count
    )


def geofence_first_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight stored trucks, sorting those inside the geofence first.

    Each row includes the number of trucks with the same geofence flag, to show how many the list omits.
    """
    return dashboard.list_trucks_geofence_first(
        with_geofence_flag(load(spark, data_dir, "position_store"), DOWNTOWN)
    )


def map_points_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of latest positions, stratified by region, for mapping a large fleet.

    A map cannot render a million points. Sample weights allow totals to be recovered from the sample.
    """
    return dashboard.sample_trucks_by_region(
        get_current_positions(*_load_pings_and_details(spark, data_dir), DOWNTOWN)
    )


def region_windows_as_of(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Count pings per window and region, using each truck's region as of the event time.

    Unlike those in the window table, these historical counts do not change when a truck is reassigned.
    """
    tables = load_all(spark, data_dir, "ping_history", "truck_details", "truck_updates")
    return regions.aggregate_region_windows_as_of(*tables, minutes)


def region_volume_anomalies(
    spark: SparkSession, data_dir: str, week_start: datetime = WEEK_START
) -> DataFrame:
    """Classify each region's hourly ping volume over one week as a surge, a drop or normal.

    Hours with no pings are included, since an outage is the most important drop to detect.
    """
    return regions.detect_volume_anomalies(
        *_load_pings_and_details(spark, data_dir), week_start
    )


def fleet_utilisation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up in-use and idle trucks and capacity by depot, by region and overall.

    A listed truck counts as in use if it has at least one ping. Idle capacity shows where there are spare trucks.
    """
    return regions.compute_utilisation(
        *load_all(spark, data_dir, "truck_details", "ping_history")
    )


def _load_pings_and_details(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "ping_history", "truck_details")
