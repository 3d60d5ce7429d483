"""Geospatial analytics over the ping history: geofences, depots, convoys and grid cells."""

import logging

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet import cells, convoys, dispatch, geofencing
from milepost.fleet.positions import DOWNTOWN, get_latest_pings
from milepost.sources.inputs import load, load_all
from milepost.sources.table import TableLayout
from milepost.warehouse.layouts import identity_partition
from milepost.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

INVALID_FENCES = TableLayout("""
    fence_id BIGINT NOT NULL, fence_name STRING, kind STRING,
    lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE, problem STRING NOT NULL
    """)
DENSITY_TILES = TableLayout(
    "cells_per_degree INT, cell_y INT, cell_x INT, pings BIGINT, trucks BIGINT, last_ts TIMESTAMP",
    partition_by={"layer": identity_partition("cells_per_degree")},
)


def geofence_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per valid geofence bounding box. Write invalid boxes to a separate table and log its path.

    Geofences may overlap, and a ping counts in each one that contains it. Geofences with no traffic are retained, as
    they may be misplaced.
    """
    pings, geofences = load_all(spark, data_dir, "ping_history", "geofences")
    invalid_table = Warehouse.in_scratch(spark).table(
        "invalid_geofences", INVALID_FENCES
    )
    invalid_table.replace(geofencing.find_invalid_boxes(geofences))
    if invalid_count := invalid_table.read().count():
        log.warning(
            "%d geofences have an invalid box; they are listed in %s",
            invalid_count,
            invalid_table.path,
        )
    return geofencing.aggregate_box_traffic(pings, geofences)


def invalid_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geofences whose bounding box cannot match any ping, with the reason.

    These would otherwise be indistinguishable from sites that no truck visits.
    """
    return geofencing.find_invalid_boxes(load(spark, data_dir, "geofences"))


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry, exit and dwell time of each truck's geofence visits.

    Visits provide evidence of deliveries and waiting time. A 30-minute gap between pings ends a visit.
    """
    return geofencing.find_box_visits(
        *load_all(spark, data_dir, "ping_history", "geofences")
    )


def polygon_geofence_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic inside polygon geofences.

    A polygon excludes nearby roads that a bounding box around the same site would include.
    """
    return geofencing.aggregate_polygon_traffic(
        *load_all(spark, data_dir, "ping_history", "geofences")
    )


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot nearest to each truck's latest position, and the distance to its home depot.

    A truck far from its home depot but close to another can be serviced or parked there.
    """
    pings, details, depots = load_all(
        spark, data_dir, "ping_history", "truck_details", "depots"
    )
    return dispatch.find_nearest_depots(get_latest_pings(pings), details, depots)


def nearest_trucks_for_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest large trucks within 25 km of each customer site.

    These are candidates rather than assignments, so one truck may appear for multiple sites.
    """
    pings, details, geofences = load_all(
        spark, data_dir, "ping_history", "truck_details", "geofences"
    )
    return dispatch.find_nearest_trucks_for_sites(
        get_latest_pings(pings), details, geofences
    )


def depot_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a location for each depot based on the trucks' end-of-day positions.

    The k-means centroids are initialized at the current depots, so each suggestion maps to an existing depot.
    """
    return dispatch.optimize_depot_locations(
        *load_all(spark, data_dir, "ping_history", "depots")
    )


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trucks that travelled together, per day.

    A pair must be co-located in at least five grid cells, which excludes trucks that only share a yard.
    """
    return convoys.convoy_days(load(spark, data_dir, "ping_history"))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trucks that travel together, directly or transitively, into connected components.

    A group is identified by its smallest truck id. It should be scheduled, and moved between depots, as a unit.
    """
    return convoys.find_convoy_groups(
        convoys.convoy_days(load(spark, data_dir, "ping_history"))
    )


def density_tiles(
    spark: SparkSession,
    data_dir: str,
    resolutions: tuple[int, ...] = (1, 10, 100, 1000),
) -> DataFrame:
    """Write one heat map layer per resolution (in cells per degree) and return all layers.

    Both trucks and pings are counted, so a single over-reporting tracker does not make a location look busy.
    """
    tiles_table = Warehouse.in_scratch(spark).table("density_tiles", DENSITY_TILES)
    tiles_table.replace(
        cells.compute_density(load(spark, data_dir, "ping_history"), resolutions)
    )
    return tiles_table.read()


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into candidates for new geofences.

    A cell (about 200 metres wide) is dense if it has at least twenty pings from at least two trucks.
    """
    return cells.find_hotspots(load(spark, data_dir, "ping_history"))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each grid cell in the fleet's movements.

    The score is PageRank over cell-to-cell transitions. High scores show where a closure would be most disruptive.
    """
    return cells.compute_cell_pagerank(load(spark, data_dir, "ping_history"))


def travel_time_from_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving time from the geofence to every cell reachable through observed transitions.

    This uses observed cell-to-cell speeds, so no road network is required.
    """
    return cells.compute_travel_minutes(load(spark, data_dir, "ping_history"), DOWNTOWN)
