"""Nearest-depot and nearest-truck lookups, and depot location optimization."""

from pyspark.sql import DataFrame

from milepost.fleet.geofencing import filter_valid_boxes
from milepost.fleet.trucks import with_details
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import utc_date
from milepost.functions.geo import distance_km, has_position
from milepost.operators.joins import join_lookup
from milepost.operators.kmeans import refine_centres
from milepost.operators.nearest import find_nearest_neighbours
from milepost.operators.ranking import last_per_key
from milepost.sources.scratch import materialize


def find_nearest_depots(
    positions: DataFrame, details: DataFrame, depots: DataFrame
) -> DataFrame:
    """Return each truck's nearest depot, with no distance limit, and the distance to its home depot."""
    positions = materialize(positions.select("truck_id", "latitude", "longitude"))
    valid_depots = depots.filter(has_position())
    nearest_depots = find_nearest_neighbours(
        positions, "truck_id", valid_depots, "depot", count=1
    )
    home_depots = valid_depots.selectExpr(
        "depot AS home_depot",
        "latitude AS home_latitude",
        "longitude AS home_longitude",
    )
    return (
        join_lookup(
            with_details(positions, details, "home_depot"),
            home_depots,
            ["home_depot"],
            "left",
        )
        .withColumn(
            "home_km",
            distance_km("latitude", "longitude", "home_latitude", "home_longitude"),
        )
        .join(nearest_depots, "truck_id", "left")
        .selectExpr(
            "truck_id",
            "depot AS nearest_depot",
            "km AS nearest_km",
            "home_depot",
            "home_km",
        )
    )


def find_nearest_trucks_for_sites(
    positions: DataFrame,
    details: DataFrame,
    fences: DataFrame,
    min_capacity_lbs: int = 20_000,
    max_candidates: int = 3,
    within_km: float = 25,
) -> DataFrame:
    """Return the trucks nearest each customer site's centre that meet the capacity and distance limits."""
    sites = filter_valid_boxes(fences, "customer").selectExpr(
        "fence_id",
        "(lat_min + lat_max) / 2 AS latitude",
        "(lon_min + lon_max) / 2 AS longitude",
    )
    eligible_trucks = details.filter(details.capacity_lbs >= min_capacity_lbs)
    eligible_positions = positions.select(*PING_COLUMNS).join(
        eligible_trucks, "truck_id", "left_semi"
    )
    candidates = find_nearest_neighbours(
        sites.filter(has_position()),
        "fence_id",
        eligible_positions,
        "truck_id",
        max_candidates,
        within_km,
    )
    return candidates.select("fence_id", "choice", "truck_id", "km", "event_ts")


def optimize_depot_locations(
    pings: DataFrame,
    depots: DataFrame,
    iterations: int = 10,
    max_distance_degrees: float = 1,
) -> DataFrame:
    """Refine depot locations by running k-means on each truck's last position per UTC date."""
    dated_pings = pings.select(*PING_COLUMNS, utc_date("event_ts").alias("event_date"))
    end_of_day_positions = last_per_key(
        dated_pings, ["truck_id", "event_date"], "event_ts"
    )
    return refine_centres(
        end_of_day_positions,
        depots.filter(has_position()),
        "depot",
        iterations,
        max_distance_degrees,
    )
