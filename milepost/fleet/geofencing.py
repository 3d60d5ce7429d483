"""Spatial joins between pings and geofences. Fences with identical geometry are matched once and share the result."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import (
    GPS_FIX_COLUMNS,
    IS_MOVING,
    TRUCK_TIMELINE,
    compute_steps,
)
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import seconds_between, utc_date
from milepost.operators.boxes import EDGES, join_boxes
from milepost.operators.clipping import compute_inside_fractions
from milepost.operators.joins import join_lookup
from milepost.operators.polygons import PolygonIndex
from milepost.operators.timeline import (
    Timeline,
    lead_columns,
    lag_columns,
    agg_cumulative,
)
from milepost.sources.scratch import materialize

_BOX_ERROR_EXPR = """
    CASE WHEN exists(array(lat_min, lat_max, lon_min, lon_max), edge -> edge IS NULL OR isnan(edge)) THEN 'missing edge'
         WHEN lat_min >= lat_max THEN 'latitudes not ascending'
         WHEN lon_min >= lon_max THEN 'longitudes not ascending' END
"""
_VALID_POLYGON_CONDITION = "size(outline) >= 3 AND forall(outline, p -> abs(p.latitude) + abs(p.longitude) < double('inf'))"
# Size of one shape-to-fence mapping row: two 64-bit ids plus the row header.
_BYTES_PER_OWNER = 32


def filter_valid_boxes(fences: DataFrame, *kinds: str) -> DataFrame:
    """Return fences with a valid bounding box, optionally restricted to the given kinds."""
    valid_fences = fences.filter(f"{_BOX_ERROR_EXPR} IS NULL")
    return valid_fences.filter(F.col("kind").isin(*kinds)) if kinds else valid_fences


def find_invalid_boxes(fences: DataFrame) -> DataFrame:
    """Return fences with an invalid bounding box and the reason in ``problem``. They match nothing until corrected."""
    checked_fences = fences.selectExpr(
        "fence_id", "fence_name", "kind", *EDGES, f"{_BOX_ERROR_EXPR} AS problem"
    )
    return checked_fences.filter("problem IS NOT NULL")


def aggregate_box_traffic(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Count pings and distinct trucks in each valid fence's bounding box, with the first and last ping timestamps."""

    def aggregate_traffic(boxes: DataFrame) -> DataFrame:
        return (
            join_boxes(pings.select(*PING_COLUMNS), boxes)
            .groupBy("shape_id")
            .agg(
                F.count("*").alias("pings"),
                F.count_distinct("truck_id").alias("trucks"),
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
            )
        )

    valid_fences = filter_valid_boxes(fences)
    fence_traffic = _apply_per_distinct_shape(valid_fences, EDGES, aggregate_traffic)
    return (
        valid_fences.select("fence_id")
        .join(fence_traffic, "fence_id", "left")
        .fillna({"pings": 0, "trucks": 0})
    )


def find_box_visits(
    pings: DataFrame, fences: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Return one row per visit: a run of a truck's consecutive pings inside a valid fence's bounding box.

    ``left_ts`` is the timestamp of the truck's next ping, or null if none follows within ``max_gap_seconds``. Lag and
    lead columns are added before the spatial join, so only the first and last ping of each visit need to be paired.
    """
    ping_counts = pings.selectExpr(*PING_COLUMNS, "1L AS pings")
    track = TRUCK_TIMELINE.annotate(
        ping_counts,
        **lag_columns(*GPS_FIX_COLUMNS),
        **lead_columns(*GPS_FIX_COLUMNS),
        ping_no=agg_cumulative(F.sum, "pings"),
    )

    def is_within_max_gap(prefix: str) -> Column:
        return (
            F.abs(seconds_between("event_ts", f"{prefix}_event_ts")) <= max_gap_seconds
        )

    def is_visit_boundary(prefix: str) -> Column:
        neighbour_in_box = f"{prefix}_latitude BETWEEN lat_min AND lat_max AND {prefix}_longitude BETWEEN lon_min AND lon_max"
        return ~F.coalesce(
            is_within_max_gap(prefix) & F.expr(neighbour_in_box), F.lit(False)
        )

    def build_visits(boxes: DataFrame) -> DataFrame:
        flagged_pings = join_boxes(track, boxes).withColumns(
            {"opens": is_visit_boundary("prev"), "closes": is_visit_boundary("next")}
        )
        measures = {
            "last_inside_ts": F.col("event_ts"),
            "left_ts": F.when(
                F.col("closes") & is_within_max_gap("next"), F.col("next_event_ts")
            ),
            "pings": F.expr("if(closes, ping_no + 1, 0) - if(opens, ping_no, 0)"),
        }
        shape_visits = Timeline(("truck_id", "shape_id"), "event_ts").between_marks(
            flagged_pings.filter("opens OR closes").withColumns(measures),
            {"last_inside_ts": F.max, "left_ts": F.max, "pings": F.sum},
        )
        return shape_visits.withColumnRenamed("event_ts", "entered_ts")

    fence_visits = _apply_per_distinct_shape(
        filter_valid_boxes(fences), EDGES, build_visits
    )
    return fence_visits.withColumn(
        "dwell_seconds", seconds_between("entered_ts", "last_inside_ts")
    )


def aggregate_polygon_traffic(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Count pings and distinct trucks per UTC date inside each fence with a valid polygon."""

    def aggregate_traffic(polygons: DataFrame) -> DataFrame:
        return (
            PolygonIndex(polygons, "shape_id")
            .around(pings.select(*PING_COLUMNS))
            .groupBy("shape_id", utc_date("event_ts").alias("event_date"))
            .agg(
                F.count("*").alias("pings"),
                F.count_distinct("truck_id").alias("trucks"),
            )
        )

    return _apply_per_distinct_shape(
        fences.filter(_VALID_POLYGON_CONDITION), ["outline"], aggregate_traffic
    )


def compute_mileage_by_area(
    pings: DataFrame,
    fences: DataFrame,
    kinds: Sequence[str] = ("territory", "zone"),
    min_km: float = 0.001,
) -> DataFrame:
    """Sum distance and driving time per truck, UTC date and fence of the given kinds, clipping steps to its polygon."""
    endpoint_cols = ["prev_latitude", "prev_longitude", "latitude", "longitude"]
    event_date = utc_date("event_ts").alias("event_date")
    moving_steps = (
        compute_steps(pings)
        .filter(IS_MOVING)
        .select("truck_id", event_date, "km", "seconds", *endpoint_cols)
    )

    def aggregate_mileage(polygons: DataFrame) -> DataFrame:
        return (
            compute_inside_fractions(moving_steps, polygons, "shape_id")
            .groupBy("shape_id", "truck_id", "event_date")
            .agg(
                F.expr("sum(km * share) AS km"),
                F.expr("sum(seconds * share) AS moving_seconds"),
            )
            .filter(F.col("km") >= min_km)
        )

    return _apply_per_distinct_shape(
        fences.filter(_VALID_POLYGON_CONDITION).filter(F.col("kind").isin(*kinds)),
        ["outline"],
        aggregate_mileage,
    )


def with_site(stops: DataFrame, fences: DataFrame) -> DataFrame:
    """Add the lowest ``fence_id`` of the customer sites and yards whose box contains the stop, or null if none does."""
    stops = materialize(stops)
    sites = (
        filter_valid_boxes(fences, "customer", "yard")
        .groupBy(*EDGES)
        .agg(F.min("fence_id").alias("fence_id"))
    )
    matched_stops = (
        join_boxes(stops, sites)
        .groupBy("truck_id", "start_ts")
        .agg(F.min("fence_id").alias("fence_id"))
    )
    return stops.join(matched_stops, ["truck_id", "start_ts"], "left")


def _apply_per_distinct_shape(
    fences: DataFrame,
    shape_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the deduplicated shapes, keyed by ``shape_id``, and join the result back to each fence."""
    shape_counts = materialize(
        fences.groupBy(*shape_cols).agg(
            F.min("fence_id").alias("shape_id"), F.count("*").alias("owners")
        )
    )
    shapes = shape_counts.drop("owners")
    mapping_bytes = (
        _BYTES_PER_OWNER
        * shape_counts.selectExpr("coalesce(sum(owners), 0)").first()[0]
    )
    shape_to_fence = fences.join(shapes, list(shape_cols)).select(
        "shape_id", "fence_id"
    )
    per_shape = transform(shapes)
    per_fence = join_lookup(
        per_shape, shape_to_fence, ["shape_id"], lookup_bytes=mapping_bytes
    )
    return per_fence.select("fence_id", *per_shape.drop("shape_id").columns)
