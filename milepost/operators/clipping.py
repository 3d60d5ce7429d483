"""Compute the fraction of each line segment inside each polygon, treating degrees as planar coordinates.

A segment that crosses no polygon edge is inside if its midpoint is. The few that do cross are split at the
intersections, and each piece is classified by its midpoint. This avoids testing points on a boundary, unless the
segment runs along it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.boxes import join_boxes
from milepost.operators.polygons import EDGES_OF_OUTLINE, PolygonIndex
from milepost.sources.scratch import materialize

# Long segments are first split into equal subsegments, so each edge only needs to search this radius for midpoints.
_SEARCH_RADIUS_DEGREES = 0.01


def compute_inside_fractions(
    segments: DataFrame, polygons: DataFrame, key: str
) -> DataFrame:
    """Return rows whose ``share`` sums, per segment and polygon ``key``, to the segment's fraction inside the polygon.

    A segment runs from ``prev_latitude`` and ``prev_longitude`` to ``latitude`` and ``longitude``; its other columns
    are passed through. Negative shares cancel the initial midpoint estimate for subsegments that cross an edge.
    """
    passthrough_columns = segments.drop(
        "prev_latitude", "prev_longitude", "latitude", "longitude"
    ).columns
    extent = "greatest(abs(latitude - prev_latitude), abs(longitude - prev_longitude))"
    # Both spatial joins below read this table. Store whole segments: resplitting is cheaper than reading subsegments.
    # The id distinguishes duplicate segments, and subsegments of the same segment have distinct midpoints.
    materialized = materialize(
        segments.withColumn("_id", F.monotonically_increasing_id())
    )
    subsegments = (
        materialized.withColumn(
            "_parts", F.expr(f"floor({extent} / {2 * _SEARCH_RADIUS_DEGREES}) + 1")
        )
        .selectExpr(
            "*",
            "(latitude - prev_latitude) / _parts AS dy",
            "(longitude - prev_longitude) / _parts AS dx",
        )
        .withColumn("_part", F.expr("explode(sequence(0, _parts - 1))"))
        .selectExpr(
            *passthrough_columns,
            "prev_latitude + (_part + 0.5D) * dy AS latitude",
            "prev_longitude + (_part + 0.5D) * dx AS longitude",
            "dy",
            "dx",
            "1 / _parts AS share",
            "_id",
        )
    )
    index = PolygonIndex(polygons, key)
    output_columns = [*passthrough_columns, key, "share"]
    corrections = index.inside_their_own(_split_at_edges(subsegments, polygons, key))
    return (
        index.around(subsegments.drop("dy", "dx", "_id"))
        .select(*output_columns)
        .union(corrections.select(*output_columns))
    )


def _split_at_edges(subsegments: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """For each subsegment crossing a polygon edge, return its pieces' midpoints, plus its own with a negative share."""
    padding = 1.001 * _SEARCH_RADIUS_DEGREES
    edges = polygons.selectExpr(key, EDGES_OF_OUTLINE).selectExpr(
        "*",
        f"least(y1, y2) - {padding} AS lat_min",
        f"greatest(y1, y2) + {padding} AS lat_max",
        f"least(x1, x2) - {padding} AS lon_min",
        f"greatest(x1, x2) + {padding} AS lon_max",
    )
    # Offsets along a subsegment run from -1/2 to 1/2. Extra splits are harmless, so edges that only touch it count too.
    sides = [
        f"sign(dx * (y{end} - latitude) - dy * (x{end} - longitude))" for end in (1, 2)
    ]
    offset = "try_divide((x1 - longitude) * (y2 - y1) - (y1 - latitude) * (x2 - x1), dx * (y2 - y1) - dy * (x2 - x1))"
    # The last piece wraps from the subsegment's end back to its start, producing the negative share.
    pieces = "inline(transform(cuts, (cut, n) -> struct(cut AS opens, cuts[(n + 1) % size(cuts)] AS closes)))"
    return (
        join_boxes(subsegments, edges)
        .filter(f"{' * '.join(sides)} <= 0 AND abs({offset}) < 0.5")
        .groupBy(*subsegments.columns, key)
        .agg(
            F.expr(
                f"array_sort(concat(array(-0.5D, 0.5D), collect_set({offset}))) AS cuts"
            )
        )
        .selectExpr("* EXCEPT (cuts)", pieces)
        .withColumns(
            {
                "latitude": F.expr("latitude + dy * (opens + closes) / 2"),
                "longitude": F.expr("longitude + dx * (opens + closes) / 2"),
                "share": F.expr("share * (closes - opens)"),
            }
        )
    )
