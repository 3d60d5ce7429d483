"""Point-in-polygon joins, treating degrees as planar coordinates.

Uses ray casting: a point is inside if an eastward ray from it crosses an odd number of edges. Candidates are found by
the polygon's bounding box, which is split into latitude bands and each band into columns. Most edges are crossed from
either all points in a cell or none, so their crossings are precomputed per cell. A point is tested only against the
few remaining edges, and against none if no edge touches its cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.boxes import EDGES, join_boxes
from milepost.operators.joins import TOTAL_BYTES, join_lookup
from milepost.sources.scratch import materialize

# Large polygons match many points and complex ones have many edges, so both are split into more cells.
_CELL_DEGREES = 0.001
_MAX_COLUMNS = 48
_VERTICES_PER_BAND = 2

EDGES_OF_OUTLINE = """
    inline(transform(outline, (corner, n) -> named_struct(
        'y1', corner.latitude,
        'x1', corner.longitude,
        'y2', outline[(n + 1) % size(outline)].latitude,
        'x2', outline[(n + 1) % size(outline)].longitude)))
"""


class PolygonIndex:
    """Spatial index for point-in-polygon tests. Each polygon has a ``key`` and an ``outline`` of vertices."""

    def __init__(self, polygons: DataFrame, key: str):
        with_bounds = (
            polygons.selectExpr(
                key,
                "outline",
                "array_min(outline.latitude) AS lat_min",
                "array_max(outline.latitude) AS lat_max",
                "array_min(outline.longitude) AS lon_min",
                "array_max(outline.longitude) AS lon_max",
            )
            .filter("lat_min < lat_max AND lon_min < lon_max")
            .withColumn(
                "_columns",
                F.expr(
                    f"ceil(least((lon_max - lon_min) / {_CELL_DEGREES}, {_MAX_COLUMNS}))"
                ),
            )
            .withColumn(
                "_bands",
                F.greatest("_columns", F.ceil(F.size("outline") / _VERTICES_PER_BAND)),
            )
        )
        self._key = key
        self._boxes = with_bounds.drop("outline")
        self._bands = _bands(with_bounds, key)
        self._band_bytes = self._bands.selectExpr(TOTAL_BYTES).first()[0]

    def around(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing polygon, with that polygon's key."""
        return self._inside(
            join_boxes(points, self._boxes), [*points.columns, self._key]
        )

    def inside_their_own(self, points: DataFrame) -> DataFrame:
        """Return the points that lie inside the polygon referenced by their key column."""
        in_box = "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
        return self._inside(
            join_lookup(points, self._boxes, [self._key]).filter(in_box), points.columns
        )

    def _inside(self, candidates: DataFrame, columns: list[str]) -> DataFrame:
        y, x = F.col("latitude"), F.col("longitude")
        with_cells = candidates.select(
            *columns, _band_index(y).alias("_band"), _column_index(x).alias("_column")
        )
        base_crossings, edges_to_test = (
            F.get(name, F.col("_column")) for name in ("_counted", "_open")
        )
        return (
            join_lookup(
                with_cells,
                self._bands,
                [self._key, "_band"],
                lookup_bytes=self._band_bytes,
            )
            .filter(
                (base_crossings + _count_ray_crossings(edges_to_test, y, x)) % 2 == 1
            )
            .select(*columns)
        )


def _bands(polygons: DataFrame, key: str) -> DataFrame:
    """Build each band's ``_edges`` and, per cell, edge indexes to test (``_open``) and base crossings (``_counted``)."""
    all_edges = F.sequence(F.lit(0), F.size("_edges") - 1)

    def find_edges_to_test(grid_column: Column) -> Column:
        def needs_test(index: Column) -> Column:
            edge = F.col("_edges")[index]
            return (edge.east >= grid_column) & ((edge.west <= grid_column) | edge.ends)

        is_boundary_cell = F.exists(
            "_edges", lambda edge: grid_column.between(edge.west, edge.east)
        )
        return F.when(is_boundary_cell, F.filter(all_edges, needs_test))

    def count_base_crossings(edges_to_test: Column, grid_column: Column) -> Column:
        y = F.expr("lat_min + (_band + 0.5D) * (lat_max - lat_min) / _bands")
        x = F.col("lon_min") + (grid_column + 0.5) * F.expr(
            "(lon_max - lon_min) / _columns"
        )
        return _count_ray_crossings(all_edges, y, x) - _count_ray_crossings(
            edges_to_test, y, x
        )

    polygon_columns = [key, *EDGES, "_columns", "_bands"]
    endpoint_bands = [_band_index(F.col("y1")), _band_index(F.col("y2"))]
    # The grid columns an edge spans, and whether it ends in the band instead of passing through.
    edge_extent = {
        "west": _column_index(F.least("x1", "x2")),
        "east": _column_index(F.greatest("x1", "x2")),
        "ends": F.col("_band").isin(endpoint_bands),
    }
    return materialize(
        polygons.selectExpr(*polygon_columns, EDGES_OF_OUTLINE)
        .withColumn("_band", F.explode(F.sequence(*endpoint_bands)))
        .withColumns(edge_extent)
        .groupBy(*polygon_columns, "_band")
        .agg(
            F.collect_list(F.struct("y1", "x1", "y2", "x2", *edge_extent)).alias(
                "_edges"
            )
        )
        .withColumn(
            "_open", F.transform(F.sequence(F.lit(0), "_columns"), find_edges_to_test)
        )
        .select(
            key,
            "_band",
            "_edges",
            "_open",
            F.transform("_open", count_base_crossings).alias("_counted"),
        )
    )


def _count_ray_crossings(indexes: Column, y: Column, x: Column) -> Column:
    """Count the ``_edges`` at ``indexes`` crossed by an eastward ray from a point; 0 if ``indexes`` is null."""

    def is_crossed(index: Column) -> Column:
        edge = F.col("_edges")[index]
        intersection_x = edge.x1 + F.try_divide(
            (y - edge.y1) * (edge.x2 - edge.x1), edge.y2 - edge.y1
        )
        return ((edge.y1 > y) != (edge.y2 > y)) & (intersection_x > x)

    return F.zeroifnull(F.array_size(F.filter(indexes, is_crossed)))


def _band_index(latitude: Column) -> Column:
    return _bucket_index(latitude, "lat_min", "lat_max", "_bands")


def _column_index(longitude: Column) -> Column:
    return _bucket_index(longitude, "lon_min", "lon_max", "_columns")


def _bucket_index(value: Column, low: str, high: str, num_buckets: str) -> Column:
    return F.floor(
        F.try_divide(value - F.col(low), F.col(high) - F.col(low)) * F.col(num_buckets)
    ).try_cast("int")
