"""Spatial join of points to the bounding boxes that contain them, implemented as an equi-join on grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import TOTAL_BYTES, join_lookup

EDGES = ("lat_min", "lat_max", "lon_min", "lon_max")

# Grid resolutions in cells per degree, finest first. The coarsest fits a box covering the whole globe.
_GRIDS = (128, 8, 1 / 2, 1 / 32)
_MAX_CELLS_PER_SIDE = 16


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per point (``latitude``, ``longitude``) and box (``EDGES``, inclusive) that contains it.

    Boxes range from a loading bay to a whole territory, so no single cell size suits them all. Each box is indexed
    in the finest grid in which it covers a bounded number of cells, and each point probes one cell in every grid
    in use. Every matching pair is therefore returned exactly once.
    """
    index = _build_grid_index(boxes)
    grids, index_bytes = index.selectExpr(
        "array_sort(collect_set(_grid))", TOTAL_BYTES
    ).first()
    cells = [
        _cell_id_sql(
            str(grid),
            f"floor(latitude * {_GRIDS[grid]}D)",
            f"floor(longitude * {_GRIDS[grid]}D)",
        )
        for grid in grids or [0]
    ]
    probes = points.withColumn("_cell", F.explode(F.array(*map(F.expr, cells))))
    return (
        join_lookup(probes, index.drop("_grid"), ["_cell"], lookup_bytes=index_bytes)
        .filter(
            "latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max"
        )
        .drop("_cell")
    )


def _build_grid_index(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per cell that it intersects in its assigned grid."""
    south, north, west, east = (
        f"greatest(least({edge}, {limit}), -{limit})"
        for edge, limit in zip(EDGES, (90, 90, 180, 180), strict=True)
    )
    extent = f"greatest({north} - {south}, {east} - {west})"
    scales = f"array({', '.join(f'{scale}D' for scale in _GRIDS)})"
    return (
        boxes.withColumn(
            "_grid",
            F.expr(
                f"size(filter({scales}, scale -> {extent} * scale > {_MAX_CELLS_PER_SIDE}))"
            ),
        )
        .withColumn("_scale", F.expr(f"{scales}[_grid]"))
        .withColumn(
            "_y",
            F.expr(
                f"explode(sequence(floor({south} * _scale), floor({north} * _scale)))"
            ),
        )
        .withColumn(
            "_x",
            F.expr(
                f"explode(sequence(floor({west} * _scale), floor({east} * _scale)))"
            ),
        )
        .select(
            *boxes.columns,
            "_grid",
            F.expr(_cell_id_sql("_grid", "_y", "_x")).alias("_cell"),
        )
    )


def _cell_id_sql(grid: str, y: str, x: str) -> str:
    """Return SQL for a cell id that is unique across grids; a single integer is the cheapest join key."""
    return f"({y} * {360 * _GRIDS[0] + 1} + {x}) * {len(_GRIDS)} + {grid}"
