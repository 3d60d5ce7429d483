"""Exact k-nearest-neighbour search on the globe that is robust to spatial skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geo import AXES, to_cartesian_km, distance_km
from milepost.operators.joins import TOTAL_BYTES, join_lookup
from milepost.operators.ranking import top_n_per_key
from milepost.sources.scratch import materialize

# Each level splits its parent cells into a 4x4 grid; cells at the deepest level are about two metres wide.
_LEVELS = 12
_MAX_START_CELLS = 4
_LEAF_TARGETS = 64
# Allows for floating-point error in the distance bounds.
_TOLERANCE_KM = 1e-6


def find_nearest_neighbours(
    queries: DataFrame,
    query_key: str,
    targets: DataFrame,
    target_key: str,
    count: int,
    within_km: float | None = None,
) -> DataFrame:
    """Return each query point's ``count`` nearest targets, with great-circle ``km`` and a 1-based rank, ``choice``.

    Both sides have a unique key, ``latitude`` and ``longitude``; other target columns are passed through. Ties
    are broken by the smaller target key.

    A fixed search radius would pair every query point in a town with every target in it, and find nothing for a remote
    point. Instead, the targets are indexed in a hierarchical grid that all queries traverse together, one join per
    level. At each level, a query prunes the cells that cannot contain any of its nearest targets.
    """
    target_columns = targets.drop("latitude", "longitude").columns
    # Among targets with identical coordinates, only the first `count` can ever be selected.
    targets = materialize(
        top_n_per_key(targets, ["latitude", "longitude"], [target_key], count).drop(
            "place"
        )
    )
    cells = materialize(_build_spatial_index(targets))
    level_stats = {
        row.level: row
        for row in cells.groupBy("level")
        .agg(
            F.count("*").alias("cells"),
            F.max("targets").alias("fullest"),
            F.expr(TOTAL_BYTES).alias("bytes"),
        )
        .collect()
    }
    leaf_level = min(
        (row.level for row in level_stats.values() if row.fullest <= _LEAF_TARGETS),
        default=max(level_stats, default=0),
    )
    start_level = min(
        leaf_level,
        max(
            (
                row.level
                for row in level_stats.values()
                if row.cells <= _MAX_START_CELLS
            ),
            default=0,
        ),
    )
    start_cells = [
        row.cell
        for row in cells.filter(F.col("level") == start_level).select("cell").collect()
    ]

    frontier = queries.select(query_key, "latitude", "longitude").withColumns(
        to_cartesian_km()
    )
    frontier = frontier.withColumn(
        "parent", F.explode(F.lit(start_cells).cast("array<bigint>"))
    )
    for level in range(start_level + 1, leaf_level + 1):
        children = cells.filter(F.col("level") == level).drop("level")
        candidates = join_lookup(
            frontier, children, ["parent"], lookup_bytes=level_stats[level].bytes
        )
        frontier = _prune_cells(candidates, query_key, count, within_km).select(
            *frontier.columns
        )

    leaf_targets = targets.selectExpr(
        *target_columns,
        "latitude AS target_latitude",
        "longitude AS target_longitude",
        f"{_cell_id_sql(str(leaf_level))} AS parent",
    )
    pairs = join_lookup(frontier, leaf_targets, ["parent"]).select(
        query_key,
        *target_columns,
        distance_km(
            "latitude", "longitude", "target_latitude", "target_longitude"
        ).alias("km"),
    )
    if within_km is not None:
        pairs = pairs.filter(F.col("km") <= within_km)
    return top_n_per_key(
        pairs, [query_key], ["km", target_key], count
    ).withColumnRenamed("place", "choice")


def _cell_id_sql(level: str) -> str:
    """Return a SQL expression for the ID of the cell containing a row at the given level."""
    grid_size = 4**_LEVELS
    y, x = (
        f"shiftright(floor(pmod({degrees}, 360) / 360 * {grid_size}) % {grid_size}, 2 * ({_LEVELS} - ({level})))"
        for degrees in ("latitude + 90", "longitude + 180")
    )
    return f"{y} * {grid_size} + {x}"


def _build_spatial_index(targets: DataFrame) -> DataFrame:
    """Compute the parent, target count and 3D bounding box of the targets for each non-empty cell at each level."""
    bounds = [
        F.expr(f"{bound}({axis}) AS {axis}_{bound}")
        for axis in AXES
        for bound in ("min", "max")
    ]
    return (
        targets.withColumns(to_cartesian_km())
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
        .groupBy(
            "level",
            F.expr(_cell_id_sql("level")).alias("cell"),
            F.expr(_cell_id_sql("level - 1")).alias("parent"),
        )
        .agg(F.count("*").alias("targets"), *bounds)
    )


def _prune_cells(
    candidates: DataFrame, query_key: str, count: int, within_km: float | None
) -> DataFrame:
    """Keep, as the next ``parent``, each cell that overlaps the radius guaranteed to contain ``count`` targets.

    Uses chord distances, which rank points in the same order as great-circle distances.
    """
    min_squared = " + ".join(
        f"pow(greatest({axis}_min - {axis}, {axis} - {axis}_max, 0), 2)"
        for axis in AXES
    )
    max_squared = " + ".join(
        f"pow(greatest({axis} - {axis}_min, {axis}_max - {axis}), 2)" for axis in AXES
    )
    query_window = Window.partitionBy(query_key)
    upper_bound_km = F.min(F.when(F.col("certain") >= count, F.col("most_km"))).over(
        query_window
    )
    return (
        candidates.withColumns(
            {
                "least_km": F.expr(f"sqrt({min_squared})"),
                "most_km": F.expr(f"sqrt({max_squared})"),
            }
        )
        .withColumn("certain", F.sum("targets").over(query_window.orderBy("most_km")))
        .withColumn("reach_km", F.least(upper_bound_km, F.lit(within_km)))
        .filter(f"reach_km IS NULL OR least_km <= reach_km + {_TOLERANCE_KM}")
        .withColumn("parent", F.col("cell"))
    )
