"""k-means from given initial centres, for when there are too many centres to compare each point with all of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import TOTAL_BYTES, join_lookup
from milepost.operators.ranking import first_per_key
from milepost.sources.scratch import cached, materialize

_POSITION = ("latitude", "longitude")


def refine_centres(
    points: DataFrame, centres: DataFrame, key: str, iterations: int, radius: float
) -> DataFrame:
    """Move each centre to the mean of its points, ``iterations`` times, treating degrees as planar coordinates.

    Each point is assigned to the nearest centre within ``radius``, if any, with ties broken by the smallest ``key``.
    It is therefore compared only with centres in its own and adjacent grid cells. A centre with no points stays fixed.
    The result has ``key``, ``latitude``, ``longitude`` and the number of ``points`` assigned in the last iteration.
    """
    locations = materialize(
        points.groupBy(*_POSITION).agg(F.count("*").alias("points"))
    ).selectExpr(
        "*",
        f"floor(latitude / {radius}) AS y",
        f"floor(longitude / {radius}) AS x",
        "hash(latitude, longitude) AS spot",
    )
    centres = centres.selectExpr(key, *_POSITION, "0L AS points")
    # The centres move, but their count and keys don't change, so one size estimate covers all iterations.
    centre_bytes = (
        _explode_to_neighbour_cells(centres, key, radius)
        .selectExpr(TOTAL_BYTES)
        .first()[0]
    )
    squared_distance = (
        "pow(latitude - centre_latitude, 2) + pow(longitude - centre_longitude, 2)"
    )
    # Each centre is included with weight 0, so its current position is used only when its cluster is empty.
    means = [
        F.expr(
            f"coalesce(try_divide(sum({axis} * points), sum(points)), max({axis})) AS {axis}"
        )
        for axis in _POSITION
    ]
    # Partition the points by `spot` once, so only centres and partial sums are shuffled in each iteration.
    with cached(locations.repartition("spot")) as locations:
        for _ in range(iterations):
            candidates = (
                join_lookup(
                    locations,
                    _explode_to_neighbour_cells(centres, key, radius),
                    ["y", "x"],
                    lookup_bytes=centre_bytes,
                )
                .selectExpr(
                    "spot", *_POSITION, "points", key, f"{squared_distance} AS squared"
                )
                .filter(F.col("squared") <= radius * radius)
            )
            assigned = first_per_key(
                candidates, ["spot", *_POSITION, "points"], ["squared", key]
            ).drop("spot", "squared")
            weighted = assigned.unionByName(centres.withColumn("points", F.lit(0)))
            centres = materialize(
                weighted.groupBy(key).agg(*means, F.sum("points").alias("points"))
            )
    return centres


def _explode_to_neighbour_cells(
    centres: DataFrame, key: str, radius: float
) -> DataFrame:
    """Replicate each centre to its own grid cell and the eight adjacent cells."""
    return (
        centres.selectExpr(
            key, "latitude AS centre_latitude", "longitude AS centre_longitude"
        )
        .selectExpr(
            "*",
            f"explode(transform(array(-1, 0, 1), step -> floor(centre_latitude / {radius}) + step)) AS y",
        )
        .selectExpr(
            "*",
            f"explode(transform(array(-1, 0, 1), step -> floor(centre_longitude / {radius}) + step)) AS x",
        )
    )
