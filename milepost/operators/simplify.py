"""Exact Douglas-Peucker simplification of lines of any length."""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.limits import rows_per_group
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

# Pickle the NumPy helpers below by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sections are passed to Python in hash buckets. Several buckets per task reduce skew from uneven hashing.
_BUCKETS_PER_TASK = 8
# A section's ID is the position of its first point, except for a line's first section, which uses this sentinel.
_FIRST_SECTION = -(2**63)
# Each split adds a join to the points' query plan, until they are materialized again.
_SPLITS_PER_WRITE = 4

_POINT = "struct(position, x, y)"
_PROJECTION_FRACTION = (
    "coalesce(try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy), 0)"
)
_SEGMENT_DISTANCE = "hypot(x - x1 - along * dx, y - y1 - along * dy)"
_HALVES = "array(struct(section, first, cut AS last), struct(cut.position AS section, cut AS first, last))"
# The split point belongs to both halves. A long section that needs no split keeps only its endpoints.
_NEW_SECTIONS = """
    CASE WHEN position = cut.position THEN array(section, cut.position)
         WHEN position > cut.position THEN array(cut.position)
         WHEN first IS NULL OR position < cut.position OR position IN (first.position, last.position)
         THEN array(section) END
"""


def simplify_lines(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the points of each simplified line. A point has ``keys``, a unique integer ``position``, ``x`` and ``y``.

    The algorithm splits a line at its farthest point and processes the halves independently. Lines too long for one
    task are first split in Spark; all sections that fit are then simplified in memory, in batches.
    """
    section_keys = [*keys, "section"]
    points_per_task = rows_per_group(points.sparkSession)
    points = points.select(
        *keys, "position", "x", "y", F.lit(_FIRST_SECTION).alias("section")
    )
    num_tasks = max(
        points.count() // points_per_task,
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def simplify_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values([*section_keys, "position"])
        is_endpoint = ~bucket.duplicated(
            section_keys, keep="first"
        ) | ~bucket.duplicated(section_keys, keep="last")
        return bucket[
            _douglas_peucker_mask(
                bucket.x.to_numpy(),
                bucket.y.to_numpy(),
                is_endpoint.to_numpy(),
                tolerance,
            )
        ]

    return (
        reduce(
            DataFrame.unionByName,
            _split_long_sections(points, section_keys, tolerance, points_per_task),
        )
        .groupBy(
            F.pmod(F.xxhash64(*section_keys), F.lit(num_tasks * _BUCKETS_PER_TASK))
        )
        .applyInPandas(simplify_bucket, points.schema)
        .where("position != section")
        .drop("section")
    )


def _split_long_sections(
    points: DataFrame, section_keys: list[str], tolerance: float, limit: int
) -> Iterator[DataFrame]:
    """Split sections until none has more than ``limit`` points.

    Each pass scans the points once and writes one row per section. Points still to split are materialized periodically.
    """
    endpoints = [F.expr(f"min({_POINT}) AS first"), F.expr(f"max({_POINT}) AS last")]
    chords = materialize(
        points.groupBy(*section_keys)
        .agg(F.count("*").alias("size"), *endpoints)
        .where(f"size > {limit}")
    )
    for level in count():
        if chords.isEmpty():
            break
        if level % _SPLITS_PER_WRITE == 0:
            with_chords = join_lookup(points, chords, section_keys, "left")
            yield with_chords.where("first IS NULL").select(*points.columns)
            points = materialize(
                with_chords.where("first IS NOT NULL").select(*points.columns)
            )
        splits = materialize(
            _find_split_points(
                join_lookup(points, chords, section_keys),
                section_keys,
                tolerance,
                limit,
            )
        )
        reassigned = join_lookup(points, splits, section_keys, "left").withColumn(
            "section", F.explode(F.expr(_NEW_SECTIONS))
        )
        points = reassigned.select(*points.columns)
        chords = splits.where("cut IS NOT NULL").select(
            *section_keys[:-1], F.inline(F.expr(_HALVES))
        )
    yield points


def _find_split_points(
    points: DataFrame, section_keys: list[str], tolerance: float, limit: int
) -> DataFrame:
    """Return the endpoints and split point (``cut``, null if none) of each section with more than ``limit`` points."""
    return (
        points.selectExpr(
            "*",
            "first.x AS x1",
            "first.y AS y1",
            "last.x - first.x AS dx",
            "last.y - first.y AS dy",
        )
        .withColumn("along", F.expr(f"greatest(0, least(1, {_PROJECTION_FRACTION}))"))
        .groupBy(*section_keys, "first", "last")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                f"min(struct(-{_SEGMENT_DISTANCE} AS nearness, {_POINT} AS point)) AS farthest"
            ),
        )
        .where(f"size > {limit}")
        .selectExpr(
            *section_keys,
            "first",
            "last",
            f"if(-farthest.nearness > {tolerance}D, farthest.point, NULL) AS cut",
        )
    )


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated sections. Each pass splits all segments out of tolerance."""
    mask = is_endpoint.copy()
    pending = np.flatnonzero(~mask)
    while pending.size:
        kept_indexes = np.flatnonzero(mask)
        next_kept = np.searchsorted(kept_indexes, pending)
        distances = _segment_distances(
            x, y, pending, kept_indexes[next_kept - 1], kept_indexes[next_kept]
        )
        is_segment_start = np.diff(next_kept, prepend=-1) != 0
        starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distances = np.maximum.reduceat(distances, starts)
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances[segment_ids], pending, mask.size),
            starts,
        )
        mask[farthest[max_distances > tolerance]] = True
        pending = pending[(max_distances[segment_ids] > tolerance) & ~mask[pending]]
    return mask


def _segment_distances(
    x: np.ndarray, y: np.ndarray, point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each ``point``'s distance to the segment from ``start`` to ``end``; all three are index arrays."""
    dx = x[end] - x[start]
    dy = y[end] - y[start]
    px = x[point] - x[start]
    py = y[point] - y[start]
    length_sq = dx * dx + dy * dy
    fraction = np.divide(
        px * dx + py * dy, length_sq, out=np.zeros_like(length_sq), where=length_sq > 0
    ).clip(0, 1)
    return np.hypot(px - fraction * dx, py - fraction * dy)
