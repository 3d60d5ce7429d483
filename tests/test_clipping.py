"""Tests that segments are materialized unsplit and that long, duplicate and degenerate segments are fully counted."""

import pytest
from pyspark.sql import functions as F

from milepost.fleet.geofencing import compute_mileage_by_area
from milepost.operators import clipping
from tests.support import assert_same_rows, collect_sorted, create_df, make_ping

SEGMENT_SCHEMA = "name STRING, prev_latitude DOUBLE, prev_longitude DOUBLE, latitude DOUBLE, longitude DOUBLE"
POLYGON_SCHEMA = "shape INT, outline ARRAY<STRUCT<latitude: DOUBLE, longitude: DOUBLE>>"
SQUARE = [{"latitude": y, "longitude": x} for y, x in [(0, 0), (1, 0), (1, 1), (0, 1)]]


def compute_shares_in_square(spark, segments):
    fractions_df = clipping.compute_inside_fractions(
        create_df(spark, SEGMENT_SCHEMA, segments),
        create_df(spark, POLYGON_SCHEMA, [(1, SQUARE)]),
        "shape",
    )
    return collect_sorted(fractions_df.groupBy("name").agg(F.sum("share")))


def test_long_segment_is_materialized_as_one_row(spark, monkeypatch):
    session = spark.newSession()
    row_counts = []
    original_materialize = clipping.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        if df.sparkSession is session:
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(clipping, "materialize", materialize_spy)
    assert compute_shares_in_square(session, [("across", -0.5, 0.5, 1.5, 0.5)]) == [
        ("across", pytest.approx(0.5))
    ]
    assert row_counts == [1]


def test_counts_duplicate_segments_and_skips_segments_with_null_endpoints(spark):
    segments = [("twice", -0.1, 0.5, 0.3, 0.5)] * 2 + [
        (None, 0.5, 0.995, 0.5, 1.005),
        ("point", 0.5, 0.5, 0.5, 0.5),
    ]
    segments += [
        ("no start", None, None, 0.5, 0.5),
        ("half a start", 0.4, None, 0.5, 0.5),
        ("outside", 2, 2, 3, 3),
    ]
    assert_same_rows(
        compute_shares_in_square(spark, segments),
        [("twice", 1.5), (None, 0.5), ("point", 1.0)],
    )
    assert compute_shares_in_square(spark, []) == []


def test_attributes_mileage_to_all_geofences_sharing_a_polygon_including_duplicates(
    spark,
):
    polygons = [(1, SQUARE), (2, SQUARE), (2, SQUARE), (3, None), (4, [])]
    geofences_df = create_df(
        spark,
        "geofences",
        [
            (fence_id, None, "zone", 0, 0, 0, 0, polygon)
            for fence_id, polygon in polygons
        ],
    )
    pings_df = create_df(
        spark,
        "ping_history",
        [make_ping(None, 0, (-0.05, 0.5)), make_ping(None, 8, (0.05, 0.5))] * 2,
    )
    actual = collect_sorted(
        compute_mileage_by_area(pings_df, geofences_df),
        "fence_id",
        "truck_id",
        "moving_seconds",
    )
    assert_same_rows(actual, [(fence_id, None, 240.0) for fence_id in (1, 2, 2)])
