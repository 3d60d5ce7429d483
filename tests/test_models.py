"""Models are evaluated on held-out data, which must not leak into training."""

import math
import statistics
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.fleet.movement import trips
from milepost.fleet.positions import DOWNTOWN
from milepost.models.geofence_arrival import build_arrival_examples, fit_arrival_model
from milepost.models.trip_duration import DurationModel
from milepost.models.unusual_trips import score_trips
from milepost.models.usage_segments import WeakSegmentsWarning, with_segment
from milepost.operators.joins import join_lookup
from milepost.sources.inputs import load, load_all
from milepost.sources.scratch import materialize
from tests.support import at_minute, collect_sorted, create_df, listed, make_ping

LAST_DAY = datetime(2025, 11, 4)
YARD, SITE = (41.80, -87.70), (41.90, -87.60)


def make_trip_pings(truck, start_minute, waypoints, pings_per_leg=10):
    """Build pings for one trip, interpolated between waypoints at one-minute intervals."""
    route = np.concatenate(
        [
            np.linspace(a, b, pings_per_leg, endpoint=False)
            for a, b in pairwise(waypoints)
        ]
    )
    return [
        make_ping(truck, start_minute + n, tuple(position))
        for n, position in enumerate([*route.tolist(), waypoints[-1]])
    ]


@pytest.fixture
def awkward(spark, data_dirs):
    return lambda *table_names: load_all(spark, data_dirs["awkward"], *table_names)


def test_embargo_excludes_latest_examples_from_training(spark):
    examples_df = build_arrival_examples(
        create_df(
            spark, "ping_history", make_trip_pings("A", 0, [(41.6, -87.7), YARD], 20)
        ),
        DOWNTOWN,
    )
    examples_df = examples_df.union(examples_df.withColumn("arrived", F.lit(False)))
    cutoff = at_minute(25).replace(tzinfo=UTC)
    assert [
        len(fit_arrival_model(examples_df, cutoff, embargo).stages)
        for embargo in (1800, 0)
    ] == [1, 2]


def test_duration_model_predicts_multi_week_trips(spark):
    endpoint_schema = "start_latitude DOUBLE, start_longitude DOUBLE, end_latitude DOUBLE, end_longitude DOUBLE"
    rows = [
        ("A", at_minute(n), at_minute(n + (20 + n / 10) * 1440), *YARD, 30 + n, 0)
        for n in range(8)
    ]
    trips_df = create_df(
        spark,
        f"truck_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, {endpoint_schema}",
        rows,
    )
    predictions_df = DurationModel.fit(
        trips_df, create_df(spark, "truck_details", [])
    ).predict(trips_df)
    assert all(
        19 < trip.predicted_seconds / 86_400 < 22 for trip in predictions_df.collect()
    )


def test_warns_when_segments_explain_too_little_variance(spark):
    features = np.random.default_rng(1).normal(10, 2, (300, 4))
    rows = [
        (math.exp(log_pings), days, math.exp(log_cells), night_share)
        for log_pings, days, log_cells, night_share in features.tolist()
    ]
    usage_df = create_df(
        spark,
        "pings DOUBLE, active_days DOUBLE, cells DOUBLE, night_share DOUBLE",
        rows,
    )
    with pytest.warns(WeakSegmentsWarning):
        with_segment(usage_df, attempts=1)


def test_detour_and_night_trip_have_highest_anomaly_scores(spark):
    normal_pings = [
        ping
        for truck in "ABC"
        for day in range(6)
        for ping in make_trip_pings(truck, day * 1440 + day, [YARD, SITE], 20)
    ]
    detour_pings = make_trip_pings("A", 6 * 1440, [YARD, (41.7, -87.4), SITE], 35)
    night_pings = make_trip_pings("B", 6.5 * 1440, [YARD, SITE], 20)
    details_df = create_df(spark, "truck_details", [listed(truck) for truck in "ABC"])
    scores_df = score_trips(
        create_df(spark, "ping_history", normal_pings + detour_pings + night_pings),
        details_df,
    )
    *normal_trips, second_trip, top_trip = sorted(
        collect_sorted(scores_df), key=lambda trip: trip.score
    )
    assert {
        (trip.truck_id, trip.stands_out_in) for trip in (top_trip, second_trip)
    } == {("A", "path"), ("B", "timing")}
    assert second_trip.score > 4 * max(trip.score for trip in normal_trips)


def test_rare_stop_location_has_highest_anomaly_score(spark):
    def make_trip_with_stop(day, destination):
        trip_pings = make_trip_pings("A", day * 1440, [YARD, destination], 20)
        return trip_pings + [make_ping("A", day * 1440 + 25, destination)]

    destinations = [SITE, (41.90, -87.80)] * 20 + [(41.92, -87.70)]
    pings = [
        ping
        for day, destination in enumerate(destinations)
        for ping in make_trip_with_stop(day, destination)
    ]
    scores_df = score_trips(
        create_df(spark, "ping_history", pings), create_df(spark, "truck_details", [])
    )
    top_trip = max(collect_sorted(scores_df), key=lambda trip: trip.score)
    assert (top_trip.start_ts, top_trip.stands_out_in) == (at_minute(40 * 1440), "stop")
