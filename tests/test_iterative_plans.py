"""Compare the iterative plans with brute-force reference implementations on the same tables."""

from collections import Counter
from itertools import groupby
from math import floor

from tests import brute_force
from tests.support import (
    assert_same_rows,
    great_circle_km,
    parametrize_plan,
    run_duckdb_query,
)


def get_cell_transitions(data_dir, cells_per_degree):
    """Yield the (source, target) edge, kilometres and seconds of each moving step between two cells."""
    for step in run_duckdb_query(data_dir, "SELECT * FROM steps WHERE moving"):
        endpoints = (
            (step.from_latitude, step.from_longitude),
            (step.latitude, step.longitude),
        )
        source, target = (
            tuple(floor(degrees * cells_per_degree) for degrees in point)
            for point in endpoints
        )
        if source != target:
            yield (source, target), step.km, step.seconds


def get_daily_tracks(data_dir):
    pings = run_duckdb_query(
        data_dir,
        "SELECT truck_id, event_ts, latitude, longitude FROM pings ORDER BY ALL",
    )
    return [
        list(track)
        for _, track in groupby(
            pings, lambda ping: (ping.truck_id, ping.event_ts.date())
        )
    ]


@parametrize_plan("cell_flow_rank", "awkward", "small", "empty")
def test_cell_flow_rank(rows, data_dir):
    edges = [edge for edge, _, _ in get_cell_transitions(data_dir, 100)]
    arrivals = Counter(target for _, target in edges)
    scores = brute_force.page_rank(Counter(edges), 20)
    assert_same_rows(
        rows, [(*cell, arrivals[cell], score) for cell, score in scores.items()]
    )


@parametrize_plan("travel_time_from_geofence", "awkward", "small", "empty")
def test_travel_time_from_geofence(rows, data_dir):
    km, seconds = Counter(), Counter()
    for edge, step_km, step_seconds in get_cell_transitions(data_dir, 20):
        km[edge] += step_km
        seconds[edge] += step_seconds
    centres = {
        cell: tuple((index + 0.5) / 20 for index in cell)
        for edge in km
        for cell in edge
    }
    costs = {
        edge: great_circle_km(*map(centres.get, edge)) / km[edge] * seconds[edge] / 60
        for edge in km
    }
    origins = [
        cell
        for cell, (y, x) in centres.items()
        if 41.80 <= y <= 41.95 and -87.75 <= x <= -87.55
    ]
    assert_same_rows(
        rows,
        [
            (*cell, minutes)
            for cell, minutes in brute_force.shortest_path_costs(costs, origins).items()
        ],
    )


@parametrize_plan("track_simplify", "awkward", "small", "empty")
def test_track_simplify(rows, data_dir):
    expected = [
        track[index]
        for track in get_daily_tracks(data_dir)
        for index in brute_force.douglas_peucker(
            [(ping.longitude, ping.latitude) for ping in track], 0.001
        )
    ]
    assert_same_rows(rows, expected)


@parametrize_plan("depot_relocation", "awkward", "small", "empty")
def test_depot_relocation(rows, data_dir):
    depots = sorted(
        run_duckdb_query(
            data_dir, "FROM depots WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
        )
    )
    end_of_day_positions = [track[-1][2:] for track in get_daily_tracks(data_dir)]
    clusters = brute_force.k_means(
        end_of_day_positions, [depot[1:] for depot in depots], iterations=10, reach=1
    )
    assert_same_rows(
        rows,
        [
            (depot.depot, *cluster)
            for depot, cluster in zip(depots, clusters, strict=True)
        ],
    )
