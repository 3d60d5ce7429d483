"""Hand-computed boundary cases at each threshold and just past it, by one microsecond or a small distance."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from milepost.fleet import movement
from milepost.fleet.arrivals import summarize_lateness_by_truck
from milepost.fleet.audits import coverage, reconcile_runs
from milepost.fleet.dashboard import build_region_chart
from milepost.fleet.duty import duty_periods
from milepost.fleet.geofencing import find_box_visits, compute_mileage_by_area
from milepost.fleet.regions import region_windows, aggregate_region_windows_as_of
from milepost.functions.clock import EASTERN
from milepost.streaming.monitors import monitor_lag
from milepost.streaming.sessions import update_sessions
from tests.support import (
    INSIDE,
    NOON,
    OUTSIDE,
    Ping,
    assert_same_rows,
    at_minute,
    collect_sorted,
    create_df,
    listed,
    make_ping,
    make_bronze_row,
)

TIMESTAMP_RESOLUTION_SECONDS = 1e-6
KM_PER_DEGREE = 6371 * math.pi / 180


def at_second(seconds):
    return NOON + timedelta(seconds=seconds)


def make_ping_at_second(truck_id, seconds, position=INSIDE, arrives=0):
    return Ping(
        truck_id, at_second(seconds), *position, "upload.json", at_second(arrives)
    )


@pytest.fixture
def single_steps(spark, monkeypatch):
    """Return a factory that builds pings for one (seconds, km) step per truck. Distance is patched to the latitude
    difference because great-circle distances cannot produce an exact boundary speed such as 5 km/h.
    """
    monkeypatch.setattr(
        movement,
        "distance_km",
        lambda lat1, _lon1, lat2, _lon2: F.col(lat2) - F.col(lat1),
    )

    def build_pings(**steps):
        end_pings = [
            make_ping_at_second(truck_id, seconds, (km, 0))
            for truck_id, (seconds, km) in steps.items()
        ]
        return create_df(
            spark,
            "ping_history",
            [
                *(make_ping_at_second(truck_id, 0, (0, 0)) for truck_id in steps),
                *end_pings,
            ],
        )

    return build_pings


def test_step_counts_as_moving_up_to_600_seconds_and_from_5_to_200_kph(single_steps):
    moving_steps = {"fastest": (90, 5), "longest": (600, 10), "slowest": (360, 0.5)}
    excluded_steps = {
        "too_fast": (90 - TIMESTAMP_RESOLUTION_SECONDS, 5),
        "too_long": (600 + TIMESTAMP_RESOLUTION_SECONDS, 10),
        "too_slow": (360 + TIMESTAMP_RESOLUTION_SECONDS, 0.5),
    }
    daily_rows = collect_sorted(
        movement.summarize_daily_driving(
            single_steps(**moving_steps, **excluded_steps)
        ).drop("event_date", "pings")
    )
    assert daily_rows[:3] == [
        ("fastest", 5, 90, 200),
        ("longest", 10, 600, 60),
        ("slowest", 0.5, 360, 5),
    ]
    assert daily_rows[3:] == [(truck_id, 0, 0, None) for truck_id in excluded_steps]


def test_trip_requires_at_least_one_km(single_steps):
    assert collect_sorted(
        movement.trips(single_steps(enough=(60, 1), short=(60, 0.999999))), "truck_id"
    ) == [("enough",)]


def test_stop_requires_300_seconds_under_5_kph(single_steps):
    stopped_steps = {
        "creeping": (360 + TIMESTAMP_RESOLUTION_SECONDS, 0.5),
        "longest": (600, 0),
        "shortest": (300, 0),
    }
    pings_df = single_steps(
        **stopped_steps,
        brief=(300 - TIMESTAMP_RESOLUTION_SECONDS, 0),
        rolling=(360, 0.5),
        unseen=(600 + TIMESTAMP_RESOLUTION_SECONDS, 0),
    )
    assert collect_sorted(movement.detect_stops(pings_df), "truck_id") == list(
        zip(stopped_steps)
    )


def test_speeding_requires_120_seconds_above_100_and_up_to_200_kph(spark, single_steps):
    speeding_steps = {
        "barely": (180 - TIMESTAMP_RESOLUTION_SECONDS, 5),
        "fastest": (180, 10),
        "shortest": (120, 4),
    }
    pings_df = single_steps(
        **speeding_steps,
        lawful=(180, 5),
        jumping=(180 - TIMESTAMP_RESOLUTION_SECONDS, 10),
        brief=(120 - TIMESTAMP_RESOLUTION_SECONDS, 4),
    )
    assert collect_sorted(
        movement.detect_speeding(pings_df, create_df(spark, "truck_details", [])),
        "truck_id",
    ) == list(zip(speeding_steps))


def test_step_across_midnight_assigns_great_circle_distance_to_later_date(spark):
    pings_df = create_df(
        spark,
        "ping_history",
        [make_ping("A", 715, (41.0, 5)), make_ping("A", 720, (41.1, 5))],
    )
    assert [
        row.km for row in collect_sorted(movement.summarize_daily_driving(pings_df))
    ] == [0, pytest.approx(11.119493)]


def test_visit_includes_geofence_boundary_and_allows_1800_second_gap(spark):
    geofences_df = create_df(
        spark, "geofences", [(1, "Yard", "yard", 41.9, 42.0, -87.7, -87.6, None)]
    )
    pings = [
        make_ping_at_second("A", 0),
        make_ping_at_second("A", 1800, (42.0, -87.7)),
        make_ping_at_second("A", 3600, (42.000001, -87.7)),
    ]
    pings += [
        make_ping_at_second("B", 0),
        make_ping_at_second("B", 1800 + TIMESTAMP_RESOLUTION_SECONDS),
        make_ping_at_second("B", 3600 + 2 * TIMESTAMP_RESOLUTION_SECONDS, OUTSIDE),
    ]
    visits = collect_sorted(
        find_box_visits(create_df(spark, "ping_history", pings), geofences_df),
        "truck_id",
        "pings",
        "left_ts",
    )
    assert visits == [("A", 2, at_second(3600)), ("B", 1, None), ("B", 1, None)]


def test_lag_monitor_alerts_when_over_25_percent_of_pings_lag_over_1800_seconds(
    spark, warehouse
):
    lags_by_run = {
        0: [1800 + TIMESTAMP_RESOLUTION_SECONDS, 1800, 1, 0],
        9000: [1800 + TIMESTAMP_RESOLUTION_SECONDS, 1800, 0],
    }
    pings = [
        make_ping_at_second("A", run_time - lag, arrives=run_time)
        for run_time, lags in lags_by_run.items()
        for lag in lags
    ]
    warehouse.silver.append(create_df(spark, "ping_history", pings))
    assert collect_sorted(
        monitor_lag(warehouse).read(), "pings", "delayed", "alert"
    ) == [(3, 1, True), (4, 1, False)]


def test_session_allows_gap_of_exactly_30_minutes(spark, warehouse):
    warehouse.silver.append(
        create_df(
            spark,
            "ping_history",
            [
                make_ping_at_second("A", seconds)
                for seconds in (0, 1800, 3600 + TIMESTAMP_RESOLUTION_SECONDS)
            ],
        )
    )
    assert [
        session.pings for session in collect_sorted(update_sessions(warehouse).read())
    ] == [2, 1]


def test_24_hour_silence_and_1_hour_lateness_thresholds_are_exclusive(spark):
    pings_df = create_df(
        spark,
        "ping_history",
        [
            make_ping_at_second("A", -86_400),
            make_ping_at_second("B", -86_400 - TIMESTAMP_RESOLUTION_SECONDS),
        ],
    )
    details_df = create_df(spark, "truck_details", [listed("A"), listed("B")])
    assert collect_sorted(coverage(pings_df, details_df), "truck_id", "status") == [
        ("A", "reporting"),
        ("B", "silent"),
    ]

    out_of_order_pings = [
        make_ping_at_second("A", 0),
        make_ping_at_second("A", -5),
        make_ping_at_second("A", -3600, arrives=1),
        make_ping_at_second("A", -3600 - TIMESTAMP_RESOLUTION_SECONDS, arrives=1),
    ]
    assert collect_sorted(
        summarize_lateness_by_truck(
            create_df(spark, "ping_history", out_of_order_pings)
        )
    ) == [("A", 4, 2, 1, 3600 + TIMESTAMP_RESOLUTION_SECONDS)]


def test_dst_end_merges_repeated_hour_into_one_bar_and_has_25_hour_day(either_spark):
    def make_dst_day_ping(hour, minute, lat_offset=0.0):
        return make_ping("A", (hour - 36) * 60 + minute, (41 + lat_offset, -87))

    details_df = create_df(either_spark, "truck_details", [listed("A")])
    updates_df = create_df(either_spark, "truck_updates", [])
    pings_df = create_df(
        either_spark,
        "ping_history",
        [make_dst_day_ping(hour, 30) for hour in (4, 5, 6, 7)],
    )
    chart_df = build_region_chart(
        region_windows(pings_df, details_df, 10).withColumn(
            "updated_at", F.current_timestamp()
        )
    )
    expected_bars = [
        (datetime(2025, 11, 2, hour, 30), count)
        for hour, count in ((0, 1), (1, 2), (2, 1))
    ]
    assert collect_sorted(chart_df, "window_start_et", "pings") == expected_bars

    # In Eastern time, 2 November lasts from 04:00 UTC to 05:00 UTC on the next day.
    midnight_pings = [
        make_dst_day_ping(hour, minute, minute / 100)
        for hour in (4, 29)
        for minute in (-6, 0, 3)
    ]
    driver_hours_df = movement.compute_driver_hours(
        create_df(either_spark, "ping_history", midnight_pings),
        details_df,
        updates_df,
        EASTERN,
    )
    assert [
        (row.local_date.day, row.driving_hours)
        for row in collect_sorted(driver_hours_df)
    ] == [(1, 0.1), (2, 0.15), (3, 0.05)]


def test_region_change_applies_from_its_exact_timestamp(spark):
    update_records = [
        (1, *listed("moved", "South")[:-1], at_second(60)),
        (2, *listed("new", "East")[:-1], at_second(60)),
    ]
    pings = [
        make_ping_at_second(truck_id, seconds)
        for truck_id in ("moved", "new", "same", "unlisted")
        for seconds in (60 - TIMESTAMP_RESOLUTION_SECONDS, 60)
    ]
    windows_df = aggregate_region_windows_as_of(
        create_df(spark, "ping_history", pings),
        create_df(spark, "truck_details", [listed("moved"), listed("same")]),
        create_df(spark, "truck_updates", update_records),
        5,
    )
    expected = [("East", 1, 1), ("North", 3, 2), ("South", 1, 1), ("unknown", 3, 2)]
    assert collect_sorted(windows_df, "region", "pings", "trucks") == expected


def test_run_reconciliation_counts_each_row_once(spark):
    rows = [
        make_bronze_row("new"),
        make_bronze_row("new"),
        make_bronze_row("stored"),
        make_bronze_row("bad", None),
        make_bronze_row(None, run=30),
    ]
    rows += [
        make_bronze_row("new", run=15),
        make_bronze_row("stored", run=15),
        make_bronze_row("stored", run=15),
    ]
    runs_df = reconcile_runs(
        create_df(spark, "bronze_backlog", rows),
        create_df(spark, "ping_history", [make_ping("stored", 0)]),
    )
    assert collect_sorted(runs_df) == [
        (at_minute(0), 1, 4, 1, 1, 1, 1),
        (at_minute(15), 1, 3, 0, 0, 2, 1),
        (at_minute(30), 1, 1, 1, 0, 0, 0),
    ]


def test_duty_period_resets_after_10_hour_rest_and_flags_driving_over_11_hours(spark):
    hour = 3600
    intervals = [
        ("A", 0, 6 * hour),
        ("B", 5 * hour, 8 * hour),
        (
            "A",
            18 * hour - TIMESTAMP_RESOLUTION_SECONDS,
            21 * hour - TIMESTAMP_RESOLUTION_SECONDS,
        ),
    ]
    intervals += [
        (
            "C",
            31 * hour - TIMESTAMP_RESOLUTION_SECONDS,
            42 * hour - TIMESTAMP_RESOLUTION_SECONDS,
        ),
        ("C", 43 * hour, 44 * hour),
    ]
    rows = [
        ("Kim", truck_id, at_second(start), at_second(end))
        for truck_id, start, end in intervals
    ]
    driving_df = create_df(
        spark,
        "driver STRING, truck_id STRING, start_ts TIMESTAMP, end_ts TIMESTAMP",
        rows,
    )
    assert collect_sorted(duty_periods(driving_df)) == [
        (
            "Kim",
            at_second(0),
            at_second(21 * hour - TIMESTAMP_RESOLUTION_SECONDS),
            2,
            11 * hour,
            None,
            None,
        ),
        (
            "Kim",
            at_second(31 * hour - TIMESTAMP_RESOLUTION_SECONDS),
            at_second(44 * hour),
            1,
            12 * hour,
            10 * hour,
            at_second(42 * hour - TIMESTAMP_RESOLUTION_SECONDS),
        ),
    ]


def test_mileage_is_prorated_by_fraction_of_step_inside_area(spark):
    # The polygon is a square whose north side has a notch 1/4 of its width. Each truck moves 1/8 degree due north.
    vertices = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 2), (4, 2), (4, 4), (0, 4)]
    polygon = [{"latitude": y / 64, "longitude": x / 64} for y, x in vertices]
    geofences_df = create_df(
        spark,
        "geofences",
        [(0, "", "zone", 0, 0, 0, 0, polygon), (1, "", "yard", 0, 0, 0, 0, polygon)],
    )
    start_points = {
        "across": (-2, 3),
        "from the border": (0, 3),
        "into the notch": (-3, 1.5),
    }
    start_points |= {"past": (-2, 5), "to it": (-8, 3)}
    pings = [
        make_ping_at_second(truck_id, 400 * n, ((y + 8 * n) / 64, x / 64))
        for truck_id, (y, x) in start_points.items()
        for n in (0, 1)
    ]
    actual = collect_sorted(
        compute_mileage_by_area(
            create_df(spark, "ping_history", pings), geofences_df
        ).drop("event_date")
    )
    expected_fractions = {
        "across": 1 / 2,
        "from the border": 1 / 2,
        "into the notch": 1 / 8,
    }
    assert_same_rows(
        actual,
        [
            (0, truck_id, fraction * KM_PER_DEGREE / 8, fraction * 400)
            for truck_id, fraction in expected_fractions.items()
        ],
    )
