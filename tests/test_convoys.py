"""Convoy detection must stay exact in dense areas without comparing every pair of trucks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.fleet import convoys
from milepost.fleet.convoys import ConvoyRule, convoy_days
from milepost.limits import ROWS_PER_GROUP
from milepost.operators.encounters import with_partners
from milepost.operators.tiles import Tiling
from milepost.sources.inputs import load
from milepost.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_sorted,
    create_df,
    make_ping,
    run_duckdb_query,
    write_data_set,
)

YARD = (41.805, -87.705)


@pytest.mark.parametrize("data_set", ["awkward", "small"])
def test_finds_all_convoys_with_minimum_crowd_threshold(spark, data_dir):
    convoys_df = convoy_days(load(spark, data_dir, "ping_history"), ConvoyRule(crowd=1))
    assert_same_rows(
        collect_sorted(convoys_df),
        run_duckdb_query(data_dir, "SELECT * FROM convoy_days"),
    )


def test_dense_cell_counts_toward_convoy_without_materializing_all_pairs(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    def make_departure_pings(trucks, num_cells, latitude_step):
        route = [
            (YARD[0] + n * latitude_step, YARD[1]) for n in range(1, num_cells + 1)
        ]
        return [
            make_ping(truck, 10 + minute, position)
            for truck in trucks
            for minute, position in enumerate(route)
        ]

    monkeypatch.setattr(convoys, "materialize", materialize_spy)
    pings = [make_ping(f"T{n}", 0, YARD) for n in range(500)]
    pings += make_departure_pings(["T1", "T2"], 4, 0.02) + make_departure_pings(
        ["T3", "T4"], 3, -0.02
    )
    assert collect_sorted(
        convoy_days(create_df(spark, "ping_history", pings)),
        "truck_a",
        "truck_b",
        "cells",
    ) == [("T1", "T2", 5)]
    assert max(row_counts) <= len(pings)


def test_results_are_exact_when_every_cell_is_dense(spark, tmp_path):
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set(ROWS_PER_GROUP, 200)
    pings = [
        make_ping(
            f"T{truck}",
            10 * cell + rng.random(),
            (YARD[0] + cell / 50 + rng.uniform(0, 0.004), YARD[1]),
        )
        for truck in range(90)
        for cell in range(8)
    ]
    expected = run_duckdb_query(
        write_data_set(tmp_path, ping_history=pings), "SELECT * FROM convoy_days"
    )
    assert_same_rows(
        collect_sorted(convoy_days(create_df(session, "ping_history", pings))), expected
    )
    assert 500 < len(expected) < 90 * 89 / 2


def test_tiled_join_splits_skewed_key_across_partitions_without_duplicates(
    strained_spark,
):
    left_df, right_df = (
        strained_spark.range(70).selectExpr(f"id AS {side}", "greatest(id, 59) AS slot")
        for side in "ab"
    )
    pairs = (
        Tiling.of(left_df, right_df, "slot")
        .join(left_df, right_df)
        .select("a", "b", F.spark_partition_id())
        .collect()
    )
    assert len(pairs) == len({pair[:2] for pair in pairs}) == 60 * 60 + 10
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 4
    )


@pytest.fixture
def scratch_rows(monkeypatch):
    """Record the row count of each scratch table that convoy detection materializes."""
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(convoys, "materialize", materialize_spy)
    return row_counts


def make_unrelated_truck_pings():
    """Build pings for 30 trucks on separate routes that spend two hours in each of six cells."""
    return [
        make_ping(f"S{n}", 4 * step, (40 + step / 3000, -87 + n / 50))
        for n in range(30)
        for step in range(1, 180)
    ]


def make_parallel_truck_pings(*trucks):
    """Build pings for trucks crossing five cells 150 metres apart, so only adjacent trucks are in range."""
    longitudes = {truck: YARD[1] + 0.0018 * n for n, truck in enumerate(trucks)}
    return [
        make_ping(truck, cell, (YARD[0] + cell / 50, longitude))
        for truck, longitude in longitudes.items()
        for cell in range(5)
    ]


def test_pings_are_shuffled_about_once_and_not_materialized(
    spark, scratch_rows, monkeypatch
):
    shuffled_counts = []
    original_gather = Tiling.gather
    monkeypatch.setattr(
        Tiling,
        "gather",
        lambda tiling, df: shuffled_counts.append(df.count())
        or original_gather(tiling, df),
    )
    pings = make_unrelated_truck_pings() + make_parallel_truck_pings("A", "B")
    assert collect_sorted(
        convoy_days(create_df(spark, "ping_history", pings)),
        "truck_a",
        "truck_b",
        "cells",
    ) == [("A", "B", 5)]
    assert sum(scratch_rows) < len(pings) / 10
    assert len(pings) <= sum(shuffled_counts) < 1.5 * len(pings)


def test_box_lists_each_nearby_partner_once_across_arrow_batches(spark):
    rng = random.Random(2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    lower_bounds = [[rng.randrange(-40, 40) for _ in "xyt"] for _ in range(300)]
    rows = [
        (n, n % 20, n % 3, n % 7 > 0, low, [v + rng.randrange(12) for v in low])
        for n, low in enumerate(lower_bounds)
    ]
    boxes_df = create_df(
        session,
        "n INT, owner INT, tile LONG, seeks BOOLEAN, low ARRAY<LONG>, high ARRAY<LONG>",
        rows,
    )
    owner_hashes = dict(boxes_df.selectExpr("owner", "hash(owner)").collect())
    expected = set()
    for n, owner, tile, is_probe, low, high in rows:
        for _, other_owner, other_tile, _, other_low, other_high in rows:
            dx, dy, dt = (
                max(0, low[axis] - other_high[axis], other_low[axis] - high[axis])
                for axis in range(3)
            )
            if (
                is_probe
                and tile == other_tile
                and owner < other_owner
                and dx * dx + dy * dy <= 100
                and dt <= 5
            ):
                expected.add((n, owner_hashes[other_owner]))
    partners_df = with_partners(boxes_df.repartition(2, "tile"), "owner", ["n"], 10, 5)
    assert expected and collect_sorted(
        partners_df.selectExpr("n", "explode(partners)")
    ) == sorted(expected)


def test_finds_convoy_group_without_materializing_unrelated_pings(spark, scratch_rows):
    pings = make_unrelated_truck_pings() + make_parallel_truck_pings("A", "B", "C")
    groups_df = convoys.find_convoy_groups(
        convoy_days(create_df(spark, "ping_history", pings))
    )
    assert collect_sorted(groups_df) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
    ]
    assert sum(scratch_rows) < len(pings) / 10


def test_trucks_parked_together_are_paired_once_per_period(spark, monkeypatch):
    partner_counts = []

    def with_partners_spy(*args):
        partners_df = with_partners(*args)
        partner_counts.append(partners_df.selectExpr("sum(size(partners))").first()[0])
        return partners_df

    monkeypatch.setattr(convoys, "with_partners", with_partners_spy)
    parked_pings = [
        make_ping(f"P{n}", 2 * step, (40.005, -86.005))
        for n in range(20)
        for step in range(15)
    ]
    groups_df = convoys.find_convoy_groups(
        convoy_days(
            create_df(
                spark,
                "ping_history",
                parked_pings + make_parallel_truck_pings("A", "B"),
            )
        )
    )
    assert collect_sorted(groups_df) == [("A", "A", 2, 1), ("B", "A", 2, 1)]
    # A 30-minute stop overlaps at most two periods.
    assert sum(partner_counts) <= 2 * (20 * 19 / 2) + 5


def test_results_are_exact_with_high_frequency_tracker_on_either_side_of_pair(
    spark, tmp_path
):
    def make_route_pings(truck, minutes):
        return [
            make_ping(truck, minute, (YARD[0] + minute // 20 / 50, YARD[1]))
            for minute in minutes
        ]

    pings = (
        make_route_pings("A", range(0, 120, 7))
        + make_route_pings("B", [step / 12 for step in range(1440)])
        + make_route_pings("C", range(0, 120, 3))
    )
    expected = run_duckdb_query(
        write_data_set(tmp_path, ping_history=pings), "SELECT * FROM convoy_days"
    )
    assert_same_rows(
        collect_sorted(convoy_days(create_df(spark, "ping_history", pings))), expected
    )
    assert len(expected) == 3


def test_gather_scales_partition_count_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.milepost.rowsPerTask", 100)
    df = session.range(3000).selectExpr("id", "id AS area")
    partition_ids = (
        Tiling.among(df, "area").gather(df).select(F.spark_partition_id()).collect()
    )
    assert len(partition_ids) == 3000 and max(Counter(partition_ids).values()) < 150


def test_finds_partners_across_time_bucket_boundaries(spark):
    def make_pair_pings(n):
        route = [(YARD[0] + cell / 50, YARD[1] + n / 50) for cell in range(5)]
        start_minutes = {f"A{n}": n / 6, f"B{n}": n / 6 + (0.49 if n % 2 else -0.49)}
        return [
            make_ping(truck, start + cell / 600, route[cell])
            for truck, start in start_minutes.items()
            for cell in range(5)
        ]

    convoys_df = convoy_days(
        create_df(
            spark,
            "ping_history",
            [row for n in range(360) for row in make_pair_pings(n)],
        )
    )
    assert collect_sorted(convoys_df, "truck_a", "truck_b", "cells") == sorted(
        (f"A{n}", f"B{n}", 5) for n in range(360)
    )
