"""Merges must scale to a larger backlog or history by adding tasks while keeping rows per task bounded."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.limits import ROWS_PER_GROUP, ROWS_PER_TASK
from milepost.plans.catalog import PLANS
from milepost.streaming import silver
from milepost.warehouse.tables import Warehouse
from tests.support import (
    INSIDE,
    OUTSIDE,
    at_minute,
    collect_sorted,
    create_df,
    make_ping,
    make_bronze_row,
    write_data_set,
)

SHARE = 100


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, SHARE)
    session.conf.set(ROWS_PER_GROUP, SHARE)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def fullest_tasks(small_tasks, monkeypatch):
    """Record the largest partition size (existing keys plus incoming pings) for each merge in the session."""
    max_partition_sizes = []
    original_absent_from = silver.absent_from

    def absent_from_spy(existing_df, incoming_df, keys):
        if existing_df.sparkSession is small_tasks:
            partition_ids = [
                row
                for df in (existing_df, incoming_df)
                for row in df.select(F.spark_partition_id()).collect()
            ]
            max_partition_sizes.append(max(Counter(partition_ids).values()))
        return original_absent_from(existing_df, incoming_df, keys)

    monkeypatch.setattr(silver, "absent_from", absent_from_spy)
    return max_partition_sizes


@pytest.fixture
def fleet(spark, tmp_path):
    """Write a backlog of pings from 1,500 trucks (500 already in the history), plus 100 duplicates and one invalid row."""
    backlog = [make_bronze_row(f"T{n % 1500}") for n in range(1600)] + [
        make_bronze_row(None)
    ]
    history = [make_ping(f"T{n}", 0) for n in range(1000, 2000)]
    return write_data_set(tmp_path, ping_history=history, bronze_backlog=backlog)


def test_replay_bounds_partition_size_for_incoming_and_existing_pings(
    small_tasks, fullest_tasks, fleet
):
    counts = collect_sorted(PLANS["silver_replay_renamed_stream"](small_tasks, fleet))
    assert counts == [
        ("silver", 1601, 1, 1000, 600, 2000, 1),
        ("silver_replay", 1601, 1, 0, 1600, 2000, 2),
    ]
    assert len(fullest_tasks) == 2 and max(fullest_tasks) < 2 * SHARE


def test_skewed_key_is_deduplicated_before_repartitioning(small_tasks, monkeypatch):
    shuffled_counts = []
    original_spread = silver.spread

    def spread_spy(df, *args):
        if df.sparkSession is small_tasks:
            shuffled_counts.append(df.count())
        return original_spread(df, *args)

    monkeypatch.setattr(silver, "spread", spread_spy)
    pings = [make_ping("stuck", 0, OUTSIDE, arrives=2 + n) for n in range(500)] + [
        make_ping("stuck", 0, arrives=1),
        make_ping("A", 0),
    ]
    table = Warehouse.in_scratch(small_tasks).silver
    silver.insert_new_pings(table, create_df(small_tasks, "ping_history", pings))
    stored_rows = collect_sorted(
        table.read(), "truck_id", "latitude", "longitude", "_ingested_at"
    )
    assert stored_rows == [
        ("A", *INSIDE, at_minute(0)),
        ("stuck", *INSIDE, at_minute(1)),
    ]
    assert shuffled_counts == [2, 0]


def test_large_merge_scans_existing_keys_once(small_tasks, monkeypatch):
    rows_read = small_tasks.sparkContext.accumulator(0)
    original_possible_copies = silver.possible_copies
    count_rows_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def possible_copies_spy(*args):
        dates, existing_df = original_possible_copies(*args)
        return dates, (
            existing_df.filter(count_rows_udf())
            if existing_df.sparkSession is small_tasks
            else existing_df
        )

    monkeypatch.setattr(silver, "possible_copies", possible_copies_spy)
    table = Warehouse.in_scratch(small_tasks).silver
    table.append(
        create_df(
            small_tasks, "ping_history", [make_ping(f"T{n}", 0) for n in range(200)]
        )
    )
    silver.insert_new_pings(
        table,
        create_df(
            small_tasks,
            "ping_history",
            [make_ping(f"T{n % 250}", 0) for n in range(300)],
        ),
    )
    assert collect_sorted(table.read(), "truck_id") == sorted(
        (f"T{n}",) for n in range(250)
    )
    assert rows_read.value == 200


def test_small_batch_for_large_date_partition_is_not_repartitioned(
    small_tasks, monkeypatch
):
    sessions, original_spread = [], silver.spread

    def spread_spy(df, *args):
        sessions.append(df.sparkSession)
        return original_spread(df, *args)

    monkeypatch.setattr(silver, "spread", spread_spy)
    table = Warehouse.in_scratch(small_tasks).silver
    table.append(
        create_df(
            small_tasks, "ping_history", [make_ping(f"T{n}", 0) for n in range(500)]
        )
    )
    silver.insert_new_pings(
        table,
        create_df(
            small_tasks, "ping_history", [make_ping("T0", 0), make_ping("new", 0)]
        ),
    )
    assert small_tasks not in sessions and table.read().count() == 501


def test_merge_writes_new_pings_with_bounded_rows_per_file(small_tasks, fleet):
    inserted_df = PLANS["silver_validate_merge"](small_tasks, fleet)
    assert collect_sorted(inserted_df) == sorted(
        (f"T{n}", at_minute(0), 41.9, -87.6, "upload-0.json", at_minute(0))
        for n in range(1000)
    )
    assert (
        max(Counter(inserted_df.select(F.input_file_name()).collect()).values())
        < 2 * SHARE
    )
