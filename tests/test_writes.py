"""Tests that writes do not make a task buffer all of its rows, regardless of the SparkSession passed in."""

import pytest
from pyspark.sql import DataFrameWriter

from milepost.plans.catalog import PLANS
from milepost.warehouse.tables import Warehouse
from tests.support import (
    at_minute,
    collect_sorted,
    create_df,
    make_ping,
    make_bronze_row,
    write_data_set,
)

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NUM_DATES = 20


@pytest.fixture
def plain_spark(spark):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_KEY)
    return session


@pytest.fixture
def open_files(plain_spark, monkeypatch):
    """Record the concurrent file writer limit for each partitioned write by the session or its streams.

    The limit is the number of partition directories a task can write to without sorting.
    """
    writer_limits = []
    original_save = DataFrameWriter.save
    plain_spark.conf.set("writes.recorded", "true")

    def spy_save(writer, *args, **options):
        if options.get("partitionBy") and writer._spark.conf.get(
            "writes.recorded", None
        ):
            writer_limits.append(int(writer._spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return writer_limits


@pytest.fixture
def fleet(spark, tmp_path):
    # The malformed latitude is synthetic test data.
    backlog = [
        make_bronze_row("A"),
        make_bronze_row("B"),
        make_bronze_row("C", latitude="41,9"),
    ]
    history = [make_ping("A", -1440 * day) for day in range(NUM_DATES)]
    return write_data_set(tmp_path, ping_history=history, bronze_backlog=backlog)


def test_quarantine_repair_avoids_partition_sort_and_restores_session_config(
    plain_spark, open_files, fleet
):
    assert collect_sorted(PLANS["quarantine_repair"](plain_spark, fleet)) == [
        ("C", at_minute(0), 41.9, -87.6, 1, False)
    ]
    assert min(open_files) > NUM_DATES
    assert plain_spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_append_respects_configured_writer_limit_and_writes_all_partitions(
    plain_spark, open_files
):
    plain_spark.conf.set(MAX_FILE_WRITERS_KEY, 2)
    silver = Warehouse.in_scratch(plain_spark).silver
    pings_df = create_df(
        plain_spark,
        "ping_history",
        [make_ping(truck_id, 1440 * day) for truck_id in "AB" for day in range(5)],
    )
    silver.append(pings_df.coalesce(1), arrange=False)
    assert open_files == [2] and plain_spark.conf.get(MAX_FILE_WRITERS_KEY) == "2"
    assert (len(silver.partitions()), silver.read().count()) == (5, 10)


def test_renamed_stream_replay_avoids_partition_sort(plain_spark, open_files, fleet):
    counts = collect_sorted(PLANS["silver_replay_renamed_stream"](plain_spark, fleet))
    assert counts == [
        ("silver", 3, 1, 1, 1, NUM_DATES + 1, 1),
        ("silver_replay", 3, 1, 0, 2, NUM_DATES + 1, 2),
    ]
    assert min(open_files) > NUM_DATES


def test_merge_from_bronze_avoids_partition_sort(plain_spark, open_files, fleet):
    assert collect_sorted(
        PLANS["silver_validate_merge"](plain_spark, fleet), "truck_id", "event_ts"
    ) == [("B", at_minute(0))]
    assert min(open_files) > NUM_DATES
