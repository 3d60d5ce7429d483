"""Test physical plan properties whose regressions would otherwise only show up on large tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.operators.merge import upsert
from milepost.plans import audits, dashboard, movement, places
from milepost.sources.folders import write_partitions
from milepost.sources.inputs import load
from milepost.streaming.runner import Stream
from milepost.streaming.silver import possible_copies, update_silver
from milepost.warehouse.hours import MAX_RANGES, Hours
from milepost.warehouse.tables import Warehouse, delete_stored
from tests.support import (
    at_minute,
    collect_sorted,
    create_df,
    make_ping,
    make_bronze_row,
)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_latest_positions_use_partial_aggregation_without_sort(
    spark, data_dirs, explained
):
    plan = explained(dashboard.dashboard_counters(spark, data_dirs["small"]))
    assert "partial_max_by" in plan
    assert "Sort" not in plan and "_source_file" not in plan


def test_quarantine_counts_prune_rescued_data_column(spark, data_dirs, explained):
    assert "_rescued_data" not in explained(
        audits.quarantine_by_reason(spark, data_dirs["small"])
    )


def test_time_range_filter_is_pushed_down(spark, data_dirs, explained):
    plan = explained(dashboard.region_volume_anomalies(spark, data_dirs["small"]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts", plan
    )


def test_trip_segments_shuffle_once_each_for_summaries_pings_and_partial_trips(
    spark, data_dirs, explained
):
    plan = explained(movement.trip_segments(spark, data_dirs["small"]))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [
        ["truck_id"],
        ["truck_id", "_slice"],
        ["truck_id", "_slice"],
    ]


def test_region_sample_applies_partial_limit_before_shuffle(
    spark, data_dirs, explained
):
    assert "row_number(), 500, Partial" in explained(
        dashboard.map_points_sample(spark, data_dirs["small"])
    )


@pytest.mark.parametrize(
    "spatial",
    [places.geofence_traffic, places.nearest_depot],
    ids=lambda plan: plan.__name__,
)
def test_spatial_joins_use_equi_joins(spark, data_dirs, explained, spatial):
    assert not re.search(
        "Cartesian|NestedLoop", explained(spatial(spark, data_dirs["small"]))
    )


def test_upsert_into_empty_table_skips_join(spark, warehouse, data_dirs, explained):
    details = load(spark, data_dirs["small"], "truck_details")
    assert "Join" not in explained(
        upsert(warehouse.details.read(), details, ["truck_id"])
    )


def test_silver_scan_is_pruned_to_affected_hours(spark, warehouse, explained):
    minutes = (-1, 0, 59, 60, 1440, 2880, 2890)
    warehouse.silver.append(
        create_df(spark, "ping_history", [make_ping("A", minute) for minute in minutes])
    )
    hours = Hours.of(
        create_df(
            spark,
            "ping_history",
            [make_ping("A", 0), make_ping("A", 130), make_ping("A", 2880)],
        ),
        "event_ts",
    )
    affected_df = hours.read(warehouse.silver, "event_ts")
    assert collect_sorted(affected_df, "event_ts") == [
        (at_minute(0),),
        (at_minute(59),),
        (at_minute(2880),),
    ]
    assert not any("2025-11-04" in file for file in affected_df.inputFiles())
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts", explained(affected_df)
    )


def test_single_date_batch_is_written_by_multiple_tasks_sorted_by_truck(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    warehouse = Warehouse(session, f"{tmp_path}/tables", f"{tmp_path}/checkpoints")
    rows = [
        make_bronze_row(f"T{n}", event_ts=str(at_minute(minute)))
        for minute in range(10)
        for n in range(1400)
    ]
    rows += [
        make_bronze_row("flooding", event_ts=str(at_minute(n / 60)))
        for n in range(7000)
    ]
    warehouse.bronze.append(create_df(session, "bronze_backlog", rows))
    update_silver(warehouse)
    assert len(warehouse.silver.partitions()) == 1
    truck_ids_by_file = [
        pq.ParquetFile(file).read()["truck_id"].to_pylist()
        for file in warehouse.silver.read().inputFiles()
    ]
    assert len(truck_ids_by_file) > 3
    assert all(truck_ids == sorted(truck_ids) for truck_ids in truck_ids_by_file)
    files_per_truck = Counter(
        truck_id for truck_ids in truck_ids_by_file for truck_id in set(truck_ids)
    )
    assert files_per_truck.pop("flooding") > 2 >= max(files_per_truck.values())


def test_merge_pushes_down_time_range_per_date(spark, warehouse, explained):
    pings = create_df(
        spark, "ping_history", [make_ping("A", minute) for minute in (0, 10, 2880)]
    )
    warehouse.silver.append(pings)
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", explained(possible_copies(warehouse.silver, pings)[1])
    )
    assert re.findall(r"2025-11-(\d\d.\d\d:\d\d)", pushed_filters) == [
        "03 12:00",
        "03 12:10",
        "05 12:00",
        "05 12:00",
    ]


def test_hour_filter_caps_range_count_for_outlier_timestamps(spark, warehouse):
    event_ts = F.timestamp_seconds(F.col("id") * 3_000_000_000 - 70_000_000_000).alias(
        "event_ts"
    )
    pings = (
        spark.range(120)
        .select(event_ts)
        .selectExpr("*", "'A' AS truck_id", "0D AS latitude", "0D AS longitude")
    )
    warehouse.silver.append(pings.filter("year(event_ts) > 1900"))
    hours = Hours.of(pings, "event_ts")
    assert (
        len(hours.ranges) == MAX_RANGES
        and pings.filter(hours.hold("event_ts")).count() == 120
    )
    assert set(hours.dates) == set(warehouse.silver.partition_sizes(pings))
    assert (
        hours.read(warehouse.silver, "event_ts").count()
        == warehouse.silver.read().count()
    )


@pytest.mark.parametrize(
    ("job", "scans", "shuffles", "parses"),
    [
        (audits.ingest_run_reconciliation, 3, 5, 1),
        (audits.duplicate_conflicts, 3, 4, 2),
    ],
    ids=["reconciliation", "conflicts"],
)
def test_audit_has_no_redundant_scans_shuffles_or_parses(
    strained_spark, data_dirs, explained, job, scans, shuffles, parses
):
    operator_counts = Counter(
        re.findall(
            r"^\(\d+\) (\w+)",
            explained(job(strained_spark, data_dirs["small"])),
            re.MULTILINE,
        )
    )
    assert (
        operator_counts["Scan"],
        operator_counts["Exchange"],
        operator_counts["Generate"],
    ) == (scans, shuffles, parses)


def test_delete_preserves_sort_order_without_shuffle(
    spark, warehouse, explained, monkeypatch
):
    silver, plans = warehouse.silver, []
    silver.append(
        create_df(
            spark, "ping_history", [make_ping(truck_id, 0) for truck_id in "DBCA"]
        )
    )

    def capture_plan_and_write(df, path, *args):
        if path == silver.path:
            plans.append(explained(df))
        write_partitions(df, path, *args)

    monkeypatch.setattr(
        "milepost.sources.table.write_partitions", capture_plan_and_write
    )
    assert delete_stored(silver, F.col("truck_id") == "B") == 1
    assert len(plans) == 1 and not re.search("Exchange|Sort", plans[0])
    assert [row.truck_id for row in silver.read().collect()] == ["A", "C", "D"]


def test_stream_skips_rewritten_directories_without_per_row_regex(
    spark, warehouse, explained
):
    silver = warehouse.silver
    checkpoint = warehouse.checkpoint("reader")
    consumed_rows = []

    def drain_stream():
        Stream.of(
            silver,
            checkpoint,
            lambda batch_df, _: consumed_rows.extend(collect_sorted(batch_df)),
            "truck_id",
        ).drain()

    silver.append(
        create_df(spark, "ping_history", [make_ping("A", 0), make_ping("B", 0)])
    )
    drain_stream()
    delete_stored(silver, F.col("truck_id") == "B")
    silver.append(create_df(spark, "ping_history", [make_ping("C", 0)]))
    assert "regexp" not in explained(silver.stream(checkpoint))
    drain_stream()
    assert consumed_rows == [("A",), ("B",), ("C",)]
