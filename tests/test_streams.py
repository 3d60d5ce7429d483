"""Test that stream output is unaffected by batch boundaries and failures."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from milepost.cli import MONITORS
from milepost.fleet.positions import DOWNTOWN
from milepost.fleet.regions import region_windows
from milepost.limits import ROWS_PER_BATCH
from milepost.plans.staging import interrupted
from milepost.sources.replay import split_by_arrival_time
from milepost.sources.table import Table
from milepost.streaming.bus import BUS_QUARANTINE, ingest_bus
from milepost.streaming.closed_windows import publish_closed_windows
from milepost.streaming.positions import update_positions
from milepost.streaming.recovery import update_recoveries
from milepost.streaming.region_windows import recompute_windows, update_region_windows
from milepost.streaming.sessions import update_sessions
from milepost.streaming.silence import update_silence_alerts
from milepost.streaming.silver import insert_new_pings, possible_copies, update_silver
from milepost.warehouse.tables import Warehouse
from milepost.warehouse.upkeep import repair_quarantine
from tests.support import (
    INSIDE,
    OUTSIDE,
    at_minute,
    collect_sorted,
    create_df,
    listed,
    make_ping,
    make_bronze_row,
    list_data_files,
)

MINUTES_PER_DAY = 24 * 60


def positions_of(warehouse, box):
    update_positions(warehouse, box)
    return warehouse.positions


def windows_of(warehouse, _):
    update_region_windows(warehouse, 7)
    return warehouse.region_windows


STREAMS = MONITORS | {"positions": positions_of, "windows": windows_of}


def append_to_silver(warehouse, *pings):
    warehouse.silver.append(create_df(warehouse.spark, "ping_history", pings))


def replace_truck_details(warehouse, *trucks):
    warehouse.details.replace(create_df(warehouse.spark, "truck_details", trucks))


class FailingTable(Table):
    """Table that raises after its first write of each batch, interrupting a stream between consecutive writes."""

    # Shared across instances because a restarted stream creates new table objects.
    failed = set()

    def append(self, df, batch=None, **options):
        super().append(df, batch, **options)
        self._fail_once(batch)

    def replace(self, df, partitions=None, batch=None):
        super().replace(df, partitions, batch)
        self._fail_once(batch)

    def _fail_once(self, batch):
        if batch and (self.path, batch) not in self.failed:
            self.failed.add((self.path, batch))
            raise OSError("the machine went away")


class FailingWarehouse(Warehouse):
    def table(self, name, layout):
        return FailingTable(self.spark, f"{self.tables}/{name}", layout)


def retry_until_success(func, *args):
    for _ in range(12):
        try:
            return func(*args)
        except StreamingQueryException as exc:
            if "the machine went away" not in str(exc):
                raise
    raise AssertionError("the stream makes no progress")


@pytest.fixture(scope="module")
def played(spark):
    """Yield output futures for two replays per stream: one batch without failures, and three with injected failures."""
    rng = random.Random(3)
    pings = [
        make_ping(
            truck_id,
            minute,
            rng.choice([INSIDE, OUTSIDE]),
            minute // 15 * 15 + rng.choice([15, 15, 15, 90, 400]),
        )
        for truck_id in ("A", "B", "")
        for start in (0, 700, rng.randrange(900, 1300))
        for minute in rng.sample(range(start, start + 60), 9)
    ]
    bronze_rows = [
        (
            ping.truck_id,
            str(ping.latitude) if n % 4 else None,
            "0",
            str(ping.event_ts),
            None,
            *ping[4:],
        )
        for n, ping in enumerate(pings)
    ]

    def replay_stream(name, warehouse_cls, num_batches):
        warehouse = warehouse_cls.in_scratch(spark)
        replace_truck_details(warehouse, listed("A"))
        from_bronze = name in ("rejects", "recoveries")
        source_df = (
            create_df(spark, "bronze_backlog", bronze_rows)
            if from_bronze
            else create_df(spark, "ping_history", pings)
        )
        for batch_df in split_by_arrival_time(source_df, num_batches):
            (warehouse.bronze if from_bronze else warehouse.silver).append(batch_df)
            if from_bronze:
                retry_until_success(update_silver, warehouse)
            table = retry_until_success(STREAMS[name], warehouse, DOWNTOWN)
        return collect_sorted(table.read().drop("updated_at"))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: [
                pool.submit(replay_stream, name, Warehouse, 1),
                pool.submit(replay_stream, name, FailingWarehouse, 3),
            ]
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_and_failures(played, name):
    baseline, with_failures = (future.result() for future in played[name])
    assert baseline
    assert with_failures == baseline


@pytest.mark.parametrize("minutes", [7, 5 * MINUTES_PER_DAY])
def test_new_window_size_is_backfilled_without_scanning_batch(
    spark, warehouse, minutes
):
    # The midnight ping's window starts on a date with no pings, and one timestamp is off by years.
    append_to_silver(
        warehouse,
        make_ping("A", MINUTES_PER_DAY // 2),
        make_ping("A", MINUTES_PER_DAY // 2),
        make_ping("", MINUTES_PER_DAY),
        make_ping("B", -7000 * MINUTES_PER_DAY),
    )
    replace_truck_details(warehouse, listed("A"), listed("B", region=None))
    unreadable_df = spark.range(1).selectExpr(
        "timestamp(raise_error('the batch was read')) AS event_ts"
    )
    recompute_windows(warehouse, unreadable_df, minutes)
    expected_df = region_windows(
        warehouse.silver.read(), warehouse.details.read(), minutes
    )
    actual = collect_sorted(warehouse.region_windows.read(), *expected_df.columns)
    assert actual == collect_sorted(expected_df)
    assert any(
        window.window_start < at_minute(MINUTES_PER_DAY // 2) < window.window_end
        for window in actual
    )


def test_merge_scans_only_existing_pings_near_incoming_ones(spark, warehouse):
    append_to_silver(
        warehouse,
        make_ping("A", 0),
        make_ping("A", 300),
        make_ping("B", 0),
        make_ping("A", MINUTES_PER_DAY),
    )
    incoming_df = create_df(
        spark, "ping_history", [make_ping("A", 0, OUTSIDE), make_ping("A", 1)]
    )
    dates, candidates_df = possible_copies(warehouse.silver, incoming_df)
    assert (dates, collect_sorted(candidates_df)) == (
        ["2025-11-03"],
        [("A", at_minute(0))],
    )
    assert all("event_date=2025-11-03" in file for file in candidates_df.inputFiles())

    for _ in range(2):
        insert_new_pings(warehouse.silver, incoming_df)
    assert (
        collect_sorted(warehouse.silver.read(), "latitude", "longitude") == [INSIDE] * 5
    )


def test_position_updates_only_for_strictly_newer_ping(warehouse):
    replace_truck_details(warehouse, listed("late"), listed("moving"))
    append_to_silver(warehouse, make_ping("late", 5), make_ping("moving", 5))
    late_before, moving_before = collect_sorted(
        positions_of(warehouse, DOWNTOWN).read()
    )

    replace_truck_details(warehouse, listed("late", "South"), listed("moving", "South"))
    append_to_silver(
        warehouse, make_ping("late", 4, OUTSIDE), make_ping("moving", 6, OUTSIDE)
    )
    late_after, moving_after = collect_sorted(positions_of(warehouse, DOWNTOWN).read())
    assert late_after == late_before
    assert (moving_after.event_ts, moving_after.region, moving_after.in_geofence) == (
        at_minute(6),
        "South",
        False,
    )
    assert moving_after.updated_at > moving_before.updated_at


def test_region_change_recomputes_exactly_the_affected_range(warehouse):
    replace_truck_details(warehouse, listed("A"))
    append_to_silver(
        warehouse,
        *(
            make_ping("A", minute)
            for minute in (
                -5,
                0,
                MINUTES_PER_DAY,
                2 * MINUTES_PER_DAY,
                2 * MINUTES_PER_DAY + 5,
            )
        ),
    )
    update_region_windows(warehouse, 5)
    replace_truck_details(warehouse, listed("A", "South"))
    append_to_silver(
        warehouse, make_ping("A", 1), make_ping("A", 2 * MINUTES_PER_DAY + 1)
    )
    report = update_region_windows(warehouse, 5)
    windows = [
        row[1:]
        for row in collect_sorted(
            warehouse.region_windows.read(), "window_start", "region", "pings"
        )
    ]
    assert windows == [
        ("North", 1),
        ("South", 2),
        ("South", 1),
        ("South", 2),
        ("North", 1),
    ]
    assert (report.rows, report.pings) == (5, 7)


def test_updated_at_is_refreshed_across_affected_range_without_scanning_intermediate_dates(
    warehouse,
):
    replace_truck_details(warehouse, listed("A"))
    append_to_silver(
        warehouse,
        make_ping("A", 0),
        make_ping("A", MINUTES_PER_DAY - 120),
        make_ping("A", MINUTES_PER_DAY + 5),
    )
    update_region_windows(warehouse, 5)
    *_, (previous_updated_at,) = collect_sorted(
        warehouse.region_windows.read(), "updated_at"
    )
    # Corrupt the intermediate date partition so that any attempt to read it fails.
    (intermediate_file,) = (
        file for file in list_data_files(warehouse.silver) if "2025-11-03" in str(file)
    )
    intermediate_file.write_bytes(bytes(intermediate_file.stat().st_size))

    replace_truck_details(
        warehouse, listed("A", driver="Sam"), listed("new", region=None)
    )
    append_to_silver(
        warehouse,
        make_ping("A", -7168 * MINUTES_PER_DAY),
        make_ping("A", MINUTES_PER_DAY),
    )
    assert update_region_windows(warehouse, 5).pings == 5
    update_times = [
        row.updated_at
        for row in collect_sorted(
            warehouse.region_windows.read(), "window_start", "updated_at"
        )
    ]
    assert (
        update_times == [update_times[0]] * 4 + [previous_updated_at]
        and update_times[0] > previous_updated_at
    )


@pytest.mark.parametrize("minutes", [11, 3 * MINUTES_PER_DAY])
def test_windows_that_cross_midnight_count_both_dates(warehouse, minutes):
    for minute in (719.5, 720.5):
        append_to_silver(
            warehouse, make_ping("A", minute), make_ping("A", minute + MINUTES_PER_DAY)
        )
        update_region_windows(warehouse, minutes)
    expected_df = region_windows(
        warehouse.silver.read(), warehouse.details.read(), minutes
    )
    assert collect_sorted(
        warehouse.region_windows.read(), *expected_df.columns
    ) == collect_sorted(expected_df)
    assert expected_df.count() < 4


def test_late_ping_merges_two_sessions_across_midnight(warehouse):
    append_to_silver(warehouse, make_ping("A", 680), make_ping("A", 740))
    assert update_sessions(warehouse).read().count() == 2
    append_to_silver(warehouse, make_ping("A", 710, arrives=5000))
    assert collect_sorted(update_sessions(warehouse).read()) == [
        ("A", at_minute(680), at_minute(740), 3)
    ]


def test_silence_alert_opens_when_other_trucks_advance_stream_time_and_closes_once(
    warehouse,
):
    append_to_silver(warehouse, make_ping("quiet", 0), make_ping("busy", 120))
    assert collect_sorted(update_silence_alerts(warehouse).read()) == []
    append_to_silver(warehouse, make_ping("busy", 121))
    assert collect_sorted(update_silence_alerts(warehouse).read()) == [
        ("quiet", at_minute(0), at_minute(120), None)
    ]
    append_to_silver(warehouse, make_ping("quiet", 1, arrives=200))
    assert collect_sorted(update_silence_alerts(warehouse).read()) == [
        ("quiet", at_minute(0), at_minute(120), at_minute(200))
    ]


def test_quarantine_repair_can_shorten_split_or_cancel_but_not_open_silence_alerts(
    spark, warehouse
):
    valid_arrivals = {
        "steady": range(0, 391, 30),
        "split": (0, 390),
        "shortened": (0, 390),
        "cancelled": (200, 390),
    }
    repairable_arrivals = {
        "steady": 31,
        "split": 200,
        "shortened": 100,
        "cancelled": 300,
    }
    rows = [
        make_bronze_row(truck_id, event_ts=str(at_minute(minute)), run=minute)
        for truck_id, minutes in valid_arrivals.items()
        for minute in minutes
    ]
    rows += [
        make_bronze_row(truck_id, "41,9", event_ts=str(at_minute(minute)), run=minute)
        for truck_id, minute in repairable_arrivals.items()
    ]
    warehouse.bronze.append(create_df(spark, "bronze_backlog", rows))
    update_silver(warehouse)
    assert update_silence_alerts(warehouse).read().count() == 3

    repair_quarantine(warehouse)
    alerts = collect_sorted(
        update_silence_alerts(warehouse).read(),
        "truck_id",
        "last_heard_at",
        "resumed_at",
    )
    assert alerts == [
        ("shortened", at_minute(100), at_minute(390)),
        ("split", at_minute(0), at_minute(200)),
        ("split", at_minute(200), at_minute(390)),
    ]


@pytest.mark.parametrize("lost_minute", [70, 715, 725])
def test_delayed_recovery_is_detected_in_later_batch(spark, warehouse, lost_minute):
    for latitude, minute in ((None, lost_minute), ("41.9", lost_minute + 100)):
        warehouse.bronze.append(
            create_df(
                spark,
                "bronze_backlog",
                [make_bronze_row("A", latitude, event_ts=str(at_minute(minute)))],
            )
        )
        update_silver(warehouse)
        table = update_recoveries(warehouse, within_seconds=3 * 3600)
    assert collect_sorted(table.read()) == [
        ("A", at_minute(lost_minute), at_minute(lost_minute + 100), 1)
    ]


def test_chunked_backlog_matches_single_batch_output(spark):
    rows = [
        make_bronze_row(
            "A",
            str(ingest_minute) if minute else None,
            event_ts=str(at_minute(minute)),
            extra="{}",
            run=ingest_minute,
        )
        for ingest_minute in (45, 0, 30, 15)
        for minute in (0, ingest_minute, ingest_minute + 15, 99)
    ]

    def process_backlog(warehouse_cls, rows_per_batch):
        session = spark.newSession()
        session.conf.set(ROWS_PER_BATCH, rows_per_batch)
        warehouse = warehouse_cls.in_scratch(session)
        warehouse.bronze.append(create_df(session, "bronze_backlog", rows))
        retry_until_success(update_silver, warehouse)
        batch_dirs = {file.parent.name for file in list_data_files(warehouse.silver)}
        tables = (warehouse.silver, warehouse.quarantine)
        return len(batch_dirs), [
            collect_sorted(table.read().drop("_processed_at", "_quarantined_at"))
            for table in tables
        ]

    (baseline_batch_count, baseline_rows), (chunked_batch_count, chunked_rows) = (
        process_backlog(Warehouse, 100),
        process_backlog(FailingWarehouse, 5),
    )
    assert (baseline_batch_count, chunked_batch_count) == (
        1,
        4,
    ) and chunked_rows == baseline_rows


def test_restart_simulation_raises_if_stream_was_not_interrupted(spark):
    with interrupted(spark.range(0)):
        pass
    with pytest.raises(RuntimeError, match="not stopped"), interrupted(spark.range(1)):
        pass


def test_published_window_is_immutable_and_its_state_is_evicted(warehouse):
    append_to_silver(warehouse, make_ping("A", 0, arrives=64), make_ping("B", 65))
    published = collect_sorted(publish_closed_windows(warehouse).published.read())
    assert published == [(at_minute(0), at_minute(5), "unknown", 1, 1)]

    append_to_silver(
        warehouse,
        make_ping("late", 1, arrives=66),
        make_ping("delivered out of order", 2),
    )
    tables = publish_closed_windows(warehouse)
    assert collect_sorted(tables.published.read()) == published
    assert collect_sorted(tables.pending.read()) == [(at_minute(65), "B", 1)]
    assert collect_sorted(tables.late.read(), "event_ts") == [
        (at_minute(1),),
        (at_minute(2),),
    ]


def test_redelivered_bus_records_are_deduplicated(spark, warehouse, tmp_path):
    valid_payload = (
        b'{"truck_id": "A", "latitude": 1, "longitude": 2, "event_ts": "2025-11-03"}'
    )
    # The payload at offset 2 is deliberately invalid UTF-8.
    records = [
        (0, 1, at_minute(0), valid_payload),
        (0, 2, at_minute(0), b"\xff"),
        (0, 3, at_minute(0), None),
    ]
    for batch_records in (records, [*records, (1, 1, at_minute(1), valid_payload)]):
        batch_df = create_df(spark, "bus_records", batch_records)
        batch_df.write.mode("append").parquet(str(tmp_path / "bus"))
        bronze = ingest_bus(
            warehouse,
            spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "bus")),
        )
    assert collect_sorted(bronze.read(), "bus_partition", "bus_offset") == [
        (0, 1),
        (0, 2),
        (1, 1),
    ]
    assert warehouse.silver.read().count() == 1
    quarantine_df = warehouse.table("bus_quarantine", BUS_QUARANTINE).read()
    assert collect_sorted(quarantine_df, "payload", "reason") == [
        (b"\xff", "missing truck_id")
    ]
