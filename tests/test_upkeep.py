"""Tests that table maintenance operations are idempotent and can resume after an interruption."""

from datetime import UTC

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from milepost.fleet.audits import find_conflicting_duplicates
from milepost.fleet.positions import DOWNTOWN
from milepost.job import update_gold
from milepost.sources.scratch import materialize
from milepost.streaming.monitors import monitor_lag
from milepost.streaming.positions import update_positions
from milepost.streaming.region_windows import update_region_windows
from milepost.streaming.sessions import update_sessions
from milepost.streaming.silver import update_silver
from milepost.warehouse import upkeep
from milepost.warehouse.aliases import merge_aliases
from milepost.warehouse.details import upsert_details
from milepost.warehouse.migrations import migrate, promote_rescued_numeric_field
from milepost.warehouse.tables import Warehouse, update_rows
from milepost.warehouse.upkeep import (
    archive_history,
    get_latest_stored_pings,
    repair_quarantine,
    withdraw_runs,
)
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


def test_migration_resumes_after_adding_column_and_is_skipped_once_applied(
    spark, warehouse
):
    assert migrate(warehouse, up_to=1) == ["create_first_tables"]
    assert "in_geofence" not in warehouse.positions.schema.names
    positions = {
        "by hand": OUTSIDE,
        "inside": INSIDE,
        "outside": (None, 0.0),
        "unknown": (None, -87.6),
    }
    stored_rows = [
        (truck_id, at_minute(0), *position, *listed(truck_id)[1:])
        for truck_id, position in positions.items()
    ]
    warehouse.positions.replace(create_df(spark, "position_store", stored_rows))
    warehouse.positions.add_column(
        StructField("in_geofence", BooleanType()), F.lit(None)
    )
    update_rows(
        warehouse.positions,
        F.col("truck_id") == "by hand",
        {"in_geofence": F.lit(True)},
    )

    assert migrate(warehouse) == ["add_geofence_flag", "create_region_windows"]
    expected_flags = (True, True, False, None)
    assert collect_sorted(warehouse.positions.read()) == [
        (*row, flag) for row, flag in zip(stored_rows, expected_flags, strict=True)
    ]
    assert migrate(warehouse) == []


def test_repeated_details_upsert_writes_nothing(spark, warehouse):
    warehouse.details.replace(
        create_df(spark, "truck_details", [listed("moved"), listed("same")])
    )
    records = [listed("moved", "north"), listed("same"), listed("new"), listed(None)]
    updates_df = create_df(
        spark, "truck_updates", [(n, *record) for n, record in enumerate(records)]
    )
    reports = [upsert_details(warehouse, updates_df)]
    files_before = list_data_files(warehouse.details)
    reports.append(upsert_details(warehouse, updates_df))
    assert [(report.inserted, report.updated) for report in reports] == [(1, 1), (0, 0)]
    assert list_data_files(warehouse.details) == files_before


def test_field_promotion_backfills_once_and_preserves_existing_columns(
    spark, warehouse
):
    rows = [make_bronze_row("A", extra='{"kph":5}'), make_bronze_row("B")]
    warehouse.bronze.append(create_df(spark, "bronze_backlog", rows))
    assert [
        promote_rescued_numeric_field(warehouse.bronze, "kph") for _ in range(2)
    ] == [1, 0]
    assert collect_sorted(warehouse.bronze.read()) == [
        (*rows[0], 5.0),
        (*rows[1], None),
    ]


def test_withdrawal_rolls_back_bad_runs_and_is_idempotent(spark, warehouse):
    good_pings = [
        make_ping("back", 0, OUTSIDE),
        make_ping("on", 0),
        make_ping("on", 40),
    ]
    bad_pings = [
        make_ping("back", 20),
        make_ping("gone", 25),
        make_ping("on", 1, arrives=20),
    ]
    warehouse.silver.append(create_df(spark, "ping_history", good_pings + bad_pings))
    update_positions(warehouse, DOWNTOWN)
    for minutes in (5, 60):
        update_region_windows(warehouse, minutes)

    period = (at_minute(20).replace(tzinfo=UTC), at_minute(40).replace(tzinfo=UTC))
    assert withdraw_runs(warehouse, *period, DOWNTOWN).count() == len(bad_pings)
    assert [
        row[:6] for row in collect_sorted(spark.read.parquet(warehouse.silver.path))
    ] == good_pings
    positions = collect_sorted(
        warehouse.positions.read(), "truck_id", "event_ts", "in_geofence"
    )
    assert positions == [("back", at_minute(0), False), ("on", at_minute(40), True)]
    windows = collect_sorted(
        warehouse.region_windows.read(),
        "window_minutes",
        "window_start",
        "pings",
        "trucks",
    )
    assert windows == [
        (5, at_minute(0), 2, 2),
        (5, at_minute(40), 1, 1),
        (60, at_minute(0), 3, 2),
    ]
    assert sum(
        session.pings for session in collect_sorted(update_sessions(warehouse).read())
    ) == len(good_pings)

    files_before = list_data_files(*warehouse.core_tables(), warehouse.withdrawn_runs)
    assert withdraw_runs(warehouse, *period, DOWNTOWN).isEmpty()
    assert (
        list_data_files(*warehouse.core_tables(), warehouse.withdrawn_runs)
        == files_before
    )


def test_withdrawal_scans_silver_for_affected_pings_only_once(
    spark, warehouse, monkeypatch
):
    warehouse.silver.append(
        create_df(
            spark,
            "ping_history",
            [make_ping("A", 0), make_ping("A", 20), make_ping("A", 1440)],
        )
    )
    original_delete_stored = upkeep.delete_stored

    def corrupt_last_partition_then_delete(table, *args):
        if table is warehouse.silver:
            # This date partition has no pings to withdraw. Corrupt it so that a second scan would fail.
            max(list_data_files(table)).write_bytes(b"made up, not Parquet at all")
        return original_delete_stored(table, *args)

    monkeypatch.setattr(upkeep, "delete_stored", corrupt_last_partition_then_delete)
    withdraw_runs(
        warehouse,
        at_minute(20).replace(tzinfo=UTC),
        at_minute(40).replace(tzinfo=UTC),
        DOWNTOWN,
    )
    assert collect_sorted(warehouse.silver.read(["2025-11-03"]), "event_ts") == [
        (at_minute(0),)
    ]


def test_withdrawal_deletes_all_copies_and_preserves_null_ingested_at_rows_and_unaffected_files(
    spark, warehouse
):
    silver = warehouse.silver
    period = (at_minute(20).replace(tzinfo=UTC), at_minute(40).replace(tzinfo=UTC))
    assert withdraw_runs(warehouse, *period, DOWNTOWN).isEmpty()
    silver.append(create_df(spark, "ping_history", [make_ping("A", 0)]))
    unaffected_files = list_data_files(silver)
    ping_without_ingested_at = make_ping("B", 25)._replace(ingested_at=None)
    silver.append(
        create_df(
            spark,
            "ping_history",
            [make_ping("A", 20), make_ping("A", 20), ping_without_ingested_at],
        )
    )
    silver.append(create_df(spark, "ping_history", [make_ping("", -1440, arrives=30)]))

    withdrawn_df = withdraw_runs(warehouse, *period, DOWNTOWN)
    assert withdrawn_df.columns == silver.schema.names and collect_sorted(
        withdrawn_df, "truck_id"
    ) == [("",), ("A",), ("A",)]
    assert [row[:6] for row in collect_sorted(spark.read.parquet(silver.path))] == [
        make_ping("A", 0),
        ping_without_ingested_at,
    ]
    assert unaffected_files < list_data_files(silver)


def test_reprocessing_does_not_restore_withdrawn_runs_or_double_count_others(
    spark, warehouse
):
    rows = [
        make_bronze_row("good", extra='{"kph":5}'),
        make_bronze_row("good, repaired", "1,5"),
    ]
    rows += [
        make_bronze_row("bad", run=20),
        make_bronze_row("bad, repaired", "1,5", run=25),
    ]
    warehouse.bronze.append(create_df(spark, "bronze_backlog", rows))
    update_silver(warehouse)
    lag_before = collect_sorted(monitor_lag(warehouse).read())
    sessions_before = collect_sorted(update_sessions(warehouse).read())

    withdraw_runs(
        warehouse,
        at_minute(20).replace(tzinfo=UTC),
        at_minute(40).replace(tzinfo=UTC),
        DOWNTOWN,
    )
    promote_rescued_numeric_field(warehouse.bronze, "kph")
    assert update_silver(warehouse) == 0
    assert (
        collect_sorted(monitor_lag(warehouse).read()),
        collect_sorted(update_sessions(warehouse).read()),
    ) == (lag_before, sessions_before)
    repair_quarantine(warehouse)
    assert collect_sorted(warehouse.silver.read(), "truck_id") == [
        ("good",),
        ("good, repaired",),
    ]
    assert collect_sorted(warehouse.quarantine.read(), "truck_id") == [
        ("bad, repaired",)
    ]


def test_latest_ping_lookup_skips_older_partitions_once_all_trucks_are_found(
    spark, warehouse
):
    pings = [make_ping("daily", -1440 * day) for day in range(14)] + [
        make_ping("rare", -1440 * day) for day in (4, 5, 13)
    ]
    warehouse.silver.append(create_df(spark, "ping_history", pings))
    # Corrupt the oldest date partition so that reading it would fail.
    min(list_data_files(warehouse.silver)).write_bytes(b"not Parquet at all")
    trucks_df = create_df(spark, "truck_id STRING", [("daily",), ("rare",)])
    latest_df = get_latest_stored_pings(
        warehouse.silver,
        trucks_df,
        F.col("event_ts") < F.lit(at_minute(0).replace(tzinfo=UTC)),
    )
    assert collect_sorted(latest_df, "truck_id", "event_ts") == [
        ("daily", at_minute(-1440)),
        ("rare", at_minute(-4 * 1440)),
    ]


def test_latest_ping_lookup_does_not_recompute_missing_trucks_for_older_partitions(
    spark, warehouse, monkeypatch
):
    pings = [make_ping("daily", -1440 * day) for day in range(12)] + [
        make_ping("rare", -1440 * 11)
    ]
    warehouse.silver.append(create_df(spark, "ping_history", pings))
    lookup_source_counts = []
    original_join_lookup = upkeep.join_lookup

    def spy_join_lookup(facts_df, lookup_df, keys):
        if any(warehouse.silver.path in file for file in facts_df.inputFiles()):
            lookup_source_counts.append(
                len({file.rpartition("/")[0] for file in lookup_df.inputFiles()})
            )
        return original_join_lookup(facts_df, lookup_df, keys)

    monkeypatch.setattr(upkeep, "join_lookup", spy_join_lookup)
    trucks_df = materialize(
        create_df(
            spark, "truck_id STRING", zip(["daily", "rare", "rare", "silent", None])
        )
    )
    latest_df = get_latest_stored_pings(warehouse.silver, trucks_df, F.lit(True))
    assert collect_sorted(latest_df) == [
        ("daily", at_minute(0), *INSIDE),
        ("rare", at_minute(-1440 * 11), *INSIDE),
    ]
    assert lookup_source_counts == [1, 1, 1]


def test_repair_and_duplicate_audit_handle_many_pings_with_same_timestamp(
    strained_spark,
):
    warehouse = Warehouse.in_scratch(strained_spark)
    rows = [
        make_bronze_row("stuck", "41.000"),
        *(make_bronze_row("stuck", f"41,{n:03d}") for n in range(500)),
    ]
    warehouse.bronze.append(create_df(strained_spark, "bronze_backlog", rows))
    update_silver(warehouse)
    repaired_df = repair_quarantine(warehouse)
    assert collect_sorted(repaired_df, "copies", "already_known") == [(1, True)] * 500
    conflicts_df = find_conflicting_duplicates(warehouse.silver.read(), repaired_df)
    assert collect_sorted(conflicts_df, "copies", "positions", "in_silver") == [
        (501, 500, True)
    ]


def test_alias_merge_matches_tables_built_from_canonical_ids(spark):
    def build_warehouse(pings):
        warehouse = Warehouse.in_scratch(spark)
        warehouse.details.replace(
            create_df(spark, "truck_details", map(listed, ["V-1", "V-2", "v-2", " "]))
        )
        warehouse.silver.append(create_df(spark, "ping_history", pings))
        update_gold(warehouse, 5, DOWNTOWN)
        return warehouse

    def collect_core_tables(warehouse):
        return [
            collect_sorted(table.read().drop("updated_at"))
            for table in warehouse.core_tables()
        ]

    unaffected_pings = [
        make_ping("V-1", 0),
        make_ping(" V-2", 0),
        make_ping("", 0),
        make_ping("V-3", 0),
    ]
    merged_warehouse = build_warehouse(
        [
            *unaffected_pings,
            make_ping("v-1", 0, OUTSIDE),
            make_ping("v-1", 1500),
            make_ping(" V‑1", 1500, OUTSIDE),
        ]
    )
    assert collect_sorted(merge_aliases(merged_warehouse, DOWNTOWN)) == [
        (" V‑1", "V-1", 1, 0),
        ("v-1", "V-1", 0, 2),
    ]
    assert collect_core_tables(merged_warehouse) == collect_core_tables(
        build_warehouse([*unaffected_pings, make_ping("V-1", 1500, OUTSIDE)])
    )

    files_before = list_data_files(*merged_warehouse.core_tables())
    assert (
        merge_aliases(merged_warehouse, DOWNTOWN).isEmpty()
        and list_data_files(*merged_warehouse.core_tables()) == files_before
    )


def test_repaired_rows_move_to_silver_and_unrepairable_rows_stay_quarantined(
    spark, warehouse
):
    rows = [
        make_bronze_row("known"),
        make_bronze_row("known", "1,5"),
        *[make_bronze_row("new", "2,5")] * 2,
        make_bronze_row("hopeless", "north"),
    ]
    warehouse.bronze.append(create_df(spark, "bronze_backlog", rows))
    update_silver(warehouse)
    unrepairable_rows = collect_sorted(
        warehouse.quarantine.read().filter("truck_id = 'hopeless'")
    )

    repaired_rows = collect_sorted(
        repair_quarantine(warehouse), "truck_id", "copies", "already_known"
    )
    assert repaired_rows == [("known", 1, True), ("new", 2, False)]
    assert collect_sorted(warehouse.silver.read(), "truck_id", "latitude") == [
        ("known", 41.9),
        ("new", 2.5),
    ]
    assert collect_sorted(warehouse.quarantine.read()) == unrepairable_rows
    assert repair_quarantine(warehouse).isEmpty()


def test_history_downsampling_is_idempotent(spark, warehouse):
    history_df = create_df(
        spark,
        "ping_history",
        [make_ping("A", minute) for minute in (0, 5, 14.9, 15, 30, 31)],
    )
    cutoff = at_minute(30).replace(tzinfo=UTC)
    downsampled_df = materialize(archive_history(warehouse, history_df, cutoff).read())
    assert collect_sorted(downsampled_df, "event_ts", "stands_for") == [
        (at_minute(14.9), 3),
        (at_minute(15), 1),
        (at_minute(30), 1),
        (at_minute(31), 1),
    ]
    assert collect_sorted(
        archive_history(warehouse, downsampled_df, cutoff).read()
    ) == collect_sorted(downsampled_df)
