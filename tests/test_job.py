"""End-to-end tests of the job, including the CLI and failure recovery. All landing files are synthetic."""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from milepost.cli import MONITORS, main
from milepost.fleet.positions import DOWNTOWN
from milepost.functions.geo import Box
from milepost.job import JobConfig, run_job
from milepost.plans.catalog import PLANS
from milepost.sources.landing import upload_name
from milepost.streaming.bronze import ingest_files
from milepost.warehouse.reports import REPORTS, layers
from tests.support import (
    at_minute,
    collect_sorted,
    create_df,
    parametrize_plan,
    run_duckdb_query,
    list_data_files,
)


def write_landing_file(config, filename, *pings):
    lines = [
        json.dumps(
            {
                "truck_id": truck,
                "latitude": latitude,
                "longitude": -87.6,
                "event_ts": f"{at_minute(minute)}Z",
            }
        )
        for truck, minute, latitude in pings
    ]
    Path(config.landing).mkdir(exist_ok=True)
    Path(config.landing, filename).write_text("\n".join(lines))


def make_job_config(base_dir):
    return JobConfig(
        f"{base_dir}/landing",
        f"{base_dir}/tables",
        f"{base_dir}/checkpoints",
        5,
        DOWNTOWN,
    )


@pytest.fixture
def config(tmp_path):
    return make_job_config(tmp_path)


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Run the job once and provide a CLI runner for that deployment that returns the command's output rows, if any."""
    config = make_job_config(tmp_path_factory.mktemp("deployment"))

    def run_cli(*args, with_result=True):
        output_args = (
            ["--output", str(tmp_path_factory.mktemp("output") / "rows")]
            if with_result
            else []
        )
        main(
            [
                *args,
                "--tables",
                config.tables,
                "--checkpoints",
                config.checkpoints,
                *output_args,
            ]
        )
        return (
            collect_sorted(spark.read.parquet(output_args[1])) if with_result else None
        )

    write_landing_file(
        config,
        "first.json",
        ("A", 0, 40.0),
        ("A", 1, 41.9),
        ("A", 1, 41.9),
        ("B", 7, 42.5),
        ("B", 6, None),
    )
    run_cli(
        "run",
        "--landing",
        config.landing,
        "--window-minutes",
        "10",
        "--geofence",
        "41,42,-88,-87",
        with_result=False,
    )
    return run_cli


@pytest.mark.parametrize(
    "change",
    [
        {"landing": " "},
        {"tables": None},
        {"geofence": "town"},
        *({"window_minutes": n} for n in (0, -5, 2.5, True)),
    ],
    ids=str,
)
def test_rejects_invalid_parameters(config, change):
    with pytest.raises(ValueError):
        replace(config, **change)


def test_rejects_tables_path_inside_landing_directory(config):
    with pytest.raises(ValueError, match="would be ingested"):
        replace(config, tables=f"{config.landing}/tables")


@pytest.mark.parametrize(
    "text", ["", "1 2 3", "1 2 3 4 5", "1 2 3 east", "2 1 3 4", "1 2 3 3", "nan 2 3 4"]
)
def test_rejects_invalid_bounding_box(text):
    with pytest.raises(ValueError):
        Box.parse(text)


def test_job_resumes_after_failure_and_writes_nothing_without_new_data(spark, config):
    def inject_failure():
        raise OSError("the machine went away")

    warehouse = config.warehouse(spark)
    updates_df = create_df(
        spark,
        "truck_updates",
        [(1, "A", "Make", "Model", 1, "Yard", "North", "Kim", at_minute(0))],
    )
    write_landing_file(
        config,
        "first.json",
        ("A", 0, 41.9),
        ("A", 0, 41.9),
        ("A", 1, None),
        ("B", 6, 10.0),
    )
    with pytest.raises(StreamingQueryException):
        run_job(spark, config, updates_df, after_rejects=inject_failure)
    counts_after_failure = dict(collect_sorted(layers(warehouse)))
    assert [
        counts_after_failure[layer]
        for layer in ("bronze", "quarantine", "silver", "positions")
    ] == [4, 1, 0, 0]

    write_landing_file(config, "second.json", ("A", 0, 50.0), ("A", -3, 10.0))
    report = run_job(spark, config, updates_df)
    assert (report.migrations, report.positions.trucks, report.windows.pings) == (
        [],
        2,
        3,
    )
    assert warehouse.quarantine.read().count() == 1
    positions = collect_sorted(
        warehouse.positions.read(), "truck_id", "latitude", "region", "in_geofence"
    )
    assert positions == [("A", 41.9, "North", True), ("B", 10.0, None, False)]

    files_before = list_data_files(*warehouse.core_tables())
    run_job(spark, config, updates_df)
    assert list_data_files(*warehouse.core_tables()) == files_before

    assert (
        run_job(spark, replace(config, geofence=Box(0, 20, -90, 0))).positions.reflagged
        == 2
    )


def test_every_record_is_loaded_quarantined_or_deduplicated(spark, config):
    for file_index in range(20):
        valid_pings = [
            (f"T{truck}", file_index, 41.9) for truck in range(10 + file_index % 2)
        ]
        write_landing_file(
            config,
            f"{file_index}.json",
            *valid_pings,
            valid_pings[0],
            ("T1", file_index + 0.5, None),
        )
    run_job(spark, config)

    table_names = (
        "bronze_pings",
        "silver_pings",
        "silver_pings_quarantine",
        "gold_region_pings",
    )
    bronze_df, silver_df, quarantine_df, windows_df = (
        spark.read.parquet(f"{config.tables}/{name}") for name in table_names
    )
    assert (
        bronze_df.count(),
        silver_df.count(),
        silver_df.select("truck_id", "event_ts").distinct().count(),
    ) == (250, 210, 210)
    assert collect_sorted(quarantine_df.groupBy("reason").count()) == [
        ("missing coordinates", 20)
    ]
    assert (
        sum(
            row.duplicates
            for row in REPORTS["reconciliation"](config.warehouse(spark)).collect()
        )
        == 20
    )
    assert sum(row.pings for row in windows_df.collect()) == 210


def test_ingests_each_file_once_regardless_of_mtime_and_skips_in_progress_files(
    spark, config
):
    warehouse = config.warehouse(spark)
    for filename, age_seconds in (
        ("new.json", 0),
        ("restored+1 %.json", 10**8),
        (".unfinished", 0),
    ):
        write_landing_file(config, filename, ("A", 0, 41.9))
        os.utime(Path(config.landing, filename), (time.time() - age_seconds,) * 2)
        ingest_files(warehouse, config.landing)
    assert collect_sorted(
        warehouse.bronze.read().select(upload_name("_source_file"))
    ) == [("new.json",), ("restored+1 %.json",)]


@parametrize_plan("truck_details_upsert", "awkward", "small")
def test_upsert_rewrites_only_changed_truck_details(rows, data_dir):
    existing = run_duckdb_query(
        data_dir,
        "SELECT * REPLACE (updated_at::TIMESTAMP AS updated_at) FROM truck_details",
    )
    updates = run_duckdb_query(
        data_dir,
        "SELECT * EXCLUDE (update_id, changed_at) FROM truck_updates ORDER BY changed_at, update_id",
    )
    existing, latest = (
        {row.truck_id: row for row in table if row.truck_id is not None}
        for table in (existing, updates)
    )
    assert sorted(row.truck_id for row in rows) == sorted(existing | latest)
    for row in rows:
        old = existing.get(row.truck_id)
        new = latest.get(row.truck_id)
        if new is None or (old and old[:7] == new):
            assert row == (*old, "unchanged" if new else "kept")
        else:
            assert (row[:7], row.action) == (new, "updated" if old else "inserted")
    assert (
        len(
            {row.updated_at for row in rows if row.action in ("inserted", "updated")}
            - {None}
        )
        == 1
    )


def test_reports_read_warehouse_tables(command):
    assert command("report", "counters") == [(2, 1, 1)]
    assert command("report", "quality") == [(3, 1, 25.0)]
    assert command("report", "rejects") == [("missing coordinates", 1)]
    assert command("report", "window-totals") == [(10, 1, 3, 2, 3)]
    assert [row[:5] for row in command("report", "reconciliation")] == [
        ("A", 3, 0, 2, 1),
        ("B", 2, 1, 1, 0),
    ]
    assert [row.version for row in command("report", "migrations")] == [1, 2, 3]


def test_sql_command_resolves_warehouse_tables_by_name(command):
    assert command(
        "sql", "SELECT truck_id FROM gold_truck_position WHERE in_geofence"
    ) == [("A",)]
    assert command("sql", "SELECT max(version) AS version FROM schema_migrations") == [
        (3,)
    ]


def test_bus_records_reach_gold_tables_on_next_run(spark, config, tmp_path):
    payload = (
        b'{"truck_id": "A", "latitude": 1, "longitude": 2, "event_ts": "2025-11-03"}'
    )
    create_df(spark, "bus_records", [(0, 1, at_minute(0), payload)]).write.parquet(
        f"{tmp_path}/records"
    )
    assert run_job(spark, config).positions.trucks == 0
    main(
        [
            "bus",
            "--records",
            f"{tmp_path}/records",
            "--tables",
            config.tables,
            "--checkpoints",
            config.checkpoints,
        ]
    )
    assert run_job(spark, config).positions.trucks == 1


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs(command, name):
    assert bool(command("report", name)) == (
        name not in ("rescued-fields", "outdated-details", "position-check")
    )


@pytest.mark.parametrize("name", MONITORS)
def test_every_monitor_runs(command, name):
    assert bool(command("monitor", name)) == (name not in ("silence", "closed-windows"))


def test_noop_maintenance_commands_leave_row_counts_unchanged(command):
    counts_before = command("report", "layers")
    assert command("repair") == []
    command(
        "withdraw", "--start", "2020-01-01", "--end", "2020-01-02", with_result=False
    )
    command("archive", "--keep-from", "2025-11-04", with_result=False)
    assert command("report", "layers") == counts_before


def test_report_fails_when_tables_are_missing(spark, config):
    with pytest.raises(SystemExit, match="no tables"):
        main(
            [
                "report",
                "counters",
                "--tables",
                config.tables,
                "--checkpoints",
                config.checkpoints,
            ]
        )


def test_plans_can_be_listed_and_run(spark, data_dirs, capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    main(["plan", "quarantine_by_reason", "--data", data_dirs["small"]])
    assert "missing coordinates" in capsys.readouterr().out
