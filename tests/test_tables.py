"""Test table storage and merge operations."""

import json
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from milepost.fleet.tracks import build_daily_polylines
from milepost.operators.merge import (
    absent_from,
    any_column_differs,
    is_newer,
    replace_where,
    upsert,
)
from milepost.sources.batch import Batch
from milepost.sources.geojson import export_tracks, read_tracks
from milepost.sources.scratch import CHECKPOINT_DIR_KEY, materialize, get_checkpoint_dir
from milepost.sources.table import TableLayout
from milepost.streaming.runner import Stream
from milepost.warehouse.layouts import identity_partition
from milepost.warehouse.migrations import add_and_backfill
from milepost.warehouse.tables import delete_stored, update_rows
from tests.support import (
    INSIDE,
    OUTSIDE,
    assert_same_rows,
    collect_sorted,
    create_df,
    make_ping,
    list_data_files,
)

SCHEMA = "day INT, name STRING, value INT"


@pytest.fixture
def table(warehouse):
    return warehouse.table(
        "readings",
        TableLayout(
            "day INT, name STRING NOT NULL, value INT",
            {"part": identity_partition("day")},
        ),
    )


@pytest.fixture
def readings(spark):
    return lambda *rows: create_df(spark, SCHEMA, rows)


def read_with_external_clients(table):
    """Return the table's rows, asserting that direct Spark and DuckDB reads both match `table.read()`."""
    spark_rows = collect_sorted(
        table.spark.read.parquet(table.path), *table.schema.names
    )
    assert_same_rows(
        duckdb.read_parquet(
            f"{table.path}/**/*.parquet", hive_partitioning=False
        ).fetchall(),
        spark_rows,
    )
    assert spark_rows == collect_sorted(table.read())
    return spark_rows


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert (table.exists(), table.read().columns, table.read().count()) == (
        False,
        ["day", "name", "value"],
        0,
    )
    table.create()
    assert (table.exists(), read_with_external_clients(table), table.partitions()) == (
        True,
        [],
        set(),
    )


def test_append_is_idempotent_per_stream_and_batch(table, readings, tmp_path):
    for stream, batch_id in (
        ("one", 0),
        ("one", 0),
        ("other", 0),
        ("one", 1),
        ("one", 0),
    ):
        table.append(
            readings((1, stream, batch_id)),
            Batch(str(tmp_path), f"{stream}-{batch_id}"),
        )
    assert read_with_external_clients(table) == [
        (1, "one", 0),
        (1, "one", 1),
        (1, "other", 0),
    ]


def test_replayed_replace_writes_rows_from_first_attempt(table, readings, tmp_path):
    table.replace(readings((1, "a", 1), (2, "b", 1)))
    for _ in range(2):
        table.replace(
            table.read().withColumn("value", F.col("value") + 1),
            batch=Batch(str(tmp_path), "first"),
        )
        assert read_with_external_clients(table) == [(1, "a", 2), (2, "b", 2)]
        # Simulate a crash after Spark clears a partition directory but before it writes the new files.
        table.replace(readings(), ["2"])


def test_not_null_violation_leaves_table_unchanged(table, readings):
    table.append(readings((1, "a", 1)))
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException, match="required column name is null"):
            write(readings((1, "b", 2), (2, None, 3)))
    assert collect_sorted(
        table.spark.read.parquet(table.path), *table.schema.names
    ) == [(1, "a", 1)]


def test_replace_overwrites_only_specified_partitions(table, readings):
    table.append(readings((1, "a", 1), (2, "b", 2), (3, "c", 3)))
    original_files = list_data_files(table)
    with pytest.raises(PySparkException, match="not being replaced"):
        table.replace(readings((1, "a", 8), (3, "stray", 8)), ["1", "2"])
    assert list_data_files(table) == original_files
    table.replace(readings((1, "a", 9)), ["1", "2"])
    assert read_with_external_clients(table) == [(1, "a", 9), (3, "c", 3)]
    assert [
        file.parent.parent.name for file in list_data_files(table) & original_files
    ] == ["part=3"]


def test_writer_with_old_schema_preserves_added_column(warehouse, table, readings):
    table.create()
    table.append(readings((1, "a", 1)))
    assert [
        add_and_backfill(table, "note", StringType(), F.lit("kept")) for _ in range(2)
    ] == [1, 0]
    assert read_with_external_clients(table) == [(1, "a", 1, "kept")]
    old_schema_table = warehouse.table(table.name, table.layout)
    old_schema_table.replace(
        upsert(old_schema_table.read(), readings((1, "a", 2), (1, "b", 3)), ["name"])
    )
    assert read_with_external_clients(table) == [(1, "a", 2, "kept"), (1, "b", 3, None)]


def test_update_rewrites_only_directories_with_matching_rows(table, readings):
    table.append(readings((1, "a", 1), (2, "b", None)))
    table.append(readings((1, "c", 3), (None, "d", 3)))
    original_files = list_data_files(table)
    assert update_rows(table, F.col("value") > 5, {"value": F.lit(0)}) == 0
    assert list_data_files(table) == original_files
    assert update_rows(table, F.col("value") > 2, {"value": F.lit(0)}) == 2
    assert len(list_data_files(table) & original_files) == 2
    assert read_with_external_clients(table) == [
        (None, "d", 0),
        (1, "a", 1),
        (1, "c", 0),
        (2, "b", None),
    ]


def test_stream_reads_each_row_exactly_once_despite_directory_rewrite(
    warehouse, table, readings
):
    def drain_stream(name):
        consumed_rows = []
        Stream.of(
            table,
            warehouse.checkpoint(name),
            lambda batch_df, _: consumed_rows.extend(batch_df.collect()),
        ).drain()
        return sorted(row.name for row in consumed_rows)

    table.append(readings((1, "read", 1), (1, "read, then deleted", 0)))
    assert drain_stream("early") == ["read", "read, then deleted"]
    table.append(readings((1, "unread", 1), (1, "deleted unread", 0)))
    assert delete_stored(table, F.col("value") == 0) == 2
    assert [drain_stream("early"), drain_stream("early"), drain_stream("late")] == [
        ["unread"],
        [],
        ["read", "unread"],
    ]


@pytest.mark.parametrize(
    ("condition", "updated"),
    [
        (lambda: is_newer("value"), {"up"}),
        (lambda: any_column_differs(["value"]), {"up", "down", "filled", "cleared"}),
    ],
    ids=["newer", "differs"],
)
def test_upsert_updates_only_rows_matching_condition(readings, condition, updated):
    existing = {
        "up": 1,
        "down": 2,
        "same": 3,
        "filled": None,
        "cleared": 4,
        "unknown": None,
        "absent": 5,
    }
    incoming = {
        "up": 2,
        "down": 1,
        "same": 3,
        "filled": 1,
        "cleared": None,
        "unknown": None,
        "new": None,
    }
    existing_df, incoming_df = (
        readings(*((day, *item) for item in values.items()))
        for day, values in enumerate([existing, incoming])
    )
    actions = dict.fromkeys(existing, "unchanged") | dict.fromkeys(updated, "updated")
    expected = [
        (
            (1, name, incoming[name], action)
            if name in updated | {"new"}
            else (0, name, existing[name], action)
        )
        for name, action in (actions | {"absent": "kept", "new": "inserted"}).items()
    ]
    assert collect_sorted(
        upsert(existing_df, incoming_df, ["name"], condition())
    ) == sorted(expected)


def test_insert_only_and_range_merges(readings):
    existing_df = readings((1, "a", 1), (2, "b", 1), (None, "c", 1))
    incoming_df = readings((1, "a", 2), (2, "d", 2))
    assert collect_sorted(absent_from(existing_df, incoming_df, ["name"]), "name") == [
        ("d",)
    ]
    assert collect_sorted(
        replace_where(existing_df, incoming_df, F.col("day") == 2)
    ) == [(None, "c", 1), (1, "a", 1), (2, "d", 2)]


def test_export_writes_geojson_and_overwrites_only_exported_dates(spark, tmp_path):
    for pings in (
        [make_ping("old", 0), make_ping("next day", 24 * 60)],
        *[[make_ping("new", 0), make_ping("new", 1, OUTSIDE)]] * 2,
    ):
        export_tracks(
            build_daily_polylines(create_df(spark, "ping_history", pings)),
            str(tmp_path),
        )

    files = sorted(file for file in tmp_path.rglob("[!.]*") if file.is_file())
    geometries = [
        (file.parent, json.loads(line)["geometry"])
        for file in files
        for line in file.read_text().splitlines()
    ]
    inside = list(INSIDE[::-1])
    outside = list(OUTSIDE[::-1])
    assert geometries == [
        (
            tmp_path / "date=2025-11-03",
            {"type": "LineString", "coordinates": [inside, outside]},
        ),
        (tmp_path / "date=2025-11-04", {"type": "Point", "coordinates": inside}),
    ]
    assert collect_sorted(read_tracks(spark, str(tmp_path)), "truck_id", "points") == [
        ("new", 2),
        ("next day", 1),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={"spark.master": master, "spark.sql.warehouse.dir": "file:/warehouse"}
        )

    assert (
        get_checkpoint_dir(make_stub_session("local[2]")) == "file:/warehouse/scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_stub_session("yarn"))
