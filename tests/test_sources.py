"""Test input tables, landing files and replay."""

from milepost.limits import BYTES_PER_BATCH, ROWS_PER_GROUP
from milepost.plans.monitoring import stream_lag_alerts
from milepost.sources.landing import write_landing_files, upload_name
from milepost.sources.replay import split_by_arrival_time, split_by_row_count
from milepost.streaming.bronze import ingest_files
from milepost.warehouse.tables import Warehouse
from tests.support import at_minute, collect_sorted, create_df, make_ping


def test_each_upload_is_written_as_one_file_in_line_order(spark, tmp_path):
    lines = [
        (name, n, at_minute(0), f"{name} é {n}")
        for n in range(30, 0, -1)
        for name in ("a", "b")
    ]
    write_landing_files(create_df(spark, "landing_lines", lines), str(tmp_path))
    file_contents = sorted(
        file.read_text(encoding="utf-8").splitlines()
        for file in tmp_path.rglob("part-*")
    )
    assert file_contents == [
        [f"{name} é {n}" for n in range(1, 31)] for name in ("a", "b")
    ]


def test_upload_has_one_source_file_regardless_of_size_and_name(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_GROUP, 4)
    session.conf.set(BYTES_PER_BATCH, 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = ["plain.json", "車両位置情報" * 13 + ".json", "a b+c%20=?~_.json", "_x"]
    lines = [(name, n, at_minute(0), "{}") for name in names for n in range(1, 21)]
    write_landing_files(create_df(session, "landing_lines", lines), str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) > 2 * len(names)

    warehouse = Warehouse.in_scratch(session)
    ingest_files(warehouse, str(tmp_path))
    uploads = warehouse.bronze.read().groupBy("_source_file").count()
    assert collect_sorted(
        uploads.select(upload_name("_source_file"), "count")
    ) == sorted((name, 20) for name in names)
    assert warehouse.bronze.read().select("_ingested_at").distinct().count() == 3


def test_split_by_row_count_keeps_ingest_runs_intact_and_ordered(spark):
    ingest_times = [
        at_minute(30),
        None,
        at_minute(0),
        at_minute(0),
        at_minute(0),
        at_minute(0),
        at_minute(15),
        at_minute(45),
        at_minute(45),
    ]
    batches = split_by_row_count(
        create_df(spark, "_ingested_at TIMESTAMP", zip(ingest_times)), 3
    )
    expected = [
        [None],
        [at_minute(0)] * 4,
        [at_minute(15), at_minute(30)],
        [at_minute(45)] * 2,
    ]
    assert [
        ([ts for (ts,) in collect_sorted(batch_df)], size) for batch_df, size in batches
    ] == [(batch, len(batch)) for batch in expected]


def test_split_by_arrival_time_keeps_ingest_runs_intact_and_ordered(spark):
    pings = [
        make_ping("A", -n, arrives=minute)
        for n, minute in enumerate([60, 0, 30, 30, 0, 59])
    ]
    batches = [
        collect_sorted(batch_df, "_ingested_at")
        for batch_df in split_by_arrival_time(
            create_df(spark, "ping_history", pings), 3
        )
    ]
    assert batches == [
        [(at_minute(minute),) for minute in minutes]
        for minutes in ([0, 0], [30, 30], [59, 60])
    ]


def test_input_table_can_be_multi_file_directory(spark, tmp_path):
    pings = create_df(
        spark,
        "ping_history",
        [make_ping("A", minute, arrives=45) for minute in range(40)],
    )
    pings.repartition(3).write.parquet(f"{tmp_path}/ping_history.parquet")
    assert collect_sorted(
        stream_lag_alerts(spark, f"{tmp_path}/"), "pings", "delayed", "alert"
    ) == [(40, 15, True)]
