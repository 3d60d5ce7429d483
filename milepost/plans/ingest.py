"""Ingestion plans: files and bus records to bronze, and bronze to silver and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.fleet.validation import (
    PING_COLUMNS,
    select_valid_pings,
    classify,
    select_typed_columns,
)
from milepost.functions.clock import utc_date
from milepost.plans.staging import interrupted
from milepost.sources.inputs import load, load_stream
from milepost.sources.landing import write_landing_files, upload_name
from milepost.sources.replay import replay_loads
from milepost.sources.scratch import cached, new_scratch_path
from milepost.streaming.bronze import ingest_files
from milepost.streaming.bus import OFFSET_KEY, ingest_bus
from milepost.streaming.silver import insert_new_pings, update_silver
from milepost.warehouse.tables import Warehouse

# History rows are stored without a processing time, which distinguishes them from rows that a plan merges in.
_MERGED = "_processed_at IS NOT NULL"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploaded lines as landing files, stream them into bronze, and return bronze with base file names.

    No validation or casting happens here, so that any later rule can be applied to the raw data.
    """
    warehouse = Warehouse.in_scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    write_landing_files(load(spark, data_dir, "landing_lines"), landing_dir)
    ingest_files(warehouse, landing_dir)
    return (
        warehouse.bronze.read()
        .withColumn("_source_file", upload_name("_source_file"))
        .drop("_ingested_at")
    )


def bus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bus records into bronze, silver and quarantine, and return each typed ping with any rejection reason.

    The bus has at-least-once delivery, so records are identified by partition and offset.
    """
    bronze = ingest_bus(
        Warehouse.in_scratch(spark), load_stream(spark, data_dir, "bus_records")
    )
    return select_typed_columns(classify(bronze.read())).select(
        *OFFSET_KEY, *PING_COLUMNS, "reason"
    )


def silver_validate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog in arrival order into a silver table seeded with the history, and return the inserted rows.

    A truck has only one position at a time, so the merge key is truck and event time. The first record ingested is
    kept, and existing rows are never updated.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    replay_loads(
        load(spark, data_dir, "bronze_backlog"),
        warehouse.bronze,
        lambda: update_silver(warehouse),
    )
    return warehouse.silver.read().filter(_MERGED).drop("_processed_at")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog, fail the batch after its rejects are written, replay it, and return the quarantine table.

    Rejects have no merge key, so the write must be idempotent per batch.
    """
    warehouse = Warehouse.in_scratch(spark)
    backlog = load_stream(spark, data_dir, "bronze_backlog")
    with interrupted(load(spark, data_dir, "bronze_backlog")) as inject_failure:
        update_silver(warehouse, backlog, after_rejects=inject_failure)
    update_silver(warehouse, backlog)
    return warehouse.quarantine.read().drop("_quarantined_at")


def silver_replay_renamed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog twice under different stream names, and return row counts for each run.

    Renaming the stream is how bronze is reprocessed after a rule change. Silver inserts no duplicates, but rejects
    are quarantined again.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)

    def count_rows() -> tuple[int, int]:
        return warehouse.silver.read().count(), warehouse.quarantine.read().count()

    def run_stream(stream_name: str) -> DataFrame:
        silver_before, quarantine_before = count_rows()
        rows_read = update_silver(
            warehouse, load_stream(spark, data_dir, "bronze_backlog"), stream_name
        )
        silver_rows, quarantine_rows = count_rows()
        quarantined = quarantine_rows - quarantine_before
        inserted = silver_rows - silver_before
        metrics = {
            "rows_read": rows_read,
            "quarantined": quarantined,
            "inserted": inserted,
            "duplicates": rows_read - quarantined - inserted,
            "silver_rows": silver_rows,
            "quarantine_rows": quarantine_rows,
        }
        columns = (
            F.lit(value).cast("long").alias(name) for name, value in metrics.items()
        )
        return spark.range(1).select(F.lit(stream_name).alias("stream_name"), *columns)

    return run_stream("silver").union(run_stream("silver_replay"))


def silver_merge_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history by date and truck, merge the backlog into the affected dates only, and summarize each date.

    With this layout, merge cost depends on the date partitions touched rather than the size of the history.
    """
    silver = Warehouse.in_scratch(spark).silver
    silver.append(load(spark, data_dir, "ping_history"))
    with cached(
        select_valid_pings(classify(load(spark, data_dir, "bronze_backlog")))
    ) as backlog:
        affected_dates = insert_new_pings(silver, backlog)
    return (
        silver.read()
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.expr(f"count_if(NOT {_MERGED}) AS rows_before"),
            F.expr(f"count_if({_MERGED}) AS inserted"),
            F.count("*").alias("rows_after"),
            F.count_distinct("truck_id").alias("trucks"),
        )
        .withColumn("touched", F.col("event_date").cast("string").isin(affected_dates))
    )


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    warehouse.silver.append(load(spark, data_dir, "ping_history"), arrange=False)
    return warehouse
