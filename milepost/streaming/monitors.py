"""Monitor feed health: ingestion lag and reject rate.

Both monitors are streaming aggregations. Their state is one small row per ingest run or hour, so they need no
watermark, and each batch upserts only the changed rows. They read from silver and bronze unless given a stream.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.validation import classify
from milepost.functions.clock import HOUR, floor_time, seconds_between
from milepost.sources.batch import Batch
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.layouts import date_partition
from milepost.warehouse.tables import Warehouse, upsert_rows

LAG_MONITOR = TableLayout(
    """
    _ingested_at TIMESTAMP NOT NULL, pings BIGINT, delayed BIGINT,
    min_lag_seconds DOUBLE, max_lag_seconds DOUBLE, alert BOOLEAN
    """,
    partition_by={"ingest_date": date_partition("_ingested_at")},
    sort_by=("_ingested_at",),
)
REJECT_MONITOR = TableLayout(
    "hour_start TIMESTAMP NOT NULL, received BIGINT, quarantined BIGINT, rejected_pct DOUBLE, alert BOOLEAN",
    partition_by={"ingest_date": date_partition("hour_start")},
    sort_by=("hour_start",),
)


def monitor_lag(
    warehouse: Warehouse,
    pings: DataFrame | None = None,
    delay_seconds: int = 1800,
    alert_pct: int = 25,
) -> Table:
    """Track ingestion lag per run, alerting if over ``alert_pct`` percent of its pings exceed ``delay_seconds``."""
    if pings is None:
        pings = warehouse.silver.stream(warehouse.checkpoint("lag_monitor"))
    lag_seconds = seconds_between("event_ts", "_ingested_at")
    by_run = pings.filter("_ingested_at IS NOT NULL").groupBy("_ingested_at")
    metrics_df = by_run.agg(
        F.count("*").alias("pings"),
        F.count_if(lag_seconds > delay_seconds).alias("delayed"),
        F.min(lag_seconds).alias("min_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )
    flagged_df = metrics_df.withColumn(
        "alert", F.expr(f"100 * delayed > {alert_pct} * pings")
    )
    return _update_monitor_table(
        warehouse, "lag_monitor", LAG_MONITOR, flagged_df, "_ingested_at"
    )


def monitor_rejects(
    warehouse: Warehouse, bronze_df: DataFrame | None = None, alert_pct: int = 10
) -> Table:
    """Track the percentage of rows that fail validation per ingestion hour, alerting if it exceeds ``alert_pct``."""
    if bronze_df is None:
        bronze_df = warehouse.bronze.stream(warehouse.checkpoint("reject_monitor"))
    by_hour = classify(bronze_df).groupBy(
        floor_time("_ingested_at", HOUR).alias("hour_start")
    )
    metrics_df = by_hour.agg(
        F.count("*").alias("received"), F.count("reason").alias("quarantined")
    ).selectExpr(
        "*",
        "100 * quarantined / received AS rejected_pct",
        f"100 * quarantined > {alert_pct} * received AS alert",
    )
    return _update_monitor_table(
        warehouse, "reject_monitor", REJECT_MONITOR, metrics_df, "hour_start"
    )


def _update_monitor_table(
    warehouse: Warehouse, name: str, layout: TableLayout, df: DataFrame, key: str
) -> Table:
    table = warehouse.table(name, layout)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_rows(table, batch_df, [key], batch)

    Stream(df, warehouse.checkpoint(name), write_batch, output_mode="update").drain()
    return table
