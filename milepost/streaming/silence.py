"""Open an alert when no pings arrive from a truck within a timeout, and close it when they resume.

The watermark is the latest ``_ingested_at`` across all trucks, so an alert opens without any input from the silent
truck, and a replay raises the same alerts as the live run. The state is each truck's last-seen time.

A repaired quarantine record reaches silver with its original ``_ingested_at``. Such a late arrival can shorten, split
or cancel an alert, but never opens one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.arrivals import INGESTION_TIMELINE
from milepost.functions.clock import MINUTE, shift_time
from milepost.operators.merge import upsert
from milepost.operators.timeline import lead_columns
from milepost.sources.batch import Batch
from milepost.sources.scratch import materialize
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.layouts import date_partition
from milepost.warehouse.tables import Warehouse

ALERTS = TableLayout(
    "truck_id STRING NOT NULL, last_heard_at TIMESTAMP NOT NULL, due_at TIMESTAMP NOT NULL, resumed_at TIMESTAMP",
    partition_by={"due_date": date_partition("due_at")},
    sort_by=("truck_id",),
)
LAST_SEEN = TableLayout("truck_id STRING NOT NULL, _ingested_at TIMESTAMP NOT NULL")

_ALERT_KEY = ["truck_id", "last_heard_at"]


def compute_alert_changes(
    last_seen: DataFrame, arrivals: DataFrame, timeout_micros: int
) -> DataFrame:
    """Return the alerts opened or closed by ``arrivals``, which must hold the ``last_seen`` rows and any later ones."""
    prev_watermark, watermark = (
        df.agg(F.max("_ingested_at")).scalar() for df in (last_seen, arrivals)
    )
    due_at = F.col("due_at")
    resumed_at = F.col("resumed_at")
    is_newly_due = (due_at < watermark) & F.coalesce(
        due_at >= prev_watermark, F.lit(True)
    )
    return (
        INGESTION_TIMELINE.annotate(arrivals, **lead_columns("_ingested_at"))
        .selectExpr(
            "truck_id",
            "_ingested_at AS last_heard_at",
            "next__ingested_at AS resumed_at",
        )
        .withColumn("due_at", shift_time("last_heard_at", timeout_micros))
        .filter(F.coalesce(due_at < resumed_at, is_newly_due))
    )


def find_interrupted_alerts(alerts: DataFrame, late_arrivals: DataFrame) -> DataFrame:
    """Join each closed alert to the late arrivals that fall within its interval, returning one row per match."""
    earliest_arrival = late_arrivals.agg(F.min("_ingested_at")).scalar()
    candidates = alerts.filter(F.col("resumed_at") > earliest_arrival).join(
        late_arrivals, "truck_id"
    )
    return candidates.filter(
        "last_heard_at < _ingested_at AND _ingested_at < resumed_at"
    )


def split_interrupted_alerts(
    interrupted_alerts: DataFrame, timeout_micros: int
) -> DataFrame:
    """Split alerts at their late arrivals, and return the intervals that still exceed the timeout."""
    boundaries = F.explode(
        F.array("last_heard_at", "_ingested_at", "resumed_at")
    ).alias("last_heard_at")
    alert_window = Window.partitionBy("truck_id", "alert").orderBy("last_heard_at")
    return (
        interrupted_alerts.select(
            "truck_id", F.col("due_at").alias("alert"), boundaries
        )
        .distinct()
        .withColumn("resumed_at", F.lead("last_heard_at").over(alert_window))
        .withColumn("due_at", shift_time("last_heard_at", timeout_micros))
        .filter("due_at < resumed_at")
        .drop("alert")
    )


def update_silence_alerts(warehouse: Warehouse, timeout_minutes: int = 120) -> Table:
    """Process new silver pings, update the alert table up to their latest ingestion time, and return it."""
    alerts_table = warehouse.table("silence_alerts", ALERTS)
    state_table = warehouse.table("silence_alerts_state", LAST_SEEN)
    timeout_micros = timeout_minutes * MINUTE

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        last_seen = state_table.read()
        arrivals = materialize(
            batch_df.dropna()
            .unionByName(last_seen)
            .distinct()
            .join(last_seen.toDF("truck_id", "known"), "truck_id", "left")
            .selectExpr(
                *last_seen.columns, "coalesce(_ingested_at < known, false) AS late"
            )
        )
        on_time, late = (
            arrivals.filter(condition).drop("late")
            for condition in ("NOT late", "late")
        )
        interrupted_alerts = find_interrupted_alerts(
            alerts_table.read([] if late.isEmpty() else None), late
        )
        changes = materialize(
            compute_alert_changes(last_seen, on_time, timeout_micros).unionByName(
                split_interrupted_alerts(interrupted_alerts, timeout_micros)
            )
        )
        if dates := alerts_table.partition_sizes(
            changes.select("due_at").union(interrupted_alerts.select("due_at"))
        ):
            uninterrupted_alerts = alerts_table.read(dates).join(
                interrupted_alerts, _ALERT_KEY, "left_anti"
            )
            alerts_table.replace(
                upsert(uninterrupted_alerts, changes, _ALERT_KEY), dates, batch
            )
        state_table.replace(
            on_time.groupBy("truck_id").agg(
                F.max("_ingested_at").alias("_ingested_at")
            ),
            batch=batch,
        )

    Stream.of(
        warehouse.silver,
        warehouse.checkpoint("silence_alerts"),
        write_batch,
        "truck_id",
        "_ingested_at",
    ).drain()
    return alerts_table
