"""Detect whether a tracker recovered shortly after losing its GPS fix.

Lost fixes stream in from quarantine and valid pings from silver, in any order and arbitrarily late. A stream-stream
join would need unbounded state on both sides to support that. Since both are already stored, each batch from either
side recomputes the matches for the affected hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import TRUCK_TIMELINE
from milepost.fleet.validation import MISSING_COORDINATES, OUT_OF_RANGE, PING_KEY
from milepost.functions.clock import HOUR, SECOND, floor_time, shift_time
from milepost.functions.parsing import parse_instant
from milepost.sources.batch import Batch
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.hours import Hours
from milepost.warehouse.layouts import date_partition
from milepost.warehouse.tables import Warehouse

RECOVERIES = TableLayout(
    "truck_id STRING NOT NULL, lost_ts TIMESTAMP NOT NULL, recovered_ts TIMESTAMP, clean_pings BIGINT NOT NULL",
    partition_by={"lost_date": date_partition("lost_ts")},
    sort_by=("truck_id", "lost_ts"),
)


def find_lost_fixes(quarantine_df: DataFrame) -> DataFrame:
    """Return the truck ID and event time of records rejected only for missing or out-of-range coordinates."""
    lost_fixes = quarantine_df.filter(
        F.col("reason").isin(MISSING_COORDINATES, OUT_OF_RANGE)
    )
    return lost_fixes.select(
        "truck_id", parse_instant(F.col("event_ts")).alias("event_ts")
    )


def find_recoveries(
    lost_fixes: DataFrame, pings: DataFrame, window_micros: int
) -> DataFrame:
    """For each distinct lost fix, return the count and first timestamp of valid pings up to ``window_micros`` later."""
    matches = TRUCK_TIMELINE.events_after(
        lost_fixes.select(*PING_KEY).distinct(), pings, window_micros
    )
    return matches.withColumnsRenamed(
        {"event_ts": "lost_ts", "first_event": "recovered_ts", "events": "clean_pings"}
    )


def update_recoveries(warehouse: Warehouse, within_seconds: int = 600) -> Table:
    """Update the recoveries table from new quarantine and silver rows, and return it."""
    table = warehouse.table("tracker_recoveries", RECOVERIES)
    window_micros = within_seconds * SECOND

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A row can affect any lost fix in its lookback window. Generate both endpoints of each hour in that window.
        earliest = shift_time("event_ts", -window_micros)
        hour_starts = (
            shift_time(floor_time("event_ts", HOUR), -offset)
            for offset in range(0, window_micros, HOUR)
        )
        bounds = (
            F.greatest(earliest, shift_time(hour, -offset))
            for hour in hour_starts
            for offset in (0, 1)
        )
        affected_ts = F.explode(
            F.array_distinct(F.array("event_ts", earliest, *bounds))
        )
        affected_hours = Hours.of(
            batch_df.select(affected_ts.alias("lost_ts")), "lost_ts"
        )
        if affected_hours:
            stored_df = affected_hours.read(table, "lost_ts").selectExpr(
                "truck_id", "lost_ts AS event_ts"
            )
            lost_fixes = stored_df.unionByName(batch_df.filter("lost").drop("lost"))
            pings = affected_hours.read(
                warehouse.silver, "event_ts", overhang=window_micros
            )
            affected_hours.replace(
                table,
                "lost_ts",
                find_recoveries(lost_fixes, pings, window_micros),
                batch,
            )

    checkpoint = warehouse.checkpoint("tracker_recoveries")
    lost_fix_stream = find_lost_fixes(
        warehouse.quarantine.stream(checkpoint)
    ).withColumn("lost", F.lit(True))
    ping_stream = warehouse.silver.stream(checkpoint).select(
        *PING_KEY, F.lit(False).alias("lost")
    )
    Stream(lost_fix_stream.unionByName(ping_stream), checkpoint, write_batch).drain()
    return table
