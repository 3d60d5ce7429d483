"""Sessionize each truck's pings into activity sessions separated by an inactivity gap.

Spark's session windows require a watermark and drop late data. Here the session table serves as the state, so an
arbitrarily late ping can still extend a session or merge two.
"""

from collections.abc import Collection
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.clock import (
    DAY,
    MINUTE,
    day_number,
    floor_time,
    micros_between,
    shift_time,
    utc_date,
)
from milepost.sources.batch import Batch
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.layouts import date_partition
from milepost.warehouse.tables import Warehouse

SESSIONS = TableLayout(
    "truck_id STRING NOT NULL, start_ts TIMESTAMP NOT NULL, end_ts TIMESTAMP NOT NULL, pings BIGINT NOT NULL",
    partition_by={"end_date": date_partition("end_ts")},
    sort_by=("truck_id", "start_ts"),
)


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each truck's sessions that overlap or are at most ``gap_micros`` apart.

    Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them leaves only a few dozen
    rows per truck and day to sort, regardless of ping frequency.
    """
    aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("pings").alias("pings"),
    ]
    truck_window = Window.partitionBy("truck_id").orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("truck_id", floor_time("start_ts", gap_micros).alias("period"))
        .agg(*aggs)
        .withColumn("opens", micros_between(prev_max_end, "start_ts") > gap_micros)
        .withColumn("session", F.count_if("opens").over(truck_window))
        .groupBy("truck_id", "session")
        .agg(*aggs)
        .drop("session")
    )


def update_sessions(warehouse: Warehouse, gap_minutes: int = 30) -> Table:
    """Merge new silver pings into the session table and return it. Only partitions that can change are rewritten."""
    table = warehouse.table("activity_sessions", SESSIONS)
    gap_micros = gap_minutes * MINUTE

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_sessions = batch_df.selectExpr(
            "truck_id", "event_ts AS start_ts", "event_ts AS end_ts", "1L AS pings"
        )
        dates = table.partition_sizes(new_sessions)
        if dates:
            first_day = min(map(day_number, dates)) - ceil(gap_micros / DAY)
            recent_sessions = table.read(
                [date for date in table.partitions() if day_number(date) >= first_day]
            )
            dates |= table.partition_sizes(
                recent_sessions.filter(_may_overlap_dates(dates, gap_micros))
            )
            table.replace(
                merge_sessions(table.read(dates).unionByName(new_sessions), gap_micros),
                dates,
                batch,
            )

    Stream.of(
        warehouse.silver,
        warehouse.checkpoint("activity_sessions"),
        write_batch,
        "truck_id",
        "event_ts",
    ).drain()
    return table


def _may_overlap_dates(dates: Collection[str], gap_micros: int) -> Column:
    """Return a predicate matching sessions that a ping on any of ``dates`` could belong to."""
    start = utc_date(shift_time("start_ts", -gap_micros))
    end = utc_date(shift_time("end_ts", gap_micros))
    return F.exists(
        F.lit(list(dates)).cast("array<date>"), lambda date: date.between(start, end)
    )
