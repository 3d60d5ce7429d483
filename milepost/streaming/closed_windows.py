"""Append-only region windows, published once for consumers that cannot handle updates.

A window closes a fixed grace period after its end, measured in ingestion time (``_ingested_at``). Spark's built-in
watermark follows event time, which a single tracker with a fast clock can advance, and the rows it drops depend on
batch boundaries. The state is one count per truck and open window; late pings go to a side table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.regions import aggregate_truck_counts, window_end, window_start
from milepost.fleet.trucks import with_region
from milepost.functions.clock import MINUTE, day_number, shift_time
from milepost.sources.batch import Batch
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.layouts import SILVER, date_partition
from milepost.warehouse.tables import Warehouse

PUBLISHED = TableLayout(
    """
    window_start TIMESTAMP NOT NULL, window_end TIMESTAMP NOT NULL, region STRING NOT NULL,
    pings BIGINT NOT NULL, trucks BIGINT NOT NULL
    """,
    partition_by={"window_date": date_partition("window_start")},
    sort_by=("window_start",),
)
PENDING = TableLayout(
    "window_start TIMESTAMP NOT NULL, truck_id STRING NOT NULL, pings BIGINT NOT NULL"
)
LATE = TableLayout(SILVER.columns, SILVER.partition_by)


class ClosedWindowTables(NamedTuple):
    """Output and state tables. Every ping is accounted for in exactly one of them."""

    published: Table
    pending: Table
    late: Table


def publish_closed_windows(
    warehouse: Warehouse, minutes: int = 5, grace_minutes: int = 60
) -> ClosedWindowTables:
    """Process new silver pings and publish the windows whose grace period has expired in ingestion time."""
    name = f"closed_windows_{minutes}m"
    published, pending, late = tables = ClosedWindowTables(
        warehouse.table(name, PUBLISHED),
        warehouse.table(f"{name}_pending", PENDING),
        warehouse.table(f"{name}_late_pings", LATE),
    )
    deadline = shift_time("window_start", (minutes + grace_minutes) * MINUTE)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Published windows stay closed, even if a load is delivered out of order.
        latest_partition = sorted(published.partitions(), key=day_number)[-1:]
        watermark = _max_timestamp_literal(published.read(latest_partition), deadline)
        is_closed = deadline <= F.greatest(
            watermark, _max_timestamp_literal(batch_df, F.col("_ingested_at"))
        )
        is_on_time = F.equal_null(
            F.greatest("_ingested_at", watermark) < deadline, F.lit(True)
        )

        pings = batch_df.select("*", window_start(minutes))
        new = pings.filter(is_on_time).selectExpr(
            "window_start", "truck_id", "1L AS pings"
        )
        counts = (
            pending.read()
            .unionByName(new)
            .groupBy("window_start", "truck_id")
            .agg(F.sum("pings").alias("pings"))
        )
        closed_windows = aggregate_truck_counts(
            with_region(counts.filter(is_closed), warehouse.details.read()),
            ["window_start", "region"],
        )

        late.append(batch.keep("late", pings.filter(~is_on_time)), batch)
        published.append(
            batch.keep("closed", closed_windows.select("*", window_end(minutes))), batch
        )
        pending.replace(counts.filter(~is_closed), batch=batch)

    Stream.of(warehouse.silver, warehouse.checkpoint(name), write_batch).drain()
    return tables


def _max_timestamp_literal(df: DataFrame, timestamp_col: Column) -> Column:
    """Return the maximum of ``timestamp_col`` as a literal, or null if ``df`` is empty."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(F.max(timestamp_col))).first()[0]).cast("long")
    )
