"""Sliding-window counts of active trucks and trucks inside the geofence, per region."""

from pyspark.sql import DataFrame

from milepost.fleet.regions import (
    aggregate_sliding_windows,
    explode_sliding_window_starts,
)
from milepost.functions.clock import MINUTE
from milepost.functions.geo import Box
from milepost.sources.batch import Batch
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.hours import Hours
from milepost.warehouse.layouts import date_partition
from milepost.warehouse.tables import Warehouse

SLIDING_LOAD = TableLayout(
    """
    window_start TIMESTAMP NOT NULL, window_end TIMESTAMP NOT NULL, region STRING NOT NULL,
    pings BIGINT NOT NULL, trucks BIGINT NOT NULL, trucks_in_geofence BIGINT NOT NULL
    """,
    partition_by={"window_date": date_partition("window_start")},
    sort_by=("window_start",),
)


def update_sliding_load(
    warehouse: Warehouse, box: Box, minutes: int = 15, every: int = 5
) -> Table:
    """Recompute the sliding windows for the hours affected by new silver pings, and return the window table."""
    table_name = f"sliding_load_{minutes}m_every_{every}m"
    table = warehouse.table(table_name, SLIDING_LOAD)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        hours = Hours.of(
            batch_df.select(
                explode_sliding_window_starts("event_ts", minutes, every).alias(
                    "window_start"
                )
            ),
            "window_start",
        )
        if hours:
            pings = hours.read(warehouse.silver, "event_ts", overhang=minutes * MINUTE)
            windows = aggregate_sliding_windows(
                pings, warehouse.details.read(), box, minutes, every
            )
            hours.replace(table, "window_start", windows, batch)

    Stream.of(
        warehouse.silver, warehouse.checkpoint(table_name), write_batch, "event_ts"
    ).drain()
    return table
