"""Update the position table from silver: each truck's latest ping, with its details and geofence flag."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.positions import get_current_positions
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.geo import Box
from milepost.operators.merge import is_newer, upsert
from milepost.sources.batch import Batch
from milepost.sources.table import Table
from milepost.streaming.runner import Stream
from milepost.warehouse.tables import Warehouse, update_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PositionReport:
    trucks: int
    reflagged: int


def upsert_positions(
    table: Table, updates_df: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert positions that are new or strictly newer, so that a late ping never overwrites a more recent position."""
    timestamped_df = updates_df.withColumn("updated_at", F.current_timestamp())
    table.replace(
        upsert(table.read(), timestamped_df, ["truck_id"], is_newer("event_ts")),
        batch=batch,
    )


def refresh_geofence_flags(table: Table, box: Box) -> int:
    """Update the stored geofence flags that do not match ``box``, and return the number of rows updated."""
    in_geofence = box.contains()
    assignments = {"in_geofence": in_geofence, "updated_at": F.current_timestamp()}
    updated_count = update_rows(
        table, ~F.equal_null("in_geofence", in_geofence), assignments
    )
    log.info("positions re-flagged: %d", updated_count)
    return updated_count


def position_stream(
    warehouse: Warehouse, box: Box, pings: DataFrame | None = None
) -> Stream:
    """Build the position stream from ``pings``, or from silver by default. Each batch rereads the truck details."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_positions(
            warehouse.positions,
            get_current_positions(batch_df, warehouse.details.read(), box),
            batch,
        )

    checkpoint = warehouse.checkpoint("positions")
    source_df = warehouse.silver.stream(checkpoint) if pings is None else pings
    return Stream(source_df.select(*PING_COLUMNS), checkpoint, write_batch)


def update_positions(warehouse: Warehouse, box: Box) -> PositionReport:
    """Process new silver pings, then refresh the geofence flag for all trucks, including those with no new pings."""
    position_stream(warehouse, box).drain()
    reflagged_count = refresh_geofence_flags(warehouse.positions, box)
    report = PositionReport(warehouse.positions.read().count(), reflagged_count)
    log.info("%s", report)
    return report
