"""Publish append-only geofence entry and exit events for dispatch.

The state is each truck's latest ping. Out-of-order pings are ignored, since including them would change crossings
that were already published.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.arrivals import flag_out_of_order_pings
from milepost.fleet.movement import GPS_FIX_COLUMNS, TRUCK_TIMELINE
from milepost.fleet.positions import with_geofence_flag
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import min_timestamp
from milepost.functions.geo import Box
from milepost.operators.joins import join_lookup
from milepost.operators.timeline import lag_columns
from milepost.sources.batch import Batch
from milepost.sources.scratch import materialize
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.warehouse.layouts import CLEAN_COLUMNS, SILVER
from milepost.warehouse.tables import Warehouse

CROSSINGS = TableLayout(
    f"{CLEAN_COLUMNS}, crossing STRING NOT NULL, previous_ts TIMESTAMP NOT NULL",
    SILVER.partition_by,
    SILVER.sort_by,
)
LATEST_PINGS = TableLayout(CLEAN_COLUMNS)


def detect_crossings(pings: DataFrame, box: Box) -> DataFrame:
    """Return the pings where a truck entered or exited ``box`` since its previous ping, ignoring out-of-order pings."""
    in_order_pings = (
        flag_out_of_order_pings(pings)
        .filter("overtaken_by IS NULL")
        .select(*PING_COLUMNS)
    )
    return (
        TRUCK_TIMELINE.annotate(
            with_geofence_flag(in_order_pings, box),
            **lag_columns("event_ts", "in_geofence"),
        )
        .filter("in_geofence != prev_in_geofence")
        .selectExpr(
            *PING_COLUMNS,
            "if(in_geofence, 'enter', 'exit') AS crossing",
            "prev_event_ts AS previous_ts",
        )
    )


def announce_crossings(warehouse: Warehouse, box: Box) -> Table:
    """Append the crossings detected in new silver pings to the crossings table, and return that table."""
    crossings_table = warehouse.table("geofence_crossings", CROSSINGS)
    state_table = warehouse.table("geofence_crossings_state", LATEST_PINGS)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_df = state_table.read().withColumn("_ingested_at", min_timestamp())
        pings = batch_df.select(*state_df.columns).unionByName(state_df)
        latest_fix_aggs = [
            F.max_by(column, "event_ts").alias(column) for column in GPS_FIX_COLUMNS
        ]
        on_both_sides = (F.min(box.contains()) != F.max(box.contains())).alias(
            "on_both_sides"
        )
        latest_pings = materialize(
            pings.groupBy("truck_id").agg(*latest_fix_aggs, on_both_sides)
        )
        # Most trucks in a large fleet are far from the geofence, so filter them out to avoid sorting their pings.
        candidate_pings = join_lookup(
            pings, latest_pings.filter("on_both_sides").select("truck_id"), ["truck_id"]
        )
        crossings_table.append(
            batch.keep("crossings", detect_crossings(candidate_pings, box)), batch
        )
        state_table.replace(latest_pings, batch=batch)

    Stream.of(
        warehouse.silver, warehouse.checkpoint("geofence_crossings"), write_batch
    ).drain()
    return crossings_table
