"""Plans for truck details and the two gold tables, covering late data, dimension updates and config changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.fleet import trucks
from milepost.fleet.positions import DOWNTOWN, with_geofence_flag
from milepost.functions.clock import in_period, utc
from milepost.functions.geo import Box
from milepost.plans.staging import create_warehouse_with_details
from milepost.sources.inputs import load, load_all, load_stream
from milepost.sources.replay import replay_loads
from milepost.sources.scratch import materialize
from milepost.streaming.positions import (
    position_stream,
    refresh_geofence_flags,
    update_positions,
)
from milepost.streaming.region_windows import (
    find_affected_windows,
    update_region_windows,
)
from milepost.warehouse.details import upsert_details
from milepost.warehouse.layouts import TRUCK_DETAIL_VERSIONS
from milepost.warehouse.tables import Warehouse

MIDWEEK = utc("2025-11-03")
DELAYED_HOUR = (utc("2025-10-31 14:00"), utc("2025-10-31 15:00"))

_METADATA_COLUMNS = ("updated_at", "_regions_digest")


def truck_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the truck details table, and return every truck with its merge outcome.

    The fleet office sends full records, changed or not. ``updated_at`` advances only when a value changes.
    """
    return upsert_details(
        create_warehouse_with_details(spark, data_dir),
        load(spark, data_dir, "truck_updates"),
    ).trucks


def truck_details_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each truck's SCD Type 2 history, with a validity period for each version.

    The details table holds only current state; this supports point-in-time lookups of who had which truck, and where.
    """
    table = Warehouse.in_scratch(spark).table(
        "truck_details_versions", TRUCK_DETAIL_VERSIONS
    )
    table.replace(
        trucks.build_scd2_history(
            *load_all(spark, data_dir, "truck_details", "truck_updates")
        )
    )
    return table.read()


def gold_truck_position(
    spark: SparkSession, data_dir: str, box: Box = DOWNTOWN
) -> DataFrame:
    """Stream the history into the position table in arrival order, and return the table.

    Dispatch reads this table. It has one row per truck, and a late ping never overwrites a newer position.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    history = load(spark, data_dir, "ping_history")
    replay_loads(history, warehouse.silver, lambda: update_positions(warehouse, box))
    return warehouse.positions.read().drop(*_METADATA_COLUMNS)


def gold_region_pings(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Stream the history into the window table in arrival order, and return the table.

    A ping updates its window however late it arrives. Trucks without a listed region count as ``unknown``.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    history = load(spark, data_dir, "ping_history")
    replay_loads(
        history, warehouse.silver, lambda: update_region_windows(warehouse, minutes)
    )
    return warehouse.region_windows.read().drop(*_METADATA_COLUMNS)


def position_forward_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into a prepopulated position table, and label each row as inserted, advanced or kept.

    Only a strictly newer ping replaces a stored row, which protects positions loaded from another feed.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    before = load(spark, data_dir, "position_store")
    warehouse.positions.replace(with_geofence_flag(before, DOWNTOWN))
    position_stream(
        warehouse, DOWNTOWN, load_stream(spark, data_dir, "ping_history")
    ).drain()

    after = warehouse.positions.read().drop("in_geofence", *_METADATA_COLUMNS)
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN event_ts > old.event_ts THEN 'advanced' ELSE 'kept' END"
    joined = after.join(
        before.select("truck_id", F.struct("event_ts").alias("old")), "truck_id", "left"
    )
    return joined.selectExpr(*after.columns, f"{action_expr} AS action")


def position_live_details(
    spark: SparkSession, data_dir: str, change_at: datetime = MIDWEEK
) -> DataFrame:
    """Update truck details while the position stream runs, and return each position with the stage that wrote it.

    New details are picked up without a restart, but appear for a truck only once a newer ping arrives.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    pings, updates = load_all(spark, data_dir, "ping_history", "truck_updates")
    is_before_change = F.col("_ingested_at") < F.lit(change_at)
    with position_stream(warehouse, DOWNTOWN).running() as query:
        warehouse.silver.append(pings.filter(is_before_change), arrange=False)
        query.processAllAvailable()
        first_stage = materialize(
            warehouse.positions.read().selectExpr("truck_id", "event_ts", "1 AS stage")
        )

        upsert_details(
            warehouse, updates.filter(F.col("changed_at") < F.lit(change_at))
        )
        warehouse.silver.append(pings.filter(~is_before_change), arrange=False)
        query.processAllAvailable()
    positions = warehouse.positions.read().drop("in_geofence", *_METADATA_COLUMNS)
    return positions.join(first_stage, ["truck_id", "event_ts"], "left").fillna(
        {"stage": 2}
    )


def geofence_reflag(
    spark: SparkSession, data_dir: str, new_box: str = "41.85 42.00 -87.70 -87.60"
) -> DataFrame:
    """Apply a new geofence to the stored positions, and return each truck's flag before and after.

    A parked truck sends no new pings, so a changed bounding box has to be applied directly to the table.
    """
    box = Box.parse(new_box)
    positions = Warehouse.in_scratch(spark).positions
    positions.replace(
        with_geofence_flag(load(spark, data_dir, "position_store"), DOWNTOWN)
    )
    before = materialize(
        positions.read().selectExpr("truck_id", "in_geofence AS was_in_geofence")
    )
    refresh_geofence_flags(positions, box)
    joined = positions.read().join(before, "truck_id")
    reflagged_expr = "was_in_geofence IS DISTINCT FROM in_geofence AS reflagged"
    return joined.selectExpr(
        "truck_id",
        "latitude",
        "longitude",
        "was_in_geofence",
        "in_geofence",
        reflagged_expr,
    )


def region_windows_new_size(
    spark: SparkSession, data_dir: str, change_at: datetime = MIDWEEK
) -> DataFrame:
    """Switch from 5-minute to 10-minute windows, backfilling the new size and leaving the old one unchanged.

    This lets consumers of the old size migrate at their own pace.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    pings = load(spark, data_dir, "ping_history")
    is_before_change = F.col("_ingested_at") < F.lit(change_at)
    for batch_filter, minutes in ((is_before_change, 5), (~is_before_change, 10)):
        warehouse.silver.append(pings.filter(batch_filter), arrange=False)
        update_region_windows(warehouse, minutes)
    return warehouse.region_windows.read().drop(*_METADATA_COLUMNS)


def region_recount_after_move(
    spark: SparkSession,
    data_dir: str,
    delayed: tuple[datetime, datetime] = DELAYED_HOUR,
    minutes: int = 5,
) -> DataFrame:
    """Delay some ingest runs until trucks have changed region, and return the windows with a ``recounted`` flag.

    Every window from the first delayed ping to the last is recomputed with the new regions, so that no truck is
    counted in two regions.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    pings, updates = load_all(spark, data_dir, "ping_history", "truck_updates")
    is_delayed = in_period("_ingested_at", *delayed)
    warehouse.silver.append(pings.filter(~is_delayed), arrange=False)
    update_region_windows(warehouse, minutes)

    upsert_details(warehouse, updates)
    warehouse.silver.append(pings.filter(is_delayed), arrange=False)
    update_region_windows(warehouse, minutes)
    is_recounted = (
        find_affected_windows(pings.filter(is_delayed), minutes)
        .surround("window_start")
        .alias("recounted")
    )
    return warehouse.region_windows.read().select(
        "window_start", "region", "pings", "trucks", is_recounted
    )
