"""Safe table maintenance: migrations, rollbacks, imports, retractions, repairs and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.fleet.positions import DOWNTOWN, with_geofence_flag, get_latest_pings
from milepost.fleet.trucks import with_details
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import utc
from milepost.job import update_gold
from milepost.operators.conform import with_violations
from milepost.plans.outside_reader import summarise_layers
from milepost.plans.staging import create_warehouse_with_details
from milepost.sources.inputs import load, load_all, load_stream
from milepost.sources.scratch import materialize
from milepost.streaming.positions import upsert_positions, refresh_geofence_flags
from milepost.streaming.silver import update_silver
from milepost.warehouse.aliases import merge_aliases
from milepost.warehouse.migrations import migrate, promote_rescued_numeric_field
from milepost.warehouse.tables import Warehouse
from milepost.warehouse.upkeep import archive_history, repair_quarantine, withdraw_runs

BAD_RUNS = (utc("2025-11-04 14:00"), utc("2025-11-04 20:00"))
FULL_RESOLUTION_FROM = utc("2025-11-02")


def migrate_add_geofence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy positions with the first release's schema, migrate to the current one, and return them.

    The flag column is added and then backfilled where null. Both steps are idempotent, so an interrupted migration
    can be rerun.
    """
    warehouse = Warehouse.in_scratch(spark)
    migrate(warehouse, up_to=1)
    warehouse.positions.replace(load(spark, data_dir, "position_store"))
    migrate(warehouse)
    return warehouse.positions.read()


def position_rollback_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert positions as a writer that predates the geofence flag would, then refresh the stale flags.

    This simulates a release rollback followed by a roll-forward, which must preserve the table's newer column.
    """
    legacy_positions, pings, details = load_all(
        spark, data_dir, "position_store", "ping_history", "truck_details"
    )
    positions = Warehouse.in_scratch(spark).positions
    positions.replace(with_geofence_flag(legacy_positions, DOWNTOWN))
    upsert_positions(positions, with_details(get_latest_pings(pings), details))
    rollback_flags = materialize(
        positions.read().selectExpr("truck_id", "in_geofence AS flag_after_rollback")
    )
    refresh_geofence_flags(positions, DOWNTOWN)

    comparison_df = positions.read().join(rollback_flags, "truck_id")
    repaired_expr = "flag_after_rollback IS DISTINCT FROM in_geofence AS repaired"
    return comparison_df.selectExpr(
        *PING_COLUMNS, "driver", "flag_after_rollback", "in_geofence", repaired_expr
    )


def table_layout_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform legacy positions to the silver schema, append the valid rows, and return all rows with any violations.

    A single null in a required column fails the entire write, so imports are validated first.
    """
    silver = Warehouse.in_scratch(spark).silver
    conformed_df = with_violations(
        load(spark, data_dir, "position_store"), silver.schema
    )
    silver.append(conformed_df.filter("violations IS NULL"))
    return conformed_df


def retract_bad_load(
    spark: SparkSession, data_dir: str, bad_runs: tuple[datetime, datetime] = BAD_RUNS
) -> DataFrame:
    """Build silver and gold, retract the bad ingest runs, and return the resulting position of each affected truck.

    This is the only operation that can revert a truck to an older position or remove it from the position table.
    """
    warehouse = _create_populated_warehouse(spark, data_dir)
    before = materialize(
        warehouse.positions.read().selectExpr("truck_id", "event_ts AS old_event_ts")
    )

    removed = (
        withdraw_runs(warehouse, *bad_runs, DOWNTOWN)
        .groupBy("truck_id")
        .agg(F.count("*").alias("removed"))
    )
    return removed.join(before, "truck_id").join(
        warehouse.positions.read().select(*PING_COLUMNS), "truck_id", "left"
    )


def merge_truck_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, merge misspelled ids into canonical ids, and return each alias with its truck's position.

    Until merged, each misspelled id appears as a separate truck and is counted under an unknown region.
    """
    warehouse = _create_populated_warehouse(spark, data_dir)
    merged_aliases = merge_aliases(warehouse, DOWNTOWN)
    positions = warehouse.positions.read().select(*PING_COLUMNS, "region")
    return merged_aliases.join(positions, "truck_id").select(
        *merged_aliases.columns, *positions.columns[1:]
    )


def tables_for_sql_clients(
    spark: SparkSession, data_dir: str, bad_runs: tuple[datetime, datetime] = BAD_RUNS
) -> DataFrame:
    """Count the rows visible to an external client after the initial load, a retraction and a backlog load.

    Dashboards and analysts read the table directories directly, so these must never contain replaced or retracted rows.
    """
    warehouse = _create_populated_warehouse(spark, data_dir)
    migrate(warehouse)

    def snapshot_counts(stage: int) -> DataFrame:
        return materialize(
            summarise_layers(spark, warehouse.tables).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    initial_counts = snapshot_counts(1)
    withdraw_runs(warehouse, *bad_runs, DOWNTOWN)
    counts_after_retraction = snapshot_counts(2)
    warehouse.bronze.append(load(spark, data_dir, "bronze_backlog"))
    update_silver(warehouse)
    update_gold(warehouse, 5, DOWNTOWN)
    return initial_counts.union(counts_after_retraction).union(snapshot_counts(3))


def promote_rescued_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``speed_kph`` column to bronze and backfill it from the rescued data of existing rows.

    Bronze retains unknown fields as rescued data, so a new column can be backfilled for rows that predate it.
    """
    bronze = Warehouse.in_scratch(spark).bronze
    bronze.append(load(spark, data_dir, "bronze_backlog"))
    promote_rescued_numeric_field(bronze, "speed_kph")
    return bronze.read().select("truck_id", "event_ts", "_source_file", "speed_kph")


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog, then recover and return the pings quarantined only for known format errors.

    The known errors are timestamps in epoch milliseconds and coordinates with a decimal comma.
    """
    warehouse = Warehouse.in_scratch(spark)
    warehouse.silver.append(load(spark, data_dir, "ping_history"), arrange=False)
    update_silver(warehouse, load_stream(spark, data_dir, "bronze_backlog"))
    return repair_quarantine(warehouse)


def history_retention(
    spark: SparkSession, data_dir: str, keep_from: datetime = FULL_RESOLUTION_FROM
) -> DataFrame:
    """Archive and return the history, downsampled before ``keep_from`` to one ping per truck every 15 minutes.

    Old tracks are rarely needed at full resolution. ``stands_for`` preserves ping counts after downsampling.
    """
    return archive_history(
        Warehouse.in_scratch(spark), load(spark, data_dir, "ping_history"), keep_from
    ).read()


def _create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the ping history in silver, the truck details and both gold tables."""
    warehouse = create_warehouse_with_details(spark, data_dir)
    warehouse.silver.append(load(spark, data_dir, "ping_history"), arrange=False)
    update_gold(warehouse, 5, DOWNTOWN)
    return warehouse
