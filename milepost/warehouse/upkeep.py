"""Table maintenance: roll back bad loads, repair quarantined rows and downsample old history."""

import logging
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.positions import with_geofence_flag, get_latest_pings
from milepost.fleet.trucks import with_details
from milepost.fleet.validation import (
    PING_COLUMNS,
    PING_KEY,
    select_valid_pings,
    repair_and_reclassify,
)
from milepost.functions.clock import MINUTE, day_number, floor_time, in_period
from milepost.functions.geo import Box
from milepost.operators.joins import join_lookup
from milepost.operators.merge import absent_from
from milepost.session import run_concurrently
from milepost.sources.scratch import materialize
from milepost.sources.table import LOAD, TableLayout, Table
from milepost.streaming.region_windows import recompute_windows, list_window_sizes
from milepost.streaming.silver import insert_new_pings, possible_copies
from milepost.warehouse.layouts import CLEAN_COLUMNS, SILVER
from milepost.warehouse.tables import Warehouse, delete_stored

log = logging.getLogger(__name__)

DOWNSAMPLED_PINGS = TableLayout(
    f"{CLEAN_COLUMNS}, stands_for BIGINT NOT NULL", SILVER.partition_by, SILVER.sort_by
)


def withdraw_runs(
    warehouse: Warehouse, start: datetime, end: datetime, geofence: Box
) -> DataFrame:
    """Delete the pings ingested in [start, end) from silver, repair both gold tables, and return the deleted pings.

    Silver is written last because its bad rows identify what needs repair. Rerunning therefore completes an interrupted
    withdrawal and is a no-op after a successful one. Alerts and live views already derived from the bad rows are not
    rolled back.
    """
    period = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(start).alias("start"), F.lit(end).alias("end")
    )
    warehouse.withdrawn_runs.append(
        absent_from(warehouse.withdrawn_runs.read(), period, period.columns)
    )
    is_withdrawn = in_period("_ingested_at", start, end)
    should_keep = ~is_withdrawn | F.isnull("_ingested_at")
    rows_to_delete = materialize(warehouse.silver.read_with_load().filter(is_withdrawn))
    withdrawn_pings = rows_to_delete.drop(LOAD)

    def recompute_all_windows() -> None:
        for minutes in list_window_sizes(warehouse):
            recompute_windows(
                warehouse,
                withdrawn_pings,
                minutes,
                correct=lambda pings: pings.filter(should_keep),
            )

    if not withdrawn_pings.isEmpty():
        run_concurrently(
            warehouse.spark,
            lambda: _roll_back_positions(
                warehouse, withdrawn_pings, should_keep, geofence
            ),
            recompute_all_windows,
        )
        withdrawn_count = delete_stored(warehouse.silver, is_withdrawn, rows_to_delete)
        log.info("pings withdrawn: %d", withdrawn_count)
    return withdrawn_pings


def _roll_back_positions(
    warehouse: Warehouse, withdrawn_pings: DataFrame, should_keep: Column, geofence: Box
) -> None:
    """Reset each position based on a withdrawn ping to the truck's latest remaining ping, or drop it if none exists."""
    positions = warehouse.positions.read()
    affected_trucks = materialize(
        positions.join(withdrawn_pings, list(PING_KEY), "left_semi").select("truck_id")
    )
    latest_pings = get_latest_stored_pings(
        warehouse.silver, affected_trucks, should_keep
    )
    restored = with_geofence_flag(
        with_details(latest_pings, warehouse.details.read()), geofence
    ).withColumn("updated_at", F.now())
    unaffected = positions.join(affected_trucks, "truck_id", "left_anti")
    warehouse.positions.replace(
        unaffected.unionByName(restored, allowMissingColumns=True)
    )


def get_latest_stored_pings(
    silver: Table, trucks: DataFrame, condition: Column
) -> DataFrame:
    """Return the latest ping matching ``condition`` for each truck in ``trucks``.

    Date partitions are scanned newest first, four times as many at each step, stopping once all trucks are found.
    """
    dates = sorted(silver.partitions(), key=day_number)
    num_dates = 2
    result = get_latest_pings(silver.read([]))
    while dates and not trucks.isEmpty():
        pings = join_lookup(
            silver.read(dates[-num_dates:]).filter(condition), trucks, ["truck_id"]
        )
        # Trucks with no ping on these dates get a null event_ts, so the same DataFrame identifies those still missing.
        latest_pings = materialize(
            get_latest_pings(pings.unionByName(trucks, allowMissingColumns=True))
        )
        result = result.unionByName(latest_pings.filter("event_ts IS NOT NULL"))
        trucks = latest_pings.filter("event_ts IS NULL").select("truck_id")
        dates = dates[:-num_dates]
        num_dates = 4 * num_dates
    return result


def repair_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair rows quarantined only because of known tracker formats, and move them into silver.

    Other rejects are left unchanged, as are all rejects from withdrawn runs. Returns each distinct repaired ping with
    its occurrence count (``copies``) and whether its key was already in silver (``already_known``).
    """
    is_withdrawn = _in_withdrawn_run(warehouse)

    def select_repaired(rejects: DataFrame) -> DataFrame:
        return select_valid_pings(repair_and_reclassify(rejects.filter(~is_withdrawn)))

    def select_remaining_rejects(rejects: DataFrame) -> DataFrame:
        reclassified = repair_and_reclassify(
            rejects.withColumnRenamed("reason", "first_reason")
        )
        return reclassified.filter(is_withdrawn | F.isnotnull("reason")).withColumn(
            "reason", F.col("first_reason")
        )

    repaired = materialize(select_repaired(warehouse.quarantine.read()))
    _, existing_keys = possible_copies(warehouse.silver, repaired)
    repaired_keys = repaired.select(
        *PING_KEY, F.lit(True).alias("already_known")
    ).distinct()
    matched_keys = materialize(repaired_keys.join(existing_keys, list(PING_KEY)))
    insert_new_pings(warehouse.silver, repaired)
    repaired_count = warehouse.quarantine.rewrite(
        select_repaired, select_remaining_rejects
    )
    log.info("rejects repaired: %d", repaired_count)

    # The join key can be skewed: a tracker with a stuck clock reports any number of positions under one key.
    ping_counts = repaired.groupBy(*PING_COLUMNS).agg(F.count("*").alias("copies"))
    return join_lookup(ping_counts, matched_keys, PING_KEY, "left").fillna(
        {"already_known": False}
    )


def _in_withdrawn_run(warehouse: Warehouse) -> Column:
    """Return a predicate matching rows ingested during a withdrawn period.

    Withdrawals are triggered manually, so there are few enough periods to collect to the driver.
    """
    periods = (
        warehouse.withdrawn_runs.read()
        .select(F.unix_micros("start"), F.unix_micros("end"))
        .collect()
    )
    predicates = (
        F.unix_micros("_ingested_at").between(start, end - 1) for start, end in periods
    )
    return reduce(or_, predicates, F.lit(False)).eqNullSafe(True)


def downsample_pings(
    pings: DataFrame, cutoff: datetime, minutes: int = 15
) -> DataFrame:
    """Downsample pings before ``cutoff`` to the latest per truck and ``minutes`` bucket, keeping all other pings.

    ``stands_for`` is the number of original pings that each row represents. Existing counts are carried forward, so
    downsampling is idempotent.
    """
    ping_count = (
        F.col("stands_for") if "stands_for" in pings.columns else F.lit(1).cast("long")
    )
    pings = pings.select(*PING_COLUMNS, ping_count.alias("stands_for"))
    is_before_cutoff = F.col("event_ts") < F.lit(cutoff)
    latest_values = [
        F.max_by(column, "event_ts").alias(column)
        for column in ("event_ts", "latitude", "longitude")
    ]
    downsampled = (
        pings.filter(is_before_cutoff)
        .groupBy("truck_id", floor_time("event_ts", minutes * MINUTE).alias("period"))
        .agg(*latest_values, F.sum("stands_for").alias("stands_for"))
    )
    return pings.filter(~is_before_cutoff).unionByName(downsampled.drop("period"))


def archive_history(
    warehouse: Warehouse, pings: DataFrame, keep_from: datetime
) -> Table:
    """Overwrite the long-term archive with ``pings``, downsampled before ``keep_from``. Reruns are idempotent."""
    archive = warehouse.table("thinned_pings", DOWNSAMPLED_PINGS)
    archive.replace(downsample_pings(pings, keep_from))
    return archive
