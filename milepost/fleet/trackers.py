"""Detect GPS tracker faults in pings that passed validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import (
    GPS_FIX_COLUMNS,
    MAX_KPH,
    sessionize_steps,
    compute_steps,
)
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import DAY, micros_between, seconds_between, shift_time
from milepost.functions.geo import distance_km
from milepost.operators.timeline import at_end, at_start, lead_columns

MIN_JUMP_KM = 1
# The GPS week number is a 10-bit counter. When it rolls over, old firmware timestamps pings this much too early.
WEEK_ROLLOVER = 1024 * 7 * DAY

# SQL predicates on a ping and its incoming step.
IS_ZERO_POSITION = "latitude = 0 AND longitude = 0"
IS_POSITION_JUMP = f"km > {MIN_JUMP_KM} AND kph > {MAX_KPH}"
IS_SAME_POSITION = "latitude = prev_latitude AND longitude = prev_longitude"


def find_implausible_pings(pings: DataFrame) -> DataFrame:
    """Return pings at (0, 0) and spikes, where both the incoming and outgoing steps are impossibly fast jumps."""
    is_outgoing_jump = f"km_after > {MIN_JUMP_KM} AND try_divide(km_after * 3600, seconds_after) > {MAX_KPH}"
    kind_expr = f"CASE WHEN {IS_ZERO_POSITION} THEN 'zero_position' WHEN {IS_POSITION_JUMP} AND {is_outgoing_jump} THEN 'spike' END"
    outgoing_step_cols = {
        "km_after": distance_km(
            "latitude", "longitude", "next_latitude", "next_longitude"
        ),
        "seconds_after": seconds_between("event_ts", "next_event_ts"),
    }
    return (
        compute_steps(pings, **lead_columns(*GPS_FIX_COLUMNS))
        .withColumns(outgoing_step_cols)
        .selectExpr(
            *PING_COLUMNS, f"{kind_expr} AS kind", "km AS km_before", "km_after"
        )
        .filter("kind IS NOT NULL")
    )


def find_frozen_position_runs(
    pings: DataFrame, min_pings: int = 5, min_seconds: int = 300
) -> DataFrame:
    """Return runs of pings with identical coordinates, and when position updates resumed.

    A working receiver shows some jitter even when parked, so identical coordinates indicate a fault.
    """
    runs = sessionize_steps(
        compute_steps(pings, **lead_columns("event_ts")).filter(IS_SAME_POSITION),
        latitude=(at_start, "latitude"),
        longitude=(at_start, "longitude"),
        resumed_ts=(at_end, "next_event_ts"),
    )
    return runs.filter(
        (F.col("pings") >= min_pings)
        & (seconds_between("start_ts", "end_ts") >= min_seconds)
    )


def find_week_rollover_pings(pings: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Return pings backdated by GPS week rollovers, with a ``corrected_ts`` within ``max_lag_days`` of ingestion."""
    lag = micros_between("event_ts", "_ingested_at")
    return (
        pings.withColumn("rollovers", F.round(lag / WEEK_ROLLOVER).cast("int"))
        .withColumn(
            "corrected_ts", shift_time("event_ts", F.col("rollovers") * WEEK_ROLLOVER)
        )
        .filter(
            (F.col("rollovers") > 0)
            & (
                F.abs(micros_between("corrected_ts", "_ingested_at"))
                <= max_lag_days * DAY
            )
        )
        .select(*PING_COLUMNS, "rollovers", "corrected_ts")
    )
