"""Current and historical truck positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.trucks import with_details
from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import HOUR, round_down
from milepost.functions.geo import Box
from milepost.operators.ranking import last_per_key

# Default geofence monitored by dispatch.
DOWNTOWN = Box(41.80, 41.95, -87.75, -87.55)


def get_latest_pings(pings: DataFrame) -> DataFrame:
    """Return each truck's latest ping by ``event_ts``, regardless of arrival order."""
    return last_per_key(pings.select(*PING_COLUMNS), ["truck_id"], "event_ts")


def with_geofence_flag(positions: DataFrame, box: Box) -> DataFrame:
    return positions.withColumn("in_geofence", box.contains())


def get_current_positions(pings: DataFrame, details: DataFrame, box: Box) -> DataFrame:
    """Return each truck's latest ping with its attributes and geofence flag. Only the latest pings are joined."""
    return with_geofence_flag(with_details(get_latest_pings(pings), details), box)


def build_hourly_snapshots(
    pings: DataFrame, box: Box, max_age_hours: int = 6
) -> DataFrame:
    """Forward-fill each truck's last known position to every hour boundary while it is under ``max_age_hours`` old.

    The window sorts only one ping per truck and hour, regardless of ping frequency.
    """
    hour_ceiling = round_down(F.unix_micros("event_ts") + (HOUR - 1), HOUR)
    hourly_pings = last_per_key(
        pings.select(*PING_COLUMNS, hour_ceiling.alias("hour")),
        ["truck_id", "hour"],
        "event_ts",
    )
    superseded_at = F.lead("hour").over(Window.partitionBy("truck_id").orderBy("hour"))
    snapshots = (
        hourly_pings.withColumn(
            "until", F.least(superseded_at, F.col("hour") + max_age_hours * HOUR) - HOUR
        )
        .withColumn("snapshot", F.explode(F.sequence("hour", "until", F.lit(HOUR))))
        .select(F.timestamp_micros("snapshot").alias("snapshot_ts"), *PING_COLUMNS)
    )
    return with_geofence_flag(snapshots, box)
