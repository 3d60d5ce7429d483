"""Fleet dashboard queries over the position and window tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.trucks import coalesce_unknown
from milepost.fleet.validation import select_typed_columns
from milepost.functions.clock import EASTERN, to_local_time
from milepost.operators.ranking import top_n_rows, number_rows, top_n_per_key


def build_fleet_table(positions: DataFrame) -> DataFrame:
    """List every truck with its last ping in US Eastern time, numbered in region and truck id order."""
    display_df = positions.select(
        *("truck_id", "driver", "region", "home_depot", "make", "model"),
        to_local_time("event_ts", EASTERN).alias("last_ping_et"),
        *("latitude", "longitude", "in_geofence"),
    )
    return number_rows(display_df, ["region", "truck_id"])


def count_trucks_by_geofence_status(positions: DataFrame) -> DataFrame:
    return positions.selectExpr(
        "count(*) AS trucks",
        "count_if(in_geofence) AS in_geofence",
        "count_if(NOT in_geofence) AS outside_geofence",
    )


def build_region_chart(windows: DataFrame) -> DataFrame:
    """Sum pings by region and US Eastern window start, for the most recently updated window size.

    When daylight saving time ends, the two windows with the same local start time are summed.
    """
    latest_window_minutes = windows.agg(
        F.max(F.struct("updated_at", "window_minutes"))["window_minutes"]
    ).scalar()
    return (
        windows.filter(F.col("window_minutes") == latest_window_minutes)
        .groupBy(
            "window_minutes",
            to_local_time("window_start", EASTERN).alias("window_start_et"),
            "region",
        )
        .agg(F.sum("pings").alias("pings"))
    )


def build_quality_tile(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return clean and quarantined counts and the quarantine percentage (one decimal), excluding dropped duplicates."""
    flags = silver.selectExpr("true AS is_clean").union(quarantine.selectExpr("false"))
    return _with_quarantine_pct(
        flags.selectExpr(
            "count_if(is_clean) AS clean", "count_if(NOT is_clean) AS quarantined"
        )
    )


def compute_expected_quality(classified: DataFrame) -> DataFrame:
    """Compute the quality tile metrics expected after loading ``classified`` into empty tables."""
    valid_event_ts = F.when(F.isnull("reason"), F.col("event_ts"))
    counts = select_typed_columns(classified).agg(
        F.count_distinct("truck_id", valid_event_ts), F.count("reason")
    )
    return _with_quarantine_pct(counts.toDF("clean", "quarantined"))


def get_latest_windows(windows: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top ``limit`` rows of the window table, ordered by window start descending and then by region."""
    display_df = windows.select(
        "window_minutes", "window_start", "window_end", "region", "pings", "trucks"
    )
    return top_n_rows(display_df, [F.desc("window_start"), "region"], limit)


def list_trucks_geofence_first(positions: DataFrame, limit: int = 8) -> DataFrame:
    """Return up to ``limit`` trucks, in-geofence first, each with the fleet-wide count for its geofence status."""
    display_df = positions.select(
        "truck_id", "driver", "region", "home_depot", "event_ts", "in_geofence"
    )
    status_counts = (
        positions.groupBy("in_geofence").count().toDF("flag", "trucks_with_flag")
    )
    top_trucks = top_n_rows(
        display_df, [F.desc_nulls_last("in_geofence"), "truck_id"], limit
    )
    return top_trucks.join(status_counts, F.equal_null("in_geofence", "flag")).drop(
        "flag"
    )


def sample_trucks_by_region(
    positions: DataFrame,
    downsample_factor: int = 10,
    max_per_region: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Take a stratified sample of one in ``downsample_factor`` trucks per region, capped at ``max_per_region``.

    ``weight`` is the number of trucks each sampled row represents. Sampling is deterministic, based on a hash of the
    truck id, so the map shows the same trucks on every load.
    """
    points = positions.select(
        "truck_id", coalesce_unknown("region").alias("region"), "latitude", "longitude"
    )
    quotas = points.groupBy("region").agg(
        F.count("*").alias("trucks"),
        F.expr(
            f"least(ceil(count(*) / {downsample_factor}), {max_per_region}) AS quota"
        ),
    )
    return (
        top_n_per_key(
            points,
            ["region"],
            [F.xxhash64(F.lit(seed), "truck_id"), "truck_id"],
            max_per_region,
        )
        .join(quotas, "region")
        .filter("place <= quota")
        .selectExpr(*points.columns, "trucks / quota AS weight")
    )


def _with_quarantine_pct(counts: DataFrame) -> DataFrame:
    # Use integer arithmetic for exact half-up rounding; floating-point error could round a tie down.
    pct_tenths_sql = "(2000 * quarantined + clean + quarantined) DIV nullif(2 * (clean + quarantined), 0)"
    return counts.selectExpr("*", f"({pct_tenths_sql}) / 10 AS quarantine_pct")
