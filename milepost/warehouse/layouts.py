"""Schemas, partitioning and sort order of the core tables."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.clock import utc_date
from milepost.sources.inputs import ATTRIBUTE_COLUMNS
from milepost.sources.table import TableLayout

RECEIVED_COLUMNS = """
    truck_id STRING, latitude STRING, longitude STRING, event_ts STRING,
    _rescued_data STRING, _source_file STRING, _ingested_at TIMESTAMP
"""
REJECT_COLUMNS = "reason STRING, _quarantined_at TIMESTAMP"
CLEAN_COLUMNS = """
    truck_id STRING NOT NULL, event_ts TIMESTAMP NOT NULL, latitude DOUBLE NOT NULL, longitude DOUBLE NOT NULL
"""


def date_partition(column: str) -> Callable[[], Column]:
    """Return a transform that partitions by the UTC date of ``column``."""
    return lambda: utc_date(column)


def identity_partition(column: str) -> Callable[[], Column]:
    """Return a transform that partitions by the value of a numeric or date ``column``."""
    return lambda: F.col(column)


# Raw pings, exactly as received.
BRONZE = TableLayout(
    RECEIVED_COLUMNS, partition_by={"ingest_date": date_partition("_ingested_at")}
)

# Valid, typed pings, deduplicated by truck and event timestamp.
SILVER = TableLayout(
    f"{CLEAN_COLUMNS}, _source_file STRING, _ingested_at TIMESTAMP, _processed_at TIMESTAMP",
    partition_by={"event_date": date_partition("event_ts")},
    sort_by=("truck_id", "event_ts"),
)

# Rejected pings as received, each with the first validation rule it failed.
QUARANTINE = TableLayout(
    f"{RECEIVED_COLUMNS}, {REJECT_COLUMNS}", partition_by=BRONZE.partition_by
)

# Truck dimension: one row per known truck.
TRUCK_DETAILS = TableLayout(
    f"truck_id STRING NOT NULL, {ATTRIBUTE_COLUMNS}, updated_at TIMESTAMP"
)

# SCD Type 2 history of the truck details: one row per truck and validity period.
TRUCK_DETAIL_VERSIONS = TableLayout(
    f"truck_id STRING NOT NULL, version_no INT NOT NULL, {ATTRIBUTE_COLUMNS},"
    " valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN NOT NULL"
)

# One row per truck that has pinged. The first release had no geofence flag; a migration adds it.
UNFLAGGED_POSITIONS = TableLayout(
    "truck_id STRING NOT NULL, event_ts TIMESTAMP, latitude DOUBLE, longitude DOUBLE,"
    f" {ATTRIBUTE_COLUMNS}, updated_at TIMESTAMP"
)
POSITIONS = TableLayout(f"{UNFLAGGED_POSITIONS.columns}, in_geofence BOOLEAN")

# One row per window size, window and region. `_regions_digest` identifies the truck-to-region mapping that was used.
REGION_WINDOWS = TableLayout(
    """
    window_minutes INT NOT NULL, window_start TIMESTAMP NOT NULL, window_end TIMESTAMP NOT NULL,
    region STRING NOT NULL, pings BIGINT NOT NULL, trucks BIGINT NOT NULL, updated_at TIMESTAMP, _regions_digest BIGINT
    """,
    partition_by={
        "size": identity_partition("window_minutes"),
        "window_date": date_partition("window_start"),
    },
    sort_by=("window_start",),
)

# Ingestion periods [start, end) whose pings were deleted from silver.
WITHDRAWN_RUNS = TableLayout("start TIMESTAMP NOT NULL, end TIMESTAMP NOT NULL")

# The migrations that have been applied.
SCHEMA_MIGRATIONS = TableLayout(
    "version INT NOT NULL, name STRING NOT NULL, applied_at TIMESTAMP NOT NULL"
)
