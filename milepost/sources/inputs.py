"""Load input tables from a dataset directory. Each is stored as ``<name>.parquet``, a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

ATTRIBUTE_COLUMNS = "make STRING, model STRING, capacity_lbs INT, home_depot STRING, region STRING, driver STRING"
_PING_COLUMNS = "truck_id STRING, event_ts TIMESTAMP, latitude DOUBLE, longitude DOUBLE"
_PROVENANCE_COLUMNS = "_source_file STRING, _ingested_at TIMESTAMP"

INPUT_COLUMNS = {
    # Raw lines of uploaded files, one row per file and line number.
    "landing_lines": "source_file STRING, line_no BIGINT, landed_at TIMESTAMP, raw_line STRING",
    # Raw message bus records; redelivered records are exact duplicates.
    "bus_records": "bus_partition BIGINT, bus_offset BIGINT, appended_at TIMESTAMP, payload BINARY",
    # Pings that were ingested but not yet validated. `_ingested_at` is the timestamp of their ingest run.
    "bronze_backlog": (
        f"truck_id STRING, latitude STRING, longitude STRING, event_ts STRING, _rescued_data STRING, {_PROVENANCE_COLUMNS}"
    ),
    # Valid pings without nulls, unique per truck and timestamp.
    "ping_history": f"{_PING_COLUMNS}, {_PROVENANCE_COLUMNS}",
    # Truck dimension table, one row per truck.
    "truck_details": f"truck_id STRING, {ATTRIBUTE_COLUMNS}, updated_at TIMESTAMP",
    # Full truck records from the fleet office, effective from `changed_at`; may contain duplicates.
    "truck_updates": f"update_id BIGINT, truck_id STRING, {ATTRIBUTE_COLUMNS}, changed_at TIMESTAMP",
    # Legacy position table that predates the geofence flag, one row per truck.
    "position_store": f"{_PING_COLUMNS}, {ATTRIBUTE_COLUMNS}, updated_at TIMESTAMP",
    # Monitored areas, one row per geofence, each with a bounding box and an optional polygon outline.
    "geofences": (
        "fence_id BIGINT, fence_name STRING, kind STRING, lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE,"
        " lon_max DOUBLE, outline ARRAY<STRUCT<latitude: DOUBLE, longitude: DOUBLE>>"
    ),
    # Workshop inspection results for trackers; may contain duplicates.
    "tracker_inspections": "inspection_id BIGINT, truck_id STRING, inspected_at TIMESTAMP, faulty BOOLEAN",
    # Depots referenced by `home_depot`, one row per depot.
    "depots": "depot STRING, latitude DOUBLE, longitude DOUBLE",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_COLUMNS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_all(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [load(spark, data_dir, table_name) for table_name in table_names]


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table in place as a file stream."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return spark.readStream.schema(INPUT_COLUMNS[table_name]).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
