"""Read and write daily tracks as newline-delimited GeoJSON for mapping tools, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.folders import write_partitions

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Point and LineString coordinates have different types, so they are first read as strings.
_FEATURE_SCHEMA = """
    geometry STRUCT<type: STRING, coordinates: STRING>,
    properties STRUCT<truck_id: STRING, event_date: DATE, start_ts: TIMESTAMP, end_ts: TIMESTAMP>
"""


def export_tracks(tracks: DataFrame, path: str) -> None:
    """Write tracks to ``date=<day>`` partitions under ``path``, overwriting earlier exports of the same dates."""
    point = F.expr(
        "to_json(named_struct('type', 'Point', 'coordinates', coordinates[0]))"
    )
    line_string = F.expr(
        "to_json(named_struct('type', 'LineString', 'coordinates', coordinates))"
    )
    feature = F.format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}',
        F.when(F.size("coordinates") == 1, point).otherwise(line_string),
        F.to_json(
            F.struct("truck_id", "event_date", "start_ts", "end_ts"), _TIMESTAMP_OPTIONS
        ),
    )
    features = tracks.select(F.col("event_date").alias("date"), feature)
    write_partitions(features, path, "text", ["date"])


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Read tracks from a GeoJSON export."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    features = lines.select(
        F.inline(F.array(F.from_json("value", _FEATURE_SCHEMA, _TIMESTAMP_OPTIONS)))
    )
    coords_json = F.expr(
        "if(geometry.type = 'Point', concat('[', geometry.coordinates, ']'), geometry.coordinates)"
    )
    return features.withColumn(
        "coordinates", F.from_json(coords_json, "array<array<double>>")
    ).selectExpr(
        "properties.truck_id",
        "properties.event_date",
        "geometry.type AS geometry_type",
        "size(coordinates) AS points",
        "properties.start_ts",
        "properties.end_ts",
        "coordinates",
    )
