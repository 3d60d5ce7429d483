"""Read tables as plain Parquet directories, as an external client would. Depends on no other milepost module."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each layer to its directory and the SQL expressions for its label, ping count and timestamp.
_LAYERS = {
    "bronze": ("bronze_pings", "NULL", "NULL", "NULL"),
    "quarantine": ("silver_pings_quarantine", "reason", "NULL", "NULL"),
    "silver": ("silver_pings", "event_date", "NULL", "event_ts"),
    "details": ("truck_details", "region", "NULL", "NULL"),
    "positions": ("gold_truck_position", "region", "NULL", "event_ts"),
    "windows": ("gold_region_pings", "region", "pings", "NULL"),
}


def summarise_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per ``layer`` and ``label``, with total ``pings`` and the latest event time where available."""
    layers = (
        spark.read.parquet(f"{tables_dir}/{directory}").selectExpr(
            f"'{layer}' AS layer",
            f"string({label}) AS label",
            f"bigint({pings}) AS pings",
            f"timestamp({ts}) AS ts",
        )
        for layer, (directory, label, pings, ts) in _LAYERS.items()
    )
    aggregations = [
        F.count("*").alias("n"),
        F.sum("pings").alias("pings"),
        F.max("ts").alias("last_ts"),
    ]
    return reduce(DataFrame.union, layers).groupBy("layer", "label").agg(*aggregations)
