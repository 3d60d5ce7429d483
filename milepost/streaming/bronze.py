"""Ingest landing files into bronze, storing each raw line once along with its source file."""

import logging

from pyspark.sql import functions as F

from milepost.fleet.validation import unpack_json
from milepost.sources.folders import try_read
from milepost.sources.landing import read_landing_stream
from milepost.streaming.runner import Stream
from milepost.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


def ingest_files(warehouse: Warehouse, landing_path: str) -> None:
    """Append unprocessed files in ``landing_path`` to bronze. A missing directory is treated as empty."""
    lines_df = try_read(lambda: read_landing_stream(warehouse.spark, landing_path))
    if lines_df is None:
        log.info("no landing folder at %s", landing_path)
        return
    parsed_df = unpack_json(lines_df, "line")
    bronze_df = parsed_df.withColumn("_ingested_at", F.current_timestamp())
    Stream(bronze_df, warehouse.checkpoint("bronze"), warehouse.bronze.append).drain()
