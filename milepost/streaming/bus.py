"""Ingest pings from message bus records instead of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.validation import unpack_json
from milepost.operators.merge import absent_from
from milepost.sources.batch import Batch
from milepost.sources.table import TableLayout, Table
from milepost.streaming.runner import Stream
from milepost.streaming.silver import update_silver
from milepost.warehouse.hours import Hours
from milepost.warehouse.layouts import RECEIVED_COLUMNS, REJECT_COLUMNS, date_partition
from milepost.warehouse.tables import Warehouse

OFFSET_KEY = ["bus_partition", "bus_offset"]

# A redelivered record keeps its `appended_at`, so deduplication only needs to check the same hour.
BUS_BRONZE = TableLayout(
    "bus_partition BIGINT NOT NULL, bus_offset BIGINT NOT NULL, appended_at TIMESTAMP NOT NULL, payload BINARY,"
    f" {RECEIVED_COLUMNS}",
    partition_by={"append_date": date_partition("appended_at")},
)
BUS_QUARANTINE = TableLayout(
    f"{BUS_BRONZE.columns}, {REJECT_COLUMNS}", partition_by=BUS_BRONZE.partition_by
)


def ingest_bus(warehouse: Warehouse, records_df: DataFrame) -> Table:
    """Ingest a stream of bus records into a dedicated bronze table, then into silver. Return the bronze table.

    Records are deduplicated by partition and offset. Records with a null payload are skipped, and invalid records are
    quarantined with their payload.
    """
    bronze_table = warehouse.table("bronze_bus_records", BUS_BRONZE)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        hours = Hours.of(batch_df, "appended_at")
        if not hours:
            return
        new_df = absent_from(
            hours.read(bronze_table, "appended_at"),
            batch_df.dropDuplicates(OFFSET_KEY),
            OFFSET_KEY,
        )
        decoded_df = new_df.withColumns(
            {
                "text": F.try_validate_utf8(F.col("payload").cast("string")),
                "_source_file": F.format_string("bus/%d/%d", *OFFSET_KEY),
                "_ingested_at": F.current_timestamp(),
            }
        )
        bronze_table.append(unpack_json(decoded_df, "text"), batch)

    Stream(
        records_df.filter("payload IS NOT NULL"),
        warehouse.checkpoint("bus_bronze"),
        write_batch,
    ).drain()
    bronze_df = bronze_table.stream(warehouse.checkpoint("bus_silver"))
    update_silver(
        warehouse,
        bronze_df,
        "bus_silver",
        warehouse.table("bus_quarantine", BUS_QUARANTINE),
    )
    return bronze_table
