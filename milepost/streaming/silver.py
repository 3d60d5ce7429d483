"""Bronze to silver and quarantine: cast, validate and deduplicate.

There is no watermark. Pings may arrive arbitrarily late, so they are deduplicated against the silver table itself.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.validation import (
    PING_KEY,
    select_valid_pings,
    classify,
    deduplicate_pings,
    rejected,
    clear_raw_text_on_valid_rows,
)
from milepost.functions.clock import MINUTE, floor_time
from milepost.limits import fits_broadcast, rows_per_batch, tasks_for
from milepost.operators.joins import find_hot_keys
from milepost.operators.merge import absent_from
from milepost.operators.spread import spread
from milepost.sources.batch import Batch
from milepost.sources.replay import split_by_row_count
from milepost.sources.scratch import cached, materialize
from milepost.sources.table import Table
from milepost.streaming.runner import Stream
from milepost.warehouse.hours import Hours
from milepost.warehouse.tables import Warehouse

# Size of a row holding one 64-bit hash, including the row header.
_BYTES_PER_HASH = 24
# A merge is sized from the row count of its date partitions, unless that could overestimate the number of tasks by
# more than this factor.
_MAX_OVERSIZE = 10


def possible_copies(
    silver: Table, pings: DataFrame, max_pings: int | None = None
) -> tuple[list[str], DataFrame]:
    """Return the dates covered by ``pings`` and the existing silver keys that they could duplicate.

    The key includes the event time, so the scan is pruned to the dates and hours of ``pings``. A few late pings per
    hour can still span a whole week, so silver is also filtered by truck and 15-minute bucket before any shuffle,
    provided the distinct buckets are small enough to broadcast. ``max_pings``, an upper bound on the number of pings,
    can avoid the need to count those buckets.
    """
    hours = Hours.of(pings, "event_ts")
    existing_keys = hours.read(silver, "event_ts").select(*PING_KEY)
    bucket_hash = F.xxhash64("truck_id", floor_time("event_ts", 15 * MINUTE)).alias(
        "slot"
    )
    buckets = pings.select(bucket_hash).distinct()

    def can_broadcast(bucket_count: int | None) -> bool:
        return bucket_count is not None and fits_broadcast(
            silver.spark, _BYTES_PER_HASH * bucket_count
        )

    if can_broadcast(max_pings) or can_broadcast(buckets.count()):
        existing_keys = (
            existing_keys.select("*", bucket_hash)
            .join(F.broadcast(buckets), "slot", "left_semi")
            .drop("slot")
        )
    return hours.dates, existing_keys


def insert_new_pings(
    silver: Table,
    pings: DataFrame,
    batch: Batch | None = None,
    max_pings: int | None = None,
) -> list[str]:
    """Append the first occurrence of each ping not yet in silver, and return the dates covered by ``pings``.

    The merge is insert-only, which keeps silver readable as a stream. Each task sorts its partition of both the pings
    and the existing keys, so the task count is based on their combined size.
    """
    dates, existing_keys = possible_copies(silver, pings, max_pings)
    if dates:
        ping_count = pings.count() if max_pings is None else max_pings
        # Counting whole date partitions only reads file footers, whereas counting the keys takes a second scan.
        total_rows = ping_count + silver.read(dates).count()
        if (
            tasks_for(silver.spark, total_rows) > 1
            and total_rows > _MAX_OVERSIZE * ping_count
        ):
            total_rows = ping_count + existing_keys.count()
        pings, existing_keys = _copartition_by_key(
            pings, existing_keys, tasks_for(silver.spark, total_rows)
        )
        new_pings = absent_from(existing_keys, deduplicate_pings(pings), PING_KEY)
        silver.append(
            new_pings.withColumn("_processed_at", F.current_timestamp()),
            batch,
            max_rows=ping_count,
        )
    return dates


def update_silver(
    warehouse: Warehouse,
    received: DataFrame | None = None,
    stream_name: str = "silver",
    quarantine: Table | None = None,
    after_rejects: Callable[[], None] | None = None,
) -> int:
    """Process new rows from bronze, or from the ``received`` stream, and return the row count.

    Progress is checkpointed under ``stream_name``. A new name reprocesses from the beginning, which leaves silver
    unchanged but quarantines the rejects again. A large backlog is processed in chunks, in arrival order.
    ``after_rejects`` is called between each chunk's quarantine and silver writes, so that a restart test can inject a
    failure there.
    """
    rejects_table = quarantine or warehouse.quarantine
    checkpoint = warehouse.checkpoint(stream_name)
    row_counts = []

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        for index, (chunk_df, row_count) in enumerate(
            split_by_row_count(batch_df, rows_per_batch(warehouse.spark))
        ):
            part = batch.part(index)
            with cached(clear_raw_text_on_valid_rows(classify(chunk_df))) as classified:
                rejects_table.append(
                    rejected(classified).withColumn(
                        "_quarantined_at", F.current_timestamp()
                    ),
                    part,
                )
                if after_rejects:
                    after_rejects()
                insert_new_pings(
                    warehouse.silver, select_valid_pings(classified), part, row_count
                )
            row_counts.append(row_count)

    Stream(
        warehouse.bronze.stream(checkpoint) if received is None else received,
        checkpoint,
        write_batch,
    ).drain()
    return sum(row_counts)


def _copartition_by_key(
    pings: DataFrame, existing_keys: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides of a merge by ping key, so deduplication and the join need no further shuffle."""
    if num_partitions == 1:
        return pings, existing_keys
    return spread(_deduplicate_hot_keys(pings), PING_KEY, num_partitions), spread(
        existing_keys, PING_KEY, num_partitions
    )


def _deduplicate_hot_keys(pings: DataFrame) -> DataFrame:
    """Keep only the first ping of each key with too many rows for one task, e.g. from a tracker with a stuck clock."""
    hot_keys = find_hot_keys(pings, PING_KEY)
    if hot_keys.isEmpty():
        return pings
    hot_keys = F.broadcast(materialize(hot_keys))
    deduplicated = deduplicate_pings(pings.join(hot_keys, list(PING_KEY), "left_semi"))
    return deduplicated.union(
        pings.join(hot_keys, list(PING_KEY), "left_anti").select(*deduplicated.columns)
    )
