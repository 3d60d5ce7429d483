"""Size limits for broadcasts, groups, tasks and batches. Each is a Spark config setting.

None affects which rows are stored or returned. Smaller batches only mean more ingest runs, each with its own timestamp.
"""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.milepost.broadcastBytes"
ROWS_PER_GROUP = "spark.milepost.rowsPerGroup"
ROWS_PER_TASK = "spark.milepost.rowsPerTask"
BYTES_PER_BATCH = "spark.milepost.bytesPerBatch"
ROWS_PER_BATCH = "spark.milepost.rowsPerBatch"


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Check whether a table's uncompressed size is within the broadcast threshold."""
    return size_bytes <= int(spark.conf.get(BROADCAST_BYTES, str(128 * 1024 * 1024)))


def rows_per_group(spark: SparkSession) -> int:
    """Return the maximum rows per key in one task. Skewed keys above this limit are split."""
    return int(spark.conf.get(ROWS_PER_GROUP, "1000000"))


def tasks_for(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks needed for ``num_rows`` when each holds its partition in memory, as in a sort."""
    return max(1, math.ceil(num_rows / int(spark.conf.get(ROWS_PER_TASK, "500000"))))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the batch size of one ingest run, in bytes of landed files."""
    return int(spark.conf.get(BYTES_PER_BATCH, str(64 * 1024**3)))


def rows_per_batch(spark: SparkSession) -> int:
    """Return the number of bronze rows to validate and merge per batch."""
    return int(spark.conf.get(ROWS_PER_BATCH, "500000000"))
