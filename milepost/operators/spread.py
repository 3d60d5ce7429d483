"""Repartitioning with a partition count that scales with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread(rows: DataFrame, keys: Sequence[str], min_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` into the session's number of shuffle partitions, or ``min_tasks`` if that is larger.

    Without an explicit count, Spark never adds partitions, and coalesces those whose compressed size looks small.
    """
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return rows.repartition(
        max(
            min_tasks,
            int(initial_partitions or conf.get("spark.sql.shuffle.partitions")),
        ),
        *keys
    )
