"""Deduplication, top-N, row numbering and medians, without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.sources.scratch import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on the other columns for a deterministic result."""
    sort_columns = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*sort_columns)).alias("_first"))
        .select(*keys, "_first.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key; tied rows must be exact duplicates.

    Aggregating each column separately allows hash aggregation, so a hot key is reduced before the shuffle.
    """
    aggregates = [
        F.max_by(column, order_by).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with their rank as ``place``; Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows with ``row_no`` prepended. Only these rows are moved to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")
    )


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend ``row_no``, each row's 1-based position in the global sort order.

    The table is sorted in parallel. A row's number is its position within its sorted partition plus the row counts of
    the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    indexed_df = sorted_df.selectExpr(
        "*",
        f"shiftright(_id, {_ROW_OFFSET_BITS}) AS _block",
        f"_id % {2**_ROW_OFFSET_BITS} AS _place",
    )
    partition_sizes = indexed_df.groupBy("_block").count()
    offsets = partition_sizes.selectExpr(
        "_block", "sum(count) OVER (ORDER BY _block) - count AS _before"
    )
    return indexed_df.join(offsets, "_block").selectExpr(
        "_before + _place + 1 AS row_no", *df.columns
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, bin_width: float
) -> DataFrame:
    """Compute the exact ``median`` of ``column`` per key, averaging the two middle values for an even count.

    Spark's built-in median holds all values of a group in memory. This uses a histogram to find the bins containing
    the middle values and sorts only those.
    """
    binned = df.select(
        *keys, column, F.floor(F.col(column) / bin_width).alias("_bin")
    ).filter(F.isnotnull(column))
    value_counts = binned.groupBy(*keys, "_bin", column).agg(
        F.count("*").alias("_copies")
    )
    key_window = Window.partitionBy(*keys)
    # `_last` is the cumulative row count relative to the midpoint of the group.
    contains_median = "_last >= 0 AND _last - _copies <= 0"
    median_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("_copies").alias("_copies"))
        .withColumn(
            "_last",
            F.sum("_copies").over(key_window.orderBy("_bin"))
            - F.sum("_copies").over(key_window) / 2,
        )
        .filter(contains_median)
        .selectExpr(*keys, "_bin", "_last - _copies AS _bin_start")
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(column)
    return (
        value_counts.join(median_bins, [*keys, "_bin"])
        .withColumn("_last", F.col("_bin_start") + F.sum("_copies").over(bin_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(column).alias("median"))
    )
