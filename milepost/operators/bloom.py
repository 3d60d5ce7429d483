"""A split-block Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key hashes to one block of eight 64-bit words and sets one bit in each word. At 40 keys per block, this uses under
two bytes per key with a false positive rate of about 0.3 percent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

KEYS_PER_BLOCK = 40

# Single-bit mask for each word, selected by six bits of the key's hash.
_MASKS = {
    f"word_{n}": f"shiftleft(1L, CAST(shiftrightunsigned(_hash, {6 * n}) & 63 AS INT))"
    for n in range(8)
}

FILTER_COLUMNS = ", ".join(f"{name} BIGINT" for name in ("blocks", "block", *_MASKS))


def build_filter(
    df: DataFrame, keys: Sequence[str], partition_column: str
) -> DataFrame:
    """Build one Bloom filter per partition value, sized by row count, as ``partition_column`` and ``FILTER_COLUMNS``."""
    block_counts = materialize(
        df.groupBy(partition_column).agg(
            F.expr(f"ceil(count(*) / {KEYS_PER_BLOCK}) AS blocks")
        )
    )
    words = [F.expr(f"bit_or({mask}) AS {word}") for word, mask in _MASKS.items()]
    return (
        _with_hash_and_block(df, block_counts, keys, partition_column)
        .groupBy(partition_column, "blocks", "block")
        .agg(*words)
    )


def might_contain(
    df: DataFrame,
    bloom_filter: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    output_column: str,
) -> DataFrame:
    """Add the boolean ``output_column``, which is false only for keys never added to their partition's filter."""
    block_counts = bloom_filter.select(partition_column, "blocks").distinct()
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _MASKS.items()
    )
    return (
        _with_hash_and_block(df, block_counts, keys, partition_column)
        .join(bloom_filter.drop("blocks"), [partition_column, "block"], "left")
        .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS {output_column}")
    )


def _with_hash_and_block(
    df: DataFrame, block_counts: DataFrame, keys: Sequence[str], partition_column: str
) -> DataFrame:
    # Use the full hash as the block when a partition has no filter; a null join key would skew its rows into one task.
    return (
        join_lookup(df, block_counts, [partition_column], "left")
        .withColumn("_hash", F.xxhash64(*keys))
        .withColumn("block", F.expr("coalesce(pmod(xxhash64(_hash), blocks), _hash)"))
    )
