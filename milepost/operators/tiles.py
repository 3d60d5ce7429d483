"""Many-to-many joins in which a key may be heavily skewed on both sides."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.limits import rows_per_group, tasks_for
from milepost.operators.joins import TOTAL_BYTES, join_lookup
from milepost.operators.spread import spread
from milepost.sources.scratch import materialize

# A tile that is searched through an index can hold far more rows than one that is cross joined.
_INDEXED_BLOCKS_PER_GROUP = 16


@dataclass(frozen=True)
class Tiling:
    """Hashes both sides of each hot key (listed in ``crowded``) into blocks, and joins each pair of blocks separately.

    Spark's skew join handling is based on the bytes a task reads, so it misses keys with few bytes but many pairs.
    """

    key: str
    crowded: DataFrame
    crowded_bytes: int
    min_tasks: int = 1

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame, key: str) -> "Tiling":
        """Build a tiling with about ``rows_per_group`` pairs per tile. It is also valid for subsets of both sides."""
        return cls._in_blocks(
            left, right, key, math.isqrt(rows_per_group(left.sparkSession))
        )

    @classmethod
    def among(cls, df: DataFrame, key: str) -> "Tiling":
        """Build a tiling for an indexed self-join, for use with ``gather``."""
        max_rows = rows_per_group(df.sparkSession)
        tiling = cls._in_blocks(
            df,
            df.limit(0),
            key,
            max(math.isqrt(max_rows), max_rows // _INDEXED_BLOCKS_PER_GROUP),
        )
        return replace(tiling, min_tasks=tasks_for(df.sparkSession, df.count()))

    @classmethod
    def _in_blocks(
        cls, left: DataFrame, right: DataFrame, key: str, block_size: int
    ) -> "Tiling":
        both_sides = left.selectExpr(key, "true AS is_left").union(
            right.selectExpr(key, "false")
        )
        block_counts = (
            F.ceil(F.count_if(F.col("is_left") == side) / block_size).cast("int")
            for side in (True, False)
        )
        blocks_per_key = (
            both_sides.groupBy(key)
            .agg(*block_counts)
            .toDF(key, "_left_blocks", "_right_blocks")
        )
        hot_keys = materialize(
            blocks_per_key.filter("_left_blocks + _right_blocks > 2")
        )
        return cls(key, hot_keys, hot_keys.selectExpr(TOTAL_BYTES).first()[0])

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join on the key. Forces a sort-merge join even for small inputs, as the output may be far larger."""
        if not self.crowded_bytes:
            return left.join(right.hint("merge"), self.key)
        block_columns = ["_left_block", "_right_block"]
        left, right = self._dealt(left, *block_columns), self._dealt(
            right, *reversed(block_columns)
        )
        left, right = (
            spread(side, [self.key, *block_columns], self.min_tasks)
            for side in (left, right)
        )
        return left.join(right.hint("merge"), [self.key, *block_columns]).drop(
            *block_columns
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Replace the key with a ``tile`` and repartition by it. Any two rows with equal keys share at least one tile."""
        block_columns = ["_right_block", "_left_block"]
        symmetric_hot_keys = self.crowded.withColumn(
            "_right_blocks", F.col("_left_blocks")
        )
        if self.crowded_bytes:
            tile = F.xxhash64(
                self.key, F.least(*block_columns), F.greatest(*block_columns)
            )
            df = replace(self, crowded=symmetric_hot_keys)._dealt(df, *block_columns)
        else:
            tile = F.xxhash64(self.key)
        return spread(
            df.withColumn("tile", tile).drop(self.key, *block_columns),
            ["tile"],
            self.min_tasks,
        )

    def _dealt(
        self, df: DataFrame, block_column: str, other_block_column: str
    ) -> DataFrame:
        """Hash each row into one block on its own side, and replicate it for every block on the other side."""
        return join_lookup(
            df, self.crowded, [self.key], "left", self.crowded_bytes
        ).select(
            *df.columns,
            F.pmod(F.hash(*df.columns), F.greatest(f"{block_column}s", F.lit(1))).alias(
                block_column
            ),
            F.expr(
                f"explode(sequence(0, greatest({other_block_column}s, 1) - 1))"
            ).alias(other_block_column),
        )
