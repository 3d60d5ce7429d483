"""Join a large, possibly skewed fact table with a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.limits import fits_broadcast, rows_per_group
from milepost.sources.scratch import materialize

# Caps the broadcast list of hot keys. Keys beyond the cap are joined unsalted, with the same result.
MAX_HOT_KEYS = 100_000
# Expected number of sampled rows, during hot key detection, for a key that exactly fills one task.
_SAMPLES_PER_TASK = 200

# The size of a table's rows as JSON, which unlike file size is not reduced by compression.
TOTAL_BYTES = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, broadcasting ``lookup`` if it is small enough and salting hot keys otherwise.

    The lookup's size is computed first, unless the caller passes an upper bound as ``lookup_bytes``.
    """
    size_bytes = (
        lookup.selectExpr(TOTAL_BYTES).first()[0]
        if lookup_bytes is None
        else lookup_bytes
    )
    if fits_broadcast(facts.sparkSession, size_bytes):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key across as many tasks as its fact rows need.

    Only the lookup rows of hot keys are replicated. The salt is a hash of the row, so it is stable across task retries.
    """
    hot_keys = materialize(find_hot_keys(facts, keys))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), list(keys), "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_ways")
        )

    # Fact rows with a null join key never match, so they can take any salt instead of skewing one partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_facts = add_salt(
        facts, f"if({has_null_key}, hash(*), pmod(hash(*), coalesce(_ways, 1)))"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with the number of salt buckets for each as ``_ways``.

    The result only affects partitioning, so a sampled estimate is enough; exact counts would need a full shuffle.
    """
    max_rows = rows_per_group(facts.sparkSession)
    samples_per_task = min(_SAMPLES_PER_TASK, max_rows)
    return (
        facts.select(*keys)
        .sample(samples_per_task / max_rows, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / samples_per_task).cast("int").alias("_ways"))
        .filter("_ways > 1")
        .orderBy(F.desc("_ways"))
        .limit(MAX_HOT_KEYS)
    )
