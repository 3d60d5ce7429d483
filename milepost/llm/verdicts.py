"""Join verdicts for a subset of documents back to the full dataset."""

from pyspark.sql import DataFrame

from milepost.operators.joins import join_lookup

# Estimated memory per narrow row while building the broadcast, including intermediate copies.
_BYTES_PER_VERDICT = 512


def join_verdicts(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Left join a narrow, materialized table on ``key``, broadcasting it when small to avoid shuffling ``df``."""
    return join_lookup(
        df, verdicts, ["key"], "left", _BYTES_PER_VERDICT * verdicts.count()
    )
