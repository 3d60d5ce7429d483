"""Replay historical rows in arrival order."""

from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE, floor_time
from milepost.sources.table import Table

Outcome = TypeVar("Outcome")


def split_by_arrival_time(df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split ``df`` into loads covering equal ``_ingested_at`` intervals, oldest first.

    Rows with the same ingestion time stay in the same load. Each load is a pushed-down filter, so no shuffle is needed.
    """
    min_ts, max_ts = df.agg(
        F.unix_micros(F.min("_ingested_at")), F.unix_micros(F.max("_ingested_at"))
    ).first()
    if min_ts is None:
        return [df]
    boundary_micros = sorted(
        {min_ts + (max_ts + 1 - min_ts) * i // num_loads for i in range(num_loads + 1)}
    )
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in boundary_micros]
    ingested_at = F.col("_ingested_at")
    return [
        df.filter((ingested_at >= start) & (ingested_at < end))
        for start, end in pairwise(boundaries)
    ]


def split_by_row_count(df: DataFrame, max_rows: int) -> list[tuple[DataFrame, int]]:
    """Split ``df`` into loads of at most ``max_rows``, oldest first, and return each with its row count.

    Rows ingested in the same minute stay in the same load, even if that exceeds ``max_rows``. Rows with a null
    ``_ingested_at`` come first.
    """
    minute_counts = (
        df.groupBy(F.unix_micros(floor_time("_ingested_at", MINUTE)).alias("minute"))
        .count()
        .collect()
    )
    load_starts, load_sizes = [], []
    for minute, row_count in sorted(
        minute_counts, key=lambda row: (row.minute is not None, row.minute)
    ):
        if not load_sizes or load_sizes[-1] + row_count > max_rows:
            load_starts.append(minute)
            load_sizes.append(0)
        load_sizes[-1] += row_count

    ingested_at = F.col("_ingested_at")
    is_before = [
        ingested_at.isNull() | (ingested_at < F.timestamp_micros(F.lit(start)))
        for start in load_starts[1:]
    ]
    loads = (
        df.filter(~start & end)
        for start, end in pairwise([F.lit(False), *is_before, F.lit(True)])
    )
    return list(zip(loads, load_sizes, strict=False))


def replay_loads(
    df: DataFrame, table: Table, process: Callable[[], Outcome], num_loads: int = 2
) -> Outcome:
    """Append ``df`` to ``table`` one load at a time, call ``process`` after each, and return its last result."""
    for load_df in split_by_arrival_time(df, num_loads):
        table.append(load_df, arrange=False)
        result = process()
    return result
