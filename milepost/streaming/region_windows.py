"""Update the window table from silver: ping and distinct truck counts per region and tumbling window.

Distinct counts are not additive, so each batch recomputes its time range from silver. This avoids double counting
late pings, replays and trucks that changed region.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.regions import validate_window_minutes, region_windows, window_start
from milepost.fleet.trucks import hash_region_assignments
from milepost.functions.clock import DAY, MINUTE, day_number
from milepost.operators.merge import replace_where, update_where
from milepost.sources.batch import Batch
from milepost.sources.table import Transform
from milepost.streaming.runner import Stream
from milepost.warehouse.hours import Hours
from milepost.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WindowReport:
    window_minutes: int
    rows: int
    pings: int


def find_affected_windows(
    pings: DataFrame, minutes: int, dates: Iterable[str] | None = None
) -> Hours:
    """Return the hours in which the windows of ``pings`` start, bounded by the time range that the pings affect.

    If their ``dates`` are given, skip reading ``pings`` and return every full day on which such a window can start.
    """
    if dates is None:
        return Hours.of(pings.select(window_start(minutes)), "window_start")
    window_micros = minutes * MINUTE
    first_windows = {
        day: day * DAY // window_micros * window_micros
        for day in map(day_number, dates)
    }
    return Hours.of_days(
        {
            start
            for day, first in first_windows.items()
            for start in range(first // DAY, day + 1)
        }
    )


def recompute_windows(
    warehouse: Warehouse,
    pings: DataFrame,
    minutes: int,
    batch: Batch | None = None,
    correct: Transform | None = None,
) -> None:
    """Recompute the windows in the range affected by ``pings`` from silver, applying ``correct`` to silver if given.

    A single late ping can extend that range by days, and a bad device clock by years. Silver is therefore not read
    for hours whose stored counts are still valid: those with no new pings and no region reassignment since they were
    computed. Their windows are rewritten from the stored counts, so that the whole range gets the new ``updated_at``.
    A window size with no stored rows is backfilled from all of silver, whose partitions determine the range.
    """
    stored_dates = _list_dates_by_window_size(warehouse)[minutes]
    affected = find_affected_windows(
        pings, minutes, None if stored_dates else warehouse.silver.partitions()
    )
    if not affected:
        return
    table = warehouse.region_windows
    details_df = warehouse.details.read()
    digest = F.lit(hash_region_assignments(details_df)).cast("long")
    in_range = affected.surround("window_start")
    stored_df = read_stored_windows(warehouse, minutes).filter(
        affected.surround_date("window_start")
    )
    hours = affected | Hours.of(
        stored_df.filter(in_range & ~F.equal_null("_regions_digest", digest)),
        "window_start",
    )

    silver_df = hours.read(warehouse.silver, "event_ts", overhang=minutes * MINUTE - 1)
    counts_df = region_windows(
        correct(silver_df) if correct else silver_df, details_df, minutes
    )
    merged_df = replace_where(stored_df, counts_df, hours.hold("window_start"))
    updated_df = update_where(
        merged_df,
        in_range,
        {"updated_at": F.current_timestamp(), "_regions_digest": digest},
    )
    day_range = range(min(affected.days), max(affected.days))
    dates_in_range = (date for date in stored_dates if day_number(date) in day_range)
    table.replace(
        updated_df,
        {f"{minutes}/{date}" for date in (*hours.dates, *dates_in_range)},
        batch,
    )


def read_stored_windows(warehouse: Warehouse, minutes: int) -> DataFrame:
    return warehouse.region_windows.read([str(minutes)])


def list_window_sizes(warehouse: Warehouse) -> list[int]:
    return sorted(_list_dates_by_window_size(warehouse))


def _list_dates_by_window_size(warehouse: Warehouse) -> dict[int, list[str]]:
    dates_by_size = defaultdict(list)
    for partition in warehouse.region_windows.partitions():
        minutes, date = partition.split("/")
        dates_by_size[int(minutes)].append(date)
    return dates_by_size


def update_region_windows(warehouse: Warehouse, minutes: int) -> WindowReport:
    """Process new silver pings. Each window size has its own checkpoint, so a new size is fully backfilled."""
    checkpoint = warehouse.checkpoint(
        f"region_windows_{validate_window_minutes(minutes)}m"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        recompute_windows(warehouse, batch_df, minutes, batch)

    Stream.of(warehouse.silver, checkpoint, write_batch, "event_ts").drain()
    totals = (
        read_stored_windows(warehouse, minutes)
        .selectExpr("count(*)", "coalesce(sum(pings), 0)")
        .first()
    )
    report = WindowReport(minutes, *totals)
    log.info("%s", report)
    return report
