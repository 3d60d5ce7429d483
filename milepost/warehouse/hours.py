"""Track the hours affected by a batch, to limit how much of a time-ordered table is read or recomputed."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import DAY, HOUR, date_name, utc_date, utc_hour
from milepost.operators.merge import replace_where
from milepost.sources.batch import Batch
from milepost.sources.table import Table

# Above this limit, the closest ranges are merged. Reading or recomputing extra hours does not affect results.
MAX_RANGES = 32


@dataclass(frozen=True)
class Hours:
    """The set of timestamps that fall both on one of the UTC ``days`` and within one of the inclusive ``ranges``.

    ``days`` has one entry per day, matching the tables' date partitions. Timestamps are epoch microseconds, which
    avoids local time zone conversion in Python.
    """

    days: frozenset[int]
    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Hours":
        """Return the hours present in ``column``, clipped to each day's minimum and maximum timestamp."""
        micros = F.unix_micros(column)
        hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour(column).cast("int"))
        stats_df = df.groupBy(F.unix_date(utc_date(column))).agg(
            F.bit_or(hour_bit), F.min(micros), F.max(micros)
        )
        daily_stats = stats_df.collect()
        ranges = (
            (
                max(day * DAY + hour * HOUR, min_ts),
                min(day * DAY + (hour + 1) * HOUR - 1, max_ts),
            )
            for day, hour_mask, min_ts, max_ts in daily_stats
            for hour in range(24)
            if hour_mask >> hour & 1
        )
        return cls(frozenset(day for day, *_ in daily_stats), _merge_ranges(ranges))

    @classmethod
    def of_days(cls, days: Collection[int]) -> "Hours":
        """Return all hours of the given days."""
        return cls(
            frozenset(days),
            _merge_ranges((day * DAY, (day + 1) * DAY - 1) for day in days),
        )

    def __bool__(self) -> bool:
        return bool(self.days)

    def __or__(self, other: "Hours") -> "Hours":
        return Hours(self.days | other.days, _merge_ranges(self.ranges + other.ranges))

    @property
    def dates(self) -> list[str]:
        return [date_name(day) for day in sorted(self.days)]

    def hold(self, column: str) -> Column:
        return _in_ranges(column, self.ranges) & F.unix_date(utc_date(column)).isin(
            *self.days
        )

    def surround(self, column: str) -> Column:
        """Return a predicate limiting ``column`` to the overall min/max timestamps. Supports Parquet pushdown."""
        return _in_ranges(
            column, [(self.ranges[0][0], self.ranges[-1][1])] if self else []
        )

    def surround_date(self, column: str) -> Column:
        """Like ``surround``, but from the start of the first day to the end of the last."""
        return _in_ranges(
            column,
            [(min(self.days) * DAY, (max(self.days) + 1) * DAY - 1)] if self else [],
        )

    def read(self, table: Table, column: str, overhang: int = 0) -> DataFrame:
        """Read these hours from a date-partitioned table, extending each range's end by ``overhang`` microseconds.

        Other date partitions are never listed, and the range filters are pushed down to the Parquet scan.
        """
        ranges = [(start, end + overhang) for start, end in self.ranges]
        candidate_days = {
            d
            for day in self.days
            for d in range(day, ((day + 1) * DAY - 1 + overhang) // DAY + 1)
        }
        days = (
            day
            for day in candidate_days
            if any(start // DAY <= day <= end // DAY for start, end in ranges)
        )
        return table.read(sorted(map(date_name, days))).filter(
            _in_ranges(column, ranges)
        )

    def replace(
        self, table: Table, column: str, df: DataFrame, batch: Batch | None
    ) -> None:
        """Overwrite these hours in ``table`` with the rows of ``df`` that fall within them."""
        table.replace(
            replace_where(table.read(self.dates), df, self.hold(column)),
            self.dates,
            batch,
        )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> tuple[tuple[int, int], ...]:
    """Merge ``ranges`` into at most ``MAX_RANGES`` covering ranges, preserving the widest gaps."""
    running_bounds = []
    for start, end in sorted(ranges):
        running_bounds.append(
            (start, max(end, running_bounds[-1][1]) if running_bounds else end)
        )
    if not running_bounds:
        return ()
    gaps = [
        (end, next_start)
        for (_, end), (next_start, _) in pairwise(running_bounds)
        if next_start > end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    endpoints = [
        running_bounds[0][0],
        *(endpoint for gap in widest_gaps for endpoint in gap),
        running_bounds[-1][1],
    ]
    return tuple(zip(endpoints[::2], endpoints[1::2], strict=True))


def _in_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    predicates = (
        f"{column} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for start, end in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")
