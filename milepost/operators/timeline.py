"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A window over ``PARTITION BY truck ORDER BY time`` sorts all rows of a hot key on a single core. Here each key's rows
are split into slices by ranges of the order column, and windows run within a slice. Context from other slices is
computed from one summary row per slice and added as a boundary row: a synthetic row that summarizes all preceding or
all following slices. The result matches that of the plain window, and the rows are still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from milepost.functions.clock import HOUR, round_down, shift_time
from milepost.limits import rows_per_group
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

SLICE = "_slice"

# Target fraction of the row limit when splitting an oversized slice, since its rows are rarely evenly distributed.
_PART_FILL = 0.25

# Boundary rows sort before or after a slice's own rows.
_EARLIER, _OWN, _LATER = -1, 0, 1

# An aggregate that can be applied to its own partial results, such as F.sum, F.min or F.max.
Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class WindowExpression:
    """A lag, lead or aggregate of ``column`` over the preceding or following rows, as selected by ``side``."""

    column: str
    side: int
    aggregate: Aggregate | None = None
    inclusive: bool = False

    def of_slice(self, order_col: str) -> Column:
        """Return the aggregate expression that summarizes a slice as a single value."""
        if self.aggregate:
            return self.aggregate(self.column)
        return (F.max_by if self.side == _EARLIER else F.min_by)(self.column, order_col)

    def needs_side(self, order_col: str) -> bool:
        """Return whether boundary rows must be sorted by side.

        The boundary row of ``agg_cumulative`` already sorts first as long as its ``order_col`` is null.
        """
        return self.side != _EARLIER or not self.inclusive or self.column == order_col

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols)
        if not self.aggregate:
            return (F.lag if self.side == _EARLIER else F.lead)(self.column).over(
                window.orderBy(*order_cols)
            )
        ordered_window = window.orderBy(
            *map(F.asc if self.side == _EARLIER else F.desc, order_cols)
        )
        frame = (
            ordered_window
            if self.inclusive
            else ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(self.column).over(frame)


def lag_columns(*columns: str) -> dict[str, WindowExpression]:
    """Build expressions for the previous row's columns, named ``prev_*``."""
    return {f"prev_{column}": WindowExpression(column, _EARLIER) for column in columns}


def lead_columns(*columns: str) -> dict[str, WindowExpression]:
    """Build expressions for the next row's columns, named ``next_*``."""
    return {f"next_{column}": WindowExpression(column, _LATER) for column in columns}


def agg_preceding(aggregate: Aggregate, column: str) -> WindowExpression:
    """Aggregate over the preceding rows, excluding the current row."""
    return WindowExpression(column, _EARLIER, aggregate)


def agg_cumulative(aggregate: Aggregate, column: str) -> WindowExpression:
    """Aggregate over the preceding rows, the current row and any ties."""
    return WindowExpression(column, _EARLIER, aggregate, inclusive=True)


def agg_reverse_cumulative(aggregate: Aggregate, column: str) -> WindowExpression:
    """Aggregate over the following rows, the current row and any ties."""
    return WindowExpression(column, _LATER, aggregate, inclusive=True)


def at_start(column: str) -> Column:
    """Aggregate a run to the value of ``column`` in its first span."""
    return F.min_by(column, "start_ts")


def at_end(column: str) -> Column:
    """Aggregate a run to the value of ``column`` in its last span."""
    return F.max_by(column, "start_ts")


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` and ordered by ``order``, a non-null timestamp or integer column.

    ``slice_width`` is in microseconds for a timestamp. It affects how work is partitioned, never the result.
    """

    keys: tuple[str, ...]
    order: str
    slice_width: int = HOUR

    def annotate(self, df: DataFrame, **exprs: WindowExpression) -> DataFrame:
        """Add one column per window expression. Each input column can be used at most once per side.

        Unless all expressions are inclusive, the order column must be unique within a key. ``df`` is read twice. The
        slice column is retained so that ``runs`` can follow without another shuffle.
        """
        summary_aggs = [
            expr.of_slice(self.order).alias(name) for name, expr in exprs.items()
        ]
        sliced, summaries = self._slices(df, summary_aggs)
        # Sort by the order column alone where possible, so that a later window can reuse the sort.
        order = (
            ["_side", self.order]
            if any(expr.needs_side(self.order) for expr in exprs.values())
            else [self.order]
        )
        return (
            sliced.withColumn("_side", F.lit(_OWN))
            .unionByName(self._guests(summaries, exprs), allowMissingColumns=True)
            .withColumns(
                {
                    name: expr.over([*self.keys, SLICE], order)
                    for name, expr in exprs.items()
                }
            )
            .filter(F.col("_side") == _OWN)
            .drop("_side")
        )

    def as_of(self, df: DataFrame, states: DataFrame) -> DataFrame:
        """As-of join each row to its key's latest state at or before it. Unmatched rows get null state columns.

        ``states`` must be unique on the key and order columns. The slice column is retained, as in ``annotate``.
        """
        value_cols = [
            column
            for column in states.columns
            if column not in (*self.keys, self.order)
        ]
        changes = states.select(
            *self.keys, self.order, F.struct(self.order, *value_cols).alias("_change")
        )
        merged = self.annotate(
            df.unionByName(changes, allowMissingColumns=True),
            _state=agg_cumulative(F.max, "_change"),
        )
        state_cols = (f"_state.{column}" for column in value_cols)
        return merged.filter(F.isnull("_change")).select(
            *df.drop(SLICE).columns, *state_cols, SLICE
        )

    def events_after(
        self, probes: DataFrame, events: DataFrame, duration_micros: int
    ) -> DataFrame:
        """Count the ``events`` up to ``duration_micros`` after each distinct probe and find the ``first_event``.

        A range join would pair every probe of a hot key with every nearby event. Instead, the count is the difference
        between the reverse cumulative event counts at the start of the interval and just after its end.
        """
        bounds = F.posexplode(
            F.array(
                shift_time(self.order, 1), shift_time(self.order, duration_micros + 1)
            )
        )
        markers = probes.select(
            *self.keys,
            F.col(self.order).alias("_probe"),
            bounds.alias("_closed", self.order),
        )
        event_rows = events.selectExpr(
            *self.keys, self.order, f"{self.order} AS _event", "1L AS _count"
        )
        combined = markers.unionByName(event_rows, allowMissingColumns=True)
        return (
            self.annotate(
                combined,
                _to_come=agg_reverse_cumulative(F.sum, "_count"),
                _next=agg_reverse_cumulative(F.min, "_event"),
            )
            .filter(F.isnotnull("_probe"))
            .groupBy(*self.keys, F.col("_probe").alias(self.order))
            .agg(
                F.expr("coalesce(sum(if(_closed = 1, -_to_come, _to_come)), 0)"),
                F.min("_next"),
            )
            .toDF(*self.keys, self.order, "events", "first_event")
            .withColumn("first_event", F.expr("if(events > 0, first_event, NULL)"))
        )

    def runs(self, spans: DataFrame, measures: Mapping[str, Aggregate]) -> DataFrame:
        """Merge annotated spans into maximal runs in which each span starts exactly where the previous one ends.

        A key's spans, ``start_ts`` to ``end_ts``, must not overlap. ``measures`` maps column names to aggregates.
        """
        aggregates = {"start_ts": F.min, "end_ts": F.max, **measures}
        agg_exprs = [
            aggregate(column).alias(column) for column, aggregate in aggregates.items()
        ]
        slice_window = Window.partitionBy(*self.keys, SLICE)

        def merge_adjacent(df: DataFrame) -> DataFrame:
            window = slice_window.orderBy("start_ts")
            is_run_start = ~F.equal_null(F.lag("end_ts").over(window), "start_ts")
            numbered = df.withColumn("_opens", is_run_start).withColumn(
                "_run", F.count_if("_opens").over(window)
            )
            return numbered.groupBy(*self.keys, SLICE, "_run").agg(*agg_exprs)

        # Only a slice's first and last runs can cross its boundaries. Move them to the key's null slice to merge them.
        is_interior = F.col("_run").between(2, F.max("_run").over(slice_window) - 1)
        return merge_adjacent(
            merge_adjacent(spans).withColumn(SLICE, F.when(is_interior, F.col(SLICE)))
        ).drop(SLICE, "_run")

    def join_spans(self, spans: DataFrame, *match_cols: str) -> DataFrame:
        """Merge contiguous annotated spans (order column to ``end_ts``) that have equal ``match_cols``.

        Unlike ``runs``, this computes no aggregates and does not merge across slices. It therefore needs no shuffle,
        and no sort after ``as_of``.
        """
        window = Window.partitionBy(*self.keys, SLICE).orderBy(self.order)
        start = F.struct(self.order, *match_cols)
        end = F.struct("end_ts", *match_cols)
        is_run_start = ~F.equal_null(F.lag(end).over(window), start)
        is_run_end = ~F.equal_null(F.lead(start).over(window), end)
        endpoints = spans.withColumns(
            {"_opens": is_run_start, "_closes": is_run_end}
        ).filter("_opens OR _closes")
        run_start = F.when(F.col("_opens"), F.col(self.order)).otherwise(
            F.lag(self.order).over(window)
        )
        merged = endpoints.withColumn(self.order, run_start).filter("_closes")
        return merged.select(*self.keys, self.order, "end_ts", *match_cols)

    def between_marks(
        self, markers: DataFrame, measures: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Aggregate each annotated ``opens`` row with the next ``closes`` row, which may be the same row.

        ``measures`` maps column names to aggregates.
        """
        aggregates = {
            self.order: F.min,
            "opens": F.bool_or,
            "closes": F.bool_or,
            **measures,
        }
        agg_exprs = [
            aggregate(column).alias(column) for column, aggregate in aggregates.items()
        ]
        pair_id = F.count_if("opens").over(
            Window.partitionBy(*self.keys, SLICE).orderBy(self.order)
        )

        def merge_pairs(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("_pair", pair_id)
                .groupBy(*self.keys, SLICE, "_pair")
                .agg(*agg_exprs)
            )

        # Each slice has at most two unmatched rows. Move them to the key's null slice to pair them.
        partially_paired = merge_pairs(markers).withColumn(
            SLICE, F.when(F.expr("opens AND closes"), F.col(SLICE))
        )
        return merge_pairs(partially_paired).drop(SLICE, "_pair", "opens", "closes")

    def _slices(
        self, df: DataFrame, summary_aggs: Sequence[Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` with a slice column, and a DataFrame with one summary row per slice.

        Slices that exceed the per-task row limit are split, repeatedly if necessary.
        """
        is_timestamp = isinstance(df.schema[self.order].dataType, TimestampType)
        position = F.unix_micros(self.order) if is_timestamp else F.col(self.order)
        group_cols = [*self.keys, SLICE]
        max_rows = rows_per_group(df.sparkSession)
        count = F.count("*")
        extent = F.max(position) - F.min(position)
        subslice_width = F.when(
            (count > max_rows) & (extent > 0),
            F.ceil(extent * (_PART_FILL * max_rows / count)),
        )
        # Wrap the join key in a struct to make the join null-safe.
        slice_id = F.struct(*group_cols).alias("_id")

        sliced = df.withColumn(SLICE, round_down(position, self.slice_width))
        while True:
            summaries = materialize(
                sliced.groupBy(*group_cols).agg(
                    *summary_aggs, subslice_width.alias("_width")
                )
            )
            oversized = summaries.filter("_width IS NOT NULL").select(
                slice_id, "_width"
            )
            if oversized.isEmpty():
                return sliced, summaries
            subslice = F.col(SLICE) + F.zeroifnull(
                round_down(position - F.col(SLICE), F.col("_width"))
            )
            with_width = join_lookup(
                sliced.select("*", slice_id), oversized, ["_id"], "left"
            )
            sliced = with_width.withColumn(SLICE, subslice).select(*sliced.columns)

    def _guests(
        self, summaries: DataFrame, exprs: Mapping[str, WindowExpression]
    ) -> DataFrame:
        """Build one boundary row per slice and side, summarizing the preceding or following slices."""
        cross_slice_exprs = {
            name: replace(expr, column=name, inclusive=False).over(self.keys, [SLICE])
            for name, expr in exprs.items()
        }
        boundary_values = {
            (expr.side, expr.column): F.col(name) for name, expr in exprs.items()
        }
        sides, columns = (
            sorted(set(values)) for values in zip(*boundary_values, strict=True)
        )
        boundary_rows = [
            F.struct(
                F.lit(side).alias("_side"),
                *(
                    boundary_values.get((side, name), F.lit(None)).alias(name)
                    for name in columns
                ),
            )
            for side in sides
        ]
        return summaries.withColumns(cross_slice_exprs).select(
            *self.keys, SLICE, F.inline(F.array(*boundary_rows))
        )
