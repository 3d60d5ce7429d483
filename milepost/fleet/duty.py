"""Duty periods: each driver's driving time across all trucks, sessionized by long rests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import (
    HOUR,
    SECOND,
    floor_time,
    micros_between,
    shift_time,
)
from milepost.operators.joins import join_lookup
from milepost.operators.timeline import Timeline, agg_preceding, agg_cumulative
from milepost.sources.scratch import materialize

_DRIVER_TIMELINE = Timeline(("driver",), "start_ts")


def duty_periods(
    driving_spans: DataFrame, rest_hours: int = 10, limit_hours: int = 11
) -> DataFrame:
    """Sessionize driving spans (``driver``, ``truck_id``, ``start_ts``, ``end_ts``) on gaps of at least ``rest_hours``.

    Overlapping time is counted once. For periods with more than ``limit_hours`` of driving, ``limit_ts`` is the
    timestamp at which the limit was reached.
    """
    rest_micros = rest_hours * HOUR
    limit_micros = limit_hours * HOUR
    driving_spans = materialize(driving_spans)
    deduplicated_spans = materialize(
        driving_spans.groupBy("driver", "start_ts").agg(F.max("end_ts").alias("end_ts"))
    )
    gap_micros = micros_between("reached", "start_ts")
    incremental_driving = _DRIVER_TIMELINE.annotate(
        deduplicated_spans, reached=agg_preceding(F.max, "end_ts")
    ).select(
        *deduplicated_spans.columns,
        micros_between(F.greatest("start_ts", "reached"), "end_ts").alias("driving"),
        F.when(
            F.isnull("reached") | (gap_micros >= rest_micros), F.col("start_ts")
        ).alias("opening"),
        F.when(gap_micros >= rest_micros, gap_micros).alias("rest"),
    )
    # Spans starting less than a rest apart share a period, so one row per driver, truck and time bucket is enough.
    truck_starts = driving_spans.groupBy(
        "driver", "truck_id", floor_time("start_ts", rest_micros)
    ).agg(F.min("start_ts").alias("start_ts"))
    events = incremental_driving.filter("driving > 0").unionByName(
        truck_starts.select("driver", "truck_id", "start_ts"), True
    )
    running_totals = materialize(
        _DRIVER_TIMELINE.annotate(
            materialize(events),
            period=agg_cumulative(F.max, "opening"),
            meter=agg_cumulative(F.sum, "driving"),
        )
    )

    periods = materialize(
        running_totals.groupBy("driver", "period").agg(
            F.max("end_ts").alias("end_ts"),
            F.count_distinct("truck_id").alias("trucks"),
            F.sum("driving").alias("driving"),
            F.max("rest").alias("rest"),
            (F.expr("min(meter - driving)") + limit_micros).alias("meter_at_limit"),
        )
    )
    over_limit_periods = periods.filter(F.col("driving") > limit_micros).select(
        "driver", "period", "meter_at_limit"
    )
    limit_timestamps = (
        join_lookup(running_totals, over_limit_periods, ["driver", "period"])
        .filter("meter >= meter_at_limit")
        .groupBy("driver", "period")
        .agg(
            F.min(shift_time("end_ts", F.expr("meter_at_limit - meter"))).alias(
                "limit_ts"
            )
        )
    )
    return periods.join(limit_timestamps, ["driver", "period"], "left").selectExpr(
        "driver",
        "period AS start_ts",
        "end_ts",
        "trucks",
        f"driving / {SECOND} AS driving_seconds",
        f"rest / {SECOND} AS rest_before_seconds",
        "limit_ts",
    )
