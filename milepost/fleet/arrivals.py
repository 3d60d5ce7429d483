"""Analyze late and out-of-order pings by comparing ingestion time with event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import DAY, seconds_between
from milepost.operators.joins import join_lookup
from milepost.operators.timeline import Timeline, agg_preceding
from milepost.sources.scratch import materialize

# For tables with one row per truck and ingest run.
INGESTION_TIMELINE = Timeline(("truck_id",), "_ingested_at", DAY)


def flag_out_of_order_pings(pings: DataFrame) -> DataFrame:
    """Add ``overtaken_by``: the truck's max ``event_ts`` from earlier ingest runs if later than the ping, else null."""
    runs = pings.groupBy("truck_id", "_ingested_at").agg(
        F.min("event_ts").alias("oldest"), F.max("event_ts").alias("newest")
    )
    out_of_order_runs = materialize(
        INGESTION_TIMELINE.annotate(
            materialize(runs), overtaken_by=agg_preceding(F.max, "newest")
        )
        .filter("overtaken_by > oldest")
        .select("truck_id", "_ingested_at", "overtaken_by")
    )
    joined = join_lookup(pings, out_of_order_runs, ["truck_id", "_ingested_at"], "left")
    return joined.withColumn(
        "overtaken_by", F.expr("if(overtaken_by > event_ts, overtaken_by, NULL)")
    )


def summarize_lateness_by_truck(pings: DataFrame) -> DataFrame:
    """Return out-of-order ping counts and the maximum lateness for each truck."""
    lateness_seconds = seconds_between("event_ts", "overtaken_by")
    return (
        flag_out_of_order_pings(pings.select("truck_id", "event_ts", "_ingested_at"))
        .groupBy("truck_id")
        .agg(
            F.count("*").alias("pings"),
            F.count("overtaken_by").alias("overtaken"),
            F.count_if(lateness_seconds > 3600).alias("over_one_hour"),
            F.max(lateness_seconds).alias("max_behind_seconds"),
        )
    )


def count_drops_by_lateness_limit(
    pings: DataFrame, limits_minutes: Sequence[int]
) -> DataFrame:
    """For each ingestion lag limit, count the pings that would be dropped and the trucks affected."""
    lag_minutes = seconds_between("event_ts", "_ingested_at") / 60
    drop_counts = [
        F.struct(
            F.lit(limit).alias("limit_minutes"),
            F.count_if(lag_minutes > limit).alias("dropped"),
        )
        for limit in limits_minutes
    ]
    return (
        pings.groupBy("truck_id")
        .agg(F.count("*").alias("pings"), F.array(*drop_counts).alias("losses"))
        .select("pings", F.inline("losses"))
        .groupBy("limit_minutes")
        .agg(
            F.sum("dropped").alias("dropped_pings"),
            F.expr("100 * sum(dropped) / sum(pings) AS dropped_pct"),
            F.expr("count_if(dropped > 0) AS trucks"),
        )
    )
