"""Approximate queries using sketches whose size does not grow with the number of pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.trucks import coalesce_unknown, with_region
from milepost.fleet.validation import PING_KEY
from milepost.functions.clock import HOUR, floor_time, seconds_between, utc_date
from milepost.operators.bloom import build_filter, might_contain
from milepost.operators.joins import join_lookup

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Quantile rank error is at most 1 / 5000 of the group's row count.
_QUANTILE_ACCURACY = 5000
# Keeps the frequent-items sketch error under 0.03 percent of the row count, regardless of row order.
_COUNTERS = 10_000


def build_hourly_truck_sketches(pings: DataFrame, details: DataFrame) -> DataFrame:
    """Return the ping count and a mergeable HyperLogLog sketch of truck ids per region and hour."""
    per_truck = pings.groupBy(
        "truck_id", floor_time("event_ts", HOUR).alias("hour_start")
    ).count()
    # Hash the id first: sketches ignore empty strings, but an empty id still counts as a truck.
    sketch = F.hll_sketch_agg(F.xxhash64("truck_id"), _REGISTER_BITS)
    hourly_groups = with_region(per_truck, details).groupBy("region", "hour_start")
    return hourly_groups.agg(F.sum("count").alias("pings"), sketch.alias("trucks"))


def estimate_active_trucks(sketches: DataFrame) -> DataFrame:
    """Sum pings and estimate distinct trucks per region and date. A null in either marks a total over that column."""
    measures = [
        F.zeroifnull(F.sum("pings")).alias("pings"),
        F.hll_sketch_estimate(F.hll_union_agg("trucks")).alias("trucks_estimate"),
    ]
    dated_sketches = sketches.withColumn("event_date", utc_date("hour_start"))
    groups = dated_sketches.groupingSets(
        [["region", "event_date"], ["region"], ["event_date"]], "region", "event_date"
    )
    return groups.agg(*measures).unionByName(
        sketches.agg(*measures), allowMissingColumns=True
    )


def estimate_lag_percentiles(pings: DataFrame, details: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion lag in seconds per region and ingestion date."""
    regions = details.select("truck_id", "region")
    lag = seconds_between("event_ts", "_ingested_at")
    return (
        join_lookup(
            pings.select(*PING_KEY, "_ingested_at"), regions, ["truck_id"], "left"
        )
        .groupBy(
            coalesce_unknown("region").alias("region"),
            utc_date("_ingested_at").alias("ingest_date"),
        )
        .agg(
            F.count("*").alias("pings"),
            F.percentile_approx(lag, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "lag"
            ),
        )
        .selectExpr(
            "region",
            "ingest_date",
            "pings",
            "lag[0] AS p50",
            "lag[1] AS p95",
            "lag[2] AS p99",
        )
    )


def find_heavy_hitter_trucks(pings: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return trucks estimated to account for at least ``min_share`` of the pings on an ingestion date."""
    top_k_trucks = F.expr(f"approx_top_k(truck_id, {int(2 / min_share)}, {_COUNTERS})")
    return (
        pings.groupBy(utc_date("_ingested_at").alias("ingest_date"))
        .agg(F.count("*").alias("day_pings"), top_k_trucks.alias("trucks"))
        .select(
            "ingest_date",
            "day_pings",
            F.inline("trucks").alias("truck_id", "pings_estimate"),
        )
        .filter(F.col("pings_estimate") >= min_share * F.col("day_pings"))
        .select("ingest_date", "truck_id", "day_pings", "pings_estimate")
    )


def build_key_bloom_filters(silver: DataFrame) -> DataFrame:
    """Build a Bloom filter of the silver keys per ``event_date``, so each date can be refreshed independently."""
    return build_filter(_select_keys_with_date(silver), PING_KEY, "event_date")


def probe_key_bloom_filters(pings: DataFrame, bloom_filters: DataFrame) -> DataFrame:
    """Return the distinct keys of ``pings`` with a ``maybe_stored`` flag. False means the key is definitely new."""
    keys = _select_keys_with_date(pings).distinct()
    return might_contain(
        keys, bloom_filters, PING_KEY, "event_date", "maybe_stored"
    ).drop("event_date")


def _select_keys_with_date(pings: DataFrame) -> DataFrame:
    return pings.select(*PING_KEY, utc_date("event_ts").alias("event_date"))
