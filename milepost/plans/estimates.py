"""Approximate queries whose exact equivalents would need memory proportional to the fleet size."""

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet import sketches
from milepost.fleet.validation import select_valid_pings, classify
from milepost.operators.bloom import FILTER_COLUMNS
from milepost.sources.inputs import load, load_all
from milepost.sources.table import TableLayout
from milepost.warehouse.layouts import date_partition, identity_partition
from milepost.warehouse.tables import Warehouse

TRUCK_SKETCHES = TableLayout(
    "region STRING NOT NULL, hour_start TIMESTAMP NOT NULL, pings BIGINT NOT NULL, trucks BINARY NOT NULL",
    partition_by={"date": date_partition("hour_start")},
)
KEY_BLOOM_FILTERS = TableLayout(
    f"event_date DATE NOT NULL, {FILTER_COLUMNS}",
    partition_by={"date": identity_partition("event_date")},
)


def approx_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per region and hour, then use them to estimate distinct trucks per region, day and overall.

    Distinct counts are not additive across time or regions, but sketches can be merged.
    """
    sketch_table = Warehouse.in_scratch(spark).table("truck_sketches", TRUCK_SKETCHES)
    sketch_table.replace(
        sketches.build_hourly_truck_sketches(
            *load_all(spark, data_dir, "ping_history", "truck_details")
        )
    )
    return sketches.estimate_active_trucks(sketch_table.read())


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of ingestion lag per region and day.

    A mean would be dominated by outliers from trackers with incorrect clocks.
    """
    return sketches.estimate_lag_percentiles(
        *load_all(spark, data_dir, "ping_history", "truck_details")
    )


def approx_chatty_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: trackers that sent roughly 0.5% or more of a day's pings.

    They are usually misconfigured, and they increase both data charges and processing time.
    """
    return sketches.find_heavy_hitter_trucks(load(spark, data_dir, "ping_history"))


def approx_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the history's keys, and check the backlog against the filter alone.

    A key that is not ``maybe_stored`` is guaranteed to be new and needs no lookup in silver.
    """
    history, backlog = load_all(spark, data_dir, "ping_history", "bronze_backlog")
    bloom_table = Warehouse.in_scratch(spark).table(
        "silver_key_summary", KEY_BLOOM_FILTERS
    )
    bloom_table.replace(sketches.build_key_bloom_filters(history))
    return sketches.probe_key_bloom_filters(
        select_valid_pings(classify(backlog)), bloom_table.read()
    )
