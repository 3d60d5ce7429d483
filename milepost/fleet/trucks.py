"""The truck dimension: current attributes and change history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import DAY, min_timestamp
from milepost.operators.ranking import last_per_key
from milepost.operators.timeline import (
    Timeline,
    lead_columns,
    lag_columns,
    agg_cumulative,
)
from milepost.sources.scratch import materialize

ATTRIBUTES = ("make", "model", "capacity_lbs", "home_depot", "region", "driver")
UNKNOWN = "unknown"

_CHANGE_TIMELINE = Timeline(("truck_id",), "changed_at", DAY)


def coalesce_unknown(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def with_details(df: DataFrame, details: DataFrame, *attributes: str) -> DataFrame:
    """Left join the given truck attributes (all by default). They are null for trucks missing from ``details``.

    Intended for input already reduced to a few rows per truck, since Spark broadcasts ``details`` only if it is small.
    """
    return df.join(
        details.select("truck_id", *(attributes or ATTRIBUTES)), "truck_id", "left"
    )


def with_region(df: DataFrame, details: DataFrame) -> DataFrame:
    """Add each truck's ``region`` from ``details``, defaulting to ``UNKNOWN``."""
    return with_details(df, details, "region").withColumn(
        "region", coalesce_unknown("region")
    )


def hash_region_assignments(details: DataFrame) -> int:
    """Return a 64-bit hash of the truck-to-region mapping. Other changes to ``details`` do not affect it."""
    assigned_trucks = details.filter(F.col("region") != UNKNOWN)
    return assigned_trucks.selectExpr(
        "coalesce(bit_xor(xxhash64(truck_id, region)), 0)"
    ).first()[0]


def get_latest_records(updates: DataFrame) -> DataFrame:
    """Return each truck's attributes from its latest update by ``changed_at``, breaking ties on ``update_id``."""
    latest_updates = last_per_key(
        updates.filter("truck_id IS NOT NULL"),
        ["truck_id"],
        F.struct("changed_at", "update_id"),
    )
    return latest_updates.select("truck_id", *ATTRIBUTES)


def build_state_history(details: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per truck and ``changed_at``: ``details`` at the minimum timestamp, followed by the updates."""
    changes = last_per_key(
        updates.filter("truck_id IS NOT NULL"), ["truck_id", "changed_at"], "update_id"
    )
    initial_states = details.select(
        "truck_id", min_timestamp().alias("changed_at"), *ATTRIBUTES
    )
    return initial_states.unionByName(changes.select(*initial_states.columns))


def with_attribute_as_of(
    df: DataFrame, timestamp_col: str, state_history: DataFrame, attribute: str
) -> DataFrame:
    """Add a truck attribute as of each row's ``timestamp_col``, using the output of ``build_state_history``."""
    attribute_history = state_history.select(
        "truck_id", F.col("changed_at").alias(timestamp_col), attribute
    )
    return Timeline(("truck_id",), timestamp_col).as_of(df, attribute_history)


def build_scd2_history(details: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each truck's SCD Type 2 history with numbered versions, ignoring updates that change no attributes.

    ``valid_from`` is null for the initial state from ``details``, and ``valid_to`` is null for the current version.
    """
    states = build_state_history(details, updates).select(
        "truck_id", "changed_at", F.struct(*ATTRIBUTES).alias("state")
    )
    changes = materialize(
        _CHANGE_TIMELINE.annotate(states, **lag_columns("state"))
        .filter("state IS DISTINCT FROM prev_state")
        .selectExpr("truck_id", "changed_at", "state", "1L AS change")
    )
    return _CHANGE_TIMELINE.annotate(
        changes,
        version_no=agg_cumulative(F.sum, "change"),
        **lead_columns("changed_at")
    ).select(
        "truck_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.nullif("changed_at", min_timestamp()).alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.isnull("next_changed_at").alias("is_current"),
    )
