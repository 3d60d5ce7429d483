"""Map misspelled truck ids to their canonical ids, so they don't appear as extra trucks with an unknown region."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.positions import get_current_positions
from milepost.fleet.validation import PING_COLUMNS, PING_KEY
from milepost.functions.geo import Box
from milepost.operators.joins import join_lookup
from milepost.operators.merge import absent_from, is_newer, upsert
from milepost.operators.ranking import first_per_key
from milepost.sources.scratch import materialize
from milepost.streaming.region_windows import recompute_windows, list_window_sizes
from milepost.streaming.silver import possible_copies
from milepost.warehouse.tables import Warehouse

_DASHES = "".join(map(chr, range(0x2010, 0x2016)))


def find_aliases(pings: DataFrame, details: DataFrame) -> DataFrame:
    """Return each unknown ``truck_id`` that matches exactly one canonical id (``listed``) after normalization.

    Normalization trims spaces, uppercases ASCII letters and replaces Unicode dashes with hyphens.
    """
    normalized_id = F.translate(
        F.trim("truck_id"),
        ascii_lowercase + _DASHES,
        ascii_uppercase + "-" * len(_DASHES),
    )
    known_ids = details.groupBy(normalized_id.alias("plain")).agg(
        F.min("truck_id").alias("listed"), F.count("*").alias("trucks")
    )
    unknown_ids = (
        pings.select("truck_id")
        .distinct()
        .join(details, "truck_id", "left_anti")
        .withColumn("plain", normalized_id)
    )
    return unknown_ids.join(
        known_ids.filter("trucks = 1 AND plain != ''"), "plain"
    ).select("truck_id", "listed")


def merge_aliases(warehouse: Warehouse, geofence: Box) -> DataFrame:
    """Replace alias truck ids with their canonical ids in silver and both gold tables.

    If pings then share a truck and timestamp, the one that already had the canonical id is kept, or else the one whose
    alias sorts first. Returns each ``alias`` with its ``truck_id`` and its ``moved`` and ``dropped`` ping counts.
    Silver is written last, so rerunning completes an interrupted merge and is a no-op after a successful one.
    """
    silver = warehouse.silver
    positions = warehouse.positions
    details = warehouse.details.read()
    aliases = materialize(find_aliases(silver.read(), details))

    def select_alias_pings(pings: DataFrame) -> DataFrame:
        return join_lookup(pings, aliases, ["truck_id"])

    remapped = select_alias_pings(
        silver.read().select(*PING_COLUMNS)
    ).withColumnRenamed("truck_id", "alias")
    remapped = materialize(remapped.withColumnRenamed("listed", "truck_id"))
    _, existing_keys = possible_copies(silver, remapped)
    moved = materialize(
        absent_from(
            existing_keys, first_per_key(remapped, PING_KEY, ["alias"]), PING_KEY
        )
    )

    def resolve_aliases(pings: DataFrame) -> DataFrame:
        moved_keys = moved.selectExpr(
            "alias AS truck_id", "event_ts", "true AS survives"
        )
        flagged = join_lookup(
            join_lookup(pings, aliases, ["truck_id"], "left"),
            moved_keys,
            PING_KEY,
            "left",
        )
        return flagged.filter("listed IS NULL OR survives").withColumn(
            "truck_id", F.coalesce("listed", "truck_id")
        )

    if not aliases.isEmpty():
        updates = get_current_positions(moved, details, geofence).withColumn(
            "updated_at", F.current_timestamp()
        )
        non_alias_positions = positions.read().join(aliases, "truck_id", "left_anti")
        positions.replace(
            upsert(non_alias_positions, updates, ["truck_id"], is_newer("event_ts"))
        )
        for minutes in list_window_sizes(warehouse):
            recompute_windows(warehouse, remapped, minutes, correct=resolve_aliases)
        silver.rewrite(select_alias_pings, resolve_aliases)

    counts = remapped.selectExpr("alias", "truck_id", "0 AS moved", "1 AS dropped")
    counts = counts.union(moved.selectExpr("alias", "truck_id", "1", "-1"))
    return counts.groupBy("alias", "truck_id").agg(
        F.sum("moved").alias("moved"), F.sum("dropped").alias("dropped")
    )
