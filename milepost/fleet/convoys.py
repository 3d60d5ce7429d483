"""Detect trucks that travel together, using a spatiotemporal self-join.

Two pings match if they are close in time and space. Two trucks form a convoy on a date if the truck with the smaller
id has pings matching the other's in several grid cells, which excludes trucks that only share a yard.

A naive proximity join is quadratic both in the pings of a high-volume tracker and in the trucks of a crowded yard.
This module avoids both costs without missing any pair:

* Pings are shuffled once, into large space-time areas that overlap by the match distance. Within an area they are
  aggregated into presence records, one per truck, grid cell and short time bucket (``stay``). Only candidate pairs
  whose presence records could form a convoy are verified at ping level.
* Incidental matches grow quadratically with traffic, so they are never exploded into rows. A truck's presence records
  in a cell and area share one array of nearby trucks, at four bytes each, and the arrays are aggregated per truck-day.
* A convoy spans at least ``min_cells`` cells, so it is still found if candidate generation skips a truck's
  ``min_cells - 1`` hottest cells. Those cells are then checked only for candidates found elsewhere. A truck that
  visits fewer than ``min_cells`` cells in a day searches no hot cells at all.
* Where hot cells must still be searched, as in a dense town, the area is split across many tasks to mitigate skew.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.validation import PING_COLUMNS
from milepost.functions.clock import DAY, SECOND, micros_between, utc_date, utc_hour
from milepost.functions.geo import AXES, to_cartesian_km, distance_km, map_cell
from milepost.operators.encounters import with_partners
from milepost.operators.graph import add_reverse_edges, connected_components
from milepost.operators.joins import join_lookup
from milepost.operators.tiles import Tiling
from milepost.sources.scratch import materialize

# Slot (bin) width per dimension, in multiples of the match distance. Space is in whole meters, time in whole seconds.
# Wider slots mean fewer slots to probe per ping, but more false positives to filter out in each.
_DIMENSIONS = dict.fromkeys(AXES, 6) | {"t": 8}
# Area width in slots per dimension, large enough that few pings are replicated across area boundaries.
_SLOTS_PER_AREA = 12
# A truck lookup shuffles one row, which costs about as much as filtering out this many false positives within a task.
_STRANGERS_PER_LOOKUP = 10
# Width of the time buckets within a day. The `stay` column holds the bucket index.
_STAY_BUCKET_SECONDS = 120
# Presence records with more pings keep their own partner list, to avoid checking them against other buckets' partners.
_FEW_PINGS = 8
# A period is the time span of an area. Skipped hot cells use this sentinel period, which covers the whole day.
_ALL_DAY = -1

_CELL_KEY = ["cell_y", "cell_x"]
_TRUCK_DAY_KEY = ["truck_a", "event_date"]
_PAIR_DAY_KEY = ["truck_a", "truck_b", "event_date"]
_CELL_PERIOD_KEY = [*_TRUCK_DAY_KEY, *_CELL_KEY, "period"]
_PRESENCE_KEY = [*_CELL_PERIOD_KEY, "stay"]


@dataclass(frozen=True)
class ConvoyRule:
    """Convoy detection thresholds. ``crowd``, the truck count above which a cell is hot, only affects performance."""

    km: float = 0.2
    seconds: int = 30
    min_cells: int = 5
    cells_per_degree: int = 100
    crowd: int = 32

    def reach(self, dimension: str) -> int:
        """Return the maximum distance between matching pings along one dimension, padded for rounding."""
        return math.ceil(self.seconds if dimension == "t" else self.km * 1000 + 1) + 1

    def slot_index(self, dimension: str, value: str, width_slots: int = 1) -> str:
        return f"floor(({value}) / {width_slots * _DIMENSIONS[dimension] * self.reach(dimension)})"


def convoy_days(pings: DataFrame, rule: ConvoyRule = ConvoyRule()) -> DataFrame:
    """Return the ping count, cell count and time range of ``truck_a``'s matching pings per convoy pair and UTC date."""
    pings = pings.select(*PING_COLUMNS).dropna()
    indexed_pings = _with_spacetime_columns(
        pings.withColumnRenamed("truck_id", "truck_a"), rule
    )
    visits = materialize(_aggregate_cell_visits(indexed_pings))
    skipped_cells = materialize(_select_skipped_hot_cells(visits, rule))
    flagged_pings = join_lookup(
        indexed_pings,
        skipped_cells.withColumn("seeks", F.lit(False)),
        skipped_cells.columns,
        "left",
    )
    flagged_pings = flagged_pings.fillna({"seeks": True}).withColumn(
        "period", F.expr(f"if(seeks, period, {_ALL_DAY})")
    )
    contacts = materialize(
        _find_candidate_contacts(
            _find_candidate_encounters(indexed_pings, flagged_pings, rule),
            skipped_cells,
            visits,
            rule,
        )
    )

    pings_a = _filter_to_contact_periods(
        flagged_pings, contacts, "truck_a", rule
    ).select(*_CELL_PERIOD_KEY, *PING_COLUMNS[1:])
    # Force a sort-merge join: contacts compress so well that Spark would underestimate their size and broadcast them.
    pings_a = pings_a.join(
        contacts.withColumnRenamed("stay", "only_stay").hint("merge"), _CELL_PERIOD_KEY
    )
    pings_a = _with_spacetime_columns(pings_a, rule).filter(
        "only_stay IS NULL OR only_stay = stay"
    )
    pings_b = _filter_to_contact_periods(
        indexed_pings.withColumnRenamed("truck_a", "truck_b"),
        contacts,
        "truck_b",
        rule,
        margin=1,
    )
    pings_b = pings_b.select("truck_b", *PING_COLUMNS[1:]).toDF(
        *(f"other_{name}" for name in PING_COLUMNS)
    )
    probes = pings_a.select(
        "truck_a",
        "truck_b",
        *PING_COLUMNS[1:],
        _explode_slots_along_dimension("t", rule).alias("slot_b"),
    )
    other_slot = rule.slot_index("t", "unix_seconds(other_event_ts)")
    join_condition = (
        F.expr(f"truck_b = other_truck_id AND slot_b = {other_slot}")
        & (F.abs(micros_between("event_ts", "other_event_ts")) <= rule.seconds * SECOND)
        & (
            distance_km("latitude", "longitude", "other_latitude", "other_longitude")
            <= rule.km
        )
    )
    return (
        _with_spacetime_columns(probes.join(pings_b, join_condition, "left_semi"), rule)
        .select(*_PAIR_DAY_KEY, *_CELL_KEY, "event_ts")
        .distinct()
        .groupBy(*_PAIR_DAY_KEY)
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct(*_CELL_KEY).alias("cells"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .filter(F.col("cells") >= rule.min_cells)
    )


def find_convoy_groups(convoys: DataFrame) -> DataFrame:
    """Group the trucks from ``convoy_days`` into connected components and count each truck's direct ``partners``."""
    edges = materialize(
        convoys.selectExpr("truck_a AS source", "truck_b AS target").distinct()
    )
    members = materialize(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    partner_counts = (
        add_reverse_edges(edges).groupBy("source").count().toDF("node", "partners")
    )
    labelled = join_lookup(members.join(partner_counts, "node"), groups, ["component"])
    return labelled.selectExpr("node AS truck_id", "group_id", "group_size", "partners")


def _with_spacetime_columns(pings: DataFrame, rule: ConvoyRule) -> DataFrame:
    """Add date, period, time bucket, grid cell and space-time coordinate columns.

    These are cheaper to recompute after a shuffle than to include in it.
    """
    position_meters = {
        axis: F.floor(km * 1000) for axis, km in to_cartesian_km().items()
    }
    coord_cols = {
        **position_meters,
        "t": F.unix_seconds("event_ts"),
        **map_cell(rule.cells_per_degree),
    }
    time_cols = {
        "event_date": utc_date("event_ts"),
        "stay": F.expr(f"pmod(t, {DAY // SECOND}) DIV {_STAY_BUCKET_SECONDS}"),
    }
    period = F.expr(rule.slot_index("t", "t", _SLOTS_PER_AREA))
    return pings.withColumns(coord_cols).withColumns({**time_cols, "period": period})


def _slot_hash(rule: ConvoyRule) -> Column:
    """Hash the slot indices into a slot id. Collisions only add false positives, which the exact check removes."""
    return F.xxhash64(
        *(F.expr(rule.slot_index(dimension, dimension)) for dimension in _DIMENSIONS)
    )


def _aggregate_cell_visits(indexed_pings: DataFrame) -> DataFrame:
    """Return one row per truck, date and grid cell, with a ``half_hours`` bitmask of when the truck was there."""
    half_hour_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (2 * utc_hour("event_ts")).cast("int")
    )
    return indexed_pings.groupBy(*_TRUCK_DAY_KEY, *_CELL_KEY).agg(
        F.bit_or(half_hour_bit).alias("half_hours")
    )


def _select_skipped_hot_cells(visits: DataFrame, rule: ConvoyRule) -> DataFrame:
    """Select up to ``min_cells - 1`` hot cells per truck and date to skip during candidate generation.

    Each skipped cell admits more false-positive candidates, so skipping is only worthwhile for a cell with far more
    traffic than all the remaining cells combined.
    """
    avg_concurrent_trucks = F.expr(
        "sum(bit_count(half_hours)) DIV bit_count(bit_or(half_hours)) AS crowd"
    )
    occupancy = materialize(
        visits.groupBy("event_date", *_CELL_KEY)
        .agg(avg_concurrent_trucks)
        .filter("crowd > 1")
    )
    truck_day_window = Window.partitionBy(*_TRUCK_DAY_KEY)
    traffic_rank = F.row_number().over(
        truck_day_window.orderBy(F.desc("company"), *_CELL_KEY)
    )
    return (
        join_lookup(visits, occupancy, ["event_date", *_CELL_KEY], "left")
        .fillna(1, "crowd")
        .selectExpr(
            *_TRUCK_DAY_KEY,
            *_CELL_KEY,
            f"crowd > {rule.crowd} AS crowded",
            "crowd * bit_count(half_hours) AS company",
        )
        .withColumn("dispensable", traffic_rank < rule.min_cells)
        .withColumn(
            "remaining",
            F.expr("sum(if(dispensable, 0, company))").over(truck_day_window),
        )
        .filter(
            f"crowded AND dispensable AND company > {_STRANGERS_PER_LOOKUP} * remaining"
        )
        .select(*_TRUCK_DAY_KEY, *_CELL_KEY)
    )


def _find_candidate_encounters(
    indexed_pings: DataFrame, flagged_pings: DataFrame, rule: ConvoyRule
) -> DataFrame:
    """Return presence records that may match trucks with greater ids, with those trucks' hashes in ``partners``.

    A ping with ``seeks`` set probes only its own area; its replicas in neighboring areas are only match targets.
    A row with a null ``stay`` covers the whole period.
    """
    home_area = F.xxhash64(
        *(
            F.expr(rule.slot_index(dimension, dimension, _SLOTS_PER_AREA))
            for dimension in _DIMENSIONS
        )
    )
    replicas = _explode_neighbor_slots(
        flagged_pings.withColumn("home", home_area), rule, _SLOTS_PER_AREA
    )
    replicas = replicas.selectExpr(
        "truck_a", *PING_COLUMNS[1:], "seeks AND slot_b = home AS seeks", "slot_b"
    )
    area_tiling = Tiling.among(
        _explode_neighbor_slots(indexed_pings, rule, _SLOTS_PER_AREA), "slot_b"
    )
    lower_bounds, upper_bounds = (
        F.array(*map(agg_func, _DIMENSIONS)) for agg_func in (F.min, F.max)
    )
    presence_records = (
        _with_spacetime_columns(area_tiling.gather(replicas), rule)
        .groupBy("tile", "seeks", *_PRESENCE_KEY, _slot_hash(rule).alias("slot"))
        .agg(
            lower_bounds.alias("low"),
            upper_bounds.alias("high"),
            F.count("*").alias("pings"),
        )
        .withColumn("stay", F.when(F.col("pings") > _FEW_PINGS, F.col("stay")))
    )
    return with_partners(
        presence_records, "truck_a", _PRESENCE_KEY, rule.reach("x"), rule.reach("t")
    )


def _find_candidate_contacts(
    encounters: DataFrame, skipped_cells: DataFrame, visits: DataFrame, rule: ConvoyRule
) -> DataFrame:
    """Return presence records where ``truck_a`` may match ``truck_b``, for pairs that could reach ``min_cells``.

    Skipped cells have no partner list. They are counted in ``spare`` and assumed to match any partner found elsewhere.
    """
    skipped_periods = skipped_cells.withColumn("period", F.lit(_ALL_DAY))
    cell_partners_sql = (
        "stays -> array_distinct(flatten(array_compact(stays.partners)))"
    )
    # A partner appears in the day's sorted array once per matched cell, so a lookahead checks its cell count.
    has_min_cells_sql = f"(partner, n) -> partner = get(met, int(n + greatest({rule.min_cells} - spare - 1, 0)))"
    contacts = (
        encounters.unionByName(skipped_periods, allowMissingColumns=True)
        .repartition(*_TRUCK_DAY_KEY)
        .groupBy(*_TRUCK_DAY_KEY, *_CELL_KEY)
        .agg(
            F.collect_list(F.struct(*_CELL_KEY, "period", "stay", "partners")).alias(
                "stays"
            )
        )
        .groupBy(*_TRUCK_DAY_KEY)
        .agg(
            F.collect_list("stays").alias("cells"),
            F.expr("count_if(stays[0].partners IS NULL) AS spare"),
        )
        .filter(F.size("cells") >= rule.min_cells)
        .withColumn(
            "met", F.expr(f"sort_array(flatten(transform(cells, {cell_partners_sql})))")
        )
        .withColumn(
            "likely", F.expr(f"array_distinct(filter(met, {has_min_cells_sql}))")
        )
        .select(*_TRUCK_DAY_KEY, "likely", F.inline(F.flatten("cells")))
        .selectExpr(
            *_PRESENCE_KEY,
            "explode(coalesce(array_intersect(partners, likely), likely)) AS partner",
        )
    )
    # Truck id hash collisions only add false positives, which the exact check removes.
    truck_lookup = materialize(
        visits.selectExpr("truck_a AS truck_b", "hash(truck_a) AS partner").distinct()
    )
    resolved_contacts = join_lookup(
        materialize(contacts.distinct()), truck_lookup, ["partner"]
    )
    return resolved_contacts.filter("truck_a < truck_b").drop("partner")


def _filter_to_contact_periods(
    indexed_pings: DataFrame,
    contacts: DataFrame,
    truck_col: str,
    rule: ConvoyRule,
    margin: int = 0,
) -> DataFrame:
    """Keep each truck's pings that fall in its contact periods or within ``margin`` periods of them.

    In dense traffic most trucks have contacts, but usually brief ones. Periods are looked up in bitmasks, 64 per row.
    """
    midnight = f"unix_date(event_date) * {DAY // SECOND}L"
    day_bounds = (
        rule.slot_index("t", f"{midnight} + {offset}", _SLOTS_PER_AREA)
        for offset in (0, DAY // SECOND)
    )
    first, last = (f"if(period = {_ALL_DAY}, {bound}, period)" for bound in day_bounds)
    bitmask_cols = {
        "word": F.expr("shiftright(sent_in, 6)"),
        "bit": F.expr("shiftleft(1L, int(sent_in & 63))"),
    }
    periods = contacts.selectExpr(
        truck_col,
        f"explode(sequence({first} - {margin}, {last} + {margin})) AS sent_in",
    )
    period_masks = materialize(
        periods.withColumns(bitmask_cols)
        .groupBy(truck_col, "word")
        .agg(F.bit_or("bit").alias("wanted"))
    )
    pings_with_bits = indexed_pings.withColumn(
        "sent_in", F.expr(rule.slot_index("t", "t", _SLOTS_PER_AREA))
    ).withColumns(bitmask_cols)
    return (
        join_lookup(pings_with_bits, period_masks, [truck_col, "word"])
        .filter("(wanted & bit) != 0")
        .select(*indexed_pings.columns)
    )


def _explode_neighbor_slots(
    indexed_pings: DataFrame, rule: ConvoyRule, width_slots: int = 1
) -> DataFrame:
    """Replicate each ping to every bin (``slot_b``) within match distance. Bins are ``width_slots`` slots wide."""
    for dimension in _DIMENSIONS:
        indexed_pings = indexed_pings.withColumn(
            dimension, _explode_slots_along_dimension(dimension, rule, width_slots)
        )
    return indexed_pings.withColumn("slot_b", F.xxhash64(*_DIMENSIONS)).drop(
        *_DIMENSIONS
    )


def _explode_slots_along_dimension(
    dimension: str, rule: ConvoyRule, width_slots: int = 1
) -> Column:
    """Explode to one row per bin within match distance along ``dimension``. Bins are ``width_slots`` slots wide."""
    low, high = (
        rule.slot_index(
            dimension, f"{dimension} {sign} {rule.reach(dimension)}", width_slots
        )
        for sign in "-+"
    )
    return F.expr(f"explode(sequence({low}, {high}))")
