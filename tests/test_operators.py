"""Test the generic operators against plain Spark windows or brute-force references, under default and stress settings."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from milepost.functions.clock import MINUTE
from milepost.limits import ROWS_PER_GROUP
from milepost.operators import simplify
from milepost.operators.bloom import build_filter, might_contain
from milepost.operators.boxes import join_boxes
from milepost.operators.graph import connected_components, page_rank, shortest_paths
from milepost.operators.joins import join_lookup
from milepost.operators.nearest import find_nearest_neighbours
from milepost.operators.polygons import PolygonIndex
from milepost.operators.ranking import exact_median, number_rows
from milepost.operators.simplify import simplify_lines
from milepost.operators.timeline import (
    SLICE,
    Timeline,
    agg_preceding,
    lead_columns,
    agg_reverse_cumulative,
    lag_columns,
    agg_cumulative,
)
from milepost.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at_minute,
    collect_sorted,
    create_df,
    great_circle_km,
)

POINT_SCHEMA = "id INT, latitude DOUBLE, longitude DOUBLE"


@pytest.fixture
def chance():
    return random.Random(11)


def test_timeline_annotate_matches_plain_window_functions(either_spark, chance):
    positions = {
        "hot": range(-150, 150),
        "sparse": range(-9000, 9000, 700),
        "lone": [5],
        None: range(90),
    }
    rows = [
        (key, n, chance.choice([None, *range(-3, 9)]))
        for key, key_positions in positions.items()
        for n in key_positions
    ]
    df = create_df(either_spark, "key STRING, n BIGINT, value BIGINT", rows)
    aggregates = {
        "a": agg_preceding(F.max, "n"),
        "b": agg_reverse_cumulative(F.sum, "n"),
    }
    actual_df = Timeline(("key",), "n", 100).annotate(
        df, **lag_columns("value"), **lead_columns("value"), **aggregates
    )
    window = "OVER (PARTITION BY key ORDER BY n"
    expected_df = df.selectExpr(
        "*",
        f"lag(value) {window})",
        f"lead(value) {window})",
        f"max(n) {window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"sum(n) {window} DESC)",
    )
    assert collect_sorted(
        actual_df, *df.columns, "prev_value", "next_value", *aggregates
    ) == collect_sorted(expected_df)


def test_timeline_splits_skewed_slice(strained_spark):
    skewed_df = strained_spark.range(1000).selectExpr(
        "'hot' AS key", "id", "if(id < 990, id, id * 1000) AS n"
    )
    rows = collect_sorted(
        Timeline(("key",), "n", 10**6).annotate(
            skewed_df, total=agg_cumulative(F.sum, "id")
        )
    )
    assert [row.total for row in rows] == [n * (n + 1) // 2 for n in range(1000)]
    slice_sizes = Counter(row[SLICE] for row in rows)
    assert max(slice_sizes.values()) <= 40 and len(slice_sizes) < 150


def test_as_of_join_includes_exact_matches_and_preserves_nulls(either_spark):
    facts = create_df(
        either_spark,
        "key STRING, n BIGINT",
        [("a", n) for n in (0, 10, 10, 499, 500, 9000)] + [("b", 600)],
    )
    states = create_df(
        either_spark,
        "key STRING, n BIGINT, state STRING",
        [("a", 10, "first"), ("a", 500, None)],
    )
    joined = collect_sorted(Timeline(("key",), "n", 100).as_of(facts, states))
    assert [row.state for row in joined] == [
        None,
        "first",
        "first",
        "first",
        None,
        None,
        None,
    ]


def test_events_after_excludes_interval_start_and_includes_end(either_spark, chance):
    probes, events = (
        [("a", at_minute(minute)) for minute in chance.sample(range(400), 60)]
        for _ in range(2)
    )
    input_dfs = (
        create_df(either_spark, "key STRING, instant TIMESTAMP", rows)
        for rows in (probes, events)
    )
    expected = []
    for key, probe_ts in probes:
        matches = [
            event_ts
            for _, event_ts in events
            if probe_ts < event_ts <= probe_ts + timedelta(minutes=10)
        ]
        expected.append((key, probe_ts, len(matches), min(matches, default=None)))
    assert collect_sorted(
        Timeline(("key",), "instant").events_after(*input_dfs, 10 * MINUTE)
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(either_spark, how):
    facts = either_spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup = create_df(
        either_spark,
        "key BIGINT, name STRING",
        [(0, "hot"), (0, "again"), (4, "rare"), (None, "none")],
    )
    assert collect_sorted(join_lookup(facts, lookup, ["key"], how)) == collect_sorted(
        facts.join(lookup, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions_when_too_large_to_broadcast(
    strained_spark,
):
    session = strained_spark.newSession()
    for name, value in strained_spark.conf.getAll.items():
        if "milepost" in name or "Broadcast" in name:
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts, lookup = (
        session.range(size).selectExpr("hash(id) * 0 AS key", f"id AS n{size}")
        for size in (4000, 1)
    )
    partition_sizes = Counter(
        collect_sorted(
            join_lookup(facts, lookup, ["key"]).select(F.spark_partition_id())
        )
    )
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 1000


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = number_rows(
        session.range(500).selectExpr("id * 7 % 500 AS value"), ["value"]
    )
    assert collect_sorted(numbered_df) == [(n + 1, n) for n in range(500)]


def test_median_is_exact(spark, chance):
    groups = {
        size: [chance.choice([2.0, 2.5, chance.uniform(-9, 9)]) for _ in range(size)]
        for size in range(1, 30)
    }
    df = create_df(
        spark,
        "key INT, value DOUBLE",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(
        collect_sorted(exact_median(df, ["key"], "value", bin_width=1)), expected
    )


def test_bounding_box_join_returns_each_match_once_for_any_box_size(
    either_spark, chance
):
    points = [
        (n, chance.gauss(0, 1) ** 5 % 90, chance.gauss(0, 1) ** 5 % 180)
        for n in range(200)
    ]
    boxes = [
        (n, y, y + 10 ** chance.uniform(-3, 3), x - 10 ** chance.uniform(-3, 3), x)
        for n, y, x in points[:60]
    ]
    schema = "box INT, lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE"
    actual_df = join_boxes(
        create_df(either_spark, POINT_SCHEMA, points),
        create_df(either_spark, schema, boxes),
    )
    expected = [
        (n, box)
        for n, y, x in points
        for box, y1, y2, x1, x2 in boxes
        if y1 <= y <= y2 and x1 <= x <= x2
    ]
    assert collect_sorted(actual_df, "id", "box") == expected


def test_point_in_polygon_follows_even_odd_rule_including_on_edges(spark, chance):
    grid_points = [(y / 8, x / 8) for y in range(-1, 18) for x in range(-1, 18)]
    points = grid_points + [
        (chance.uniform(0, 2), chance.uniform(0, 2)) for _ in range(600)
    ]
    outlines = [
        chance.choices(grid_points, k=num_vertices)
        for num_vertices in (3, 3, 4, 5, 8, 40, 400)
    ]
    outlines.append(
        [(0.0, 0.0), (0.0, 2.0), (0.51, 2.0), (0.51, 1.0), (2.0, 1.0), (2.0, 0.0)]
    )
    schema = "shape INT, outline ARRAY<STRUCT<latitude: DOUBLE, longitude: DOUBLE>>"
    polygons = create_df(spark, schema, enumerate(outlines))
    actual_df = PolygonIndex(polygons, "shape").around(
        create_df(spark, POINT_SCHEMA, [(n, *point) for n, point in enumerate(points)])
    )
    expected = [
        (n, shape)
        for n, point in enumerate(points)
        for shape, outline in enumerate(outlines)
        if brute_force.is_point_in_polygon(point, outline)
    ]
    assert collect_sorted(actual_df, "id", "shape") == expected


@pytest.mark.parametrize("within_km", [None, 30])
def test_nearest_neighbour_search_handles_dense_clusters_poles_and_antimeridian(
    spark, chance, within_km
):
    def generate_points(count):
        clusters = [
            (41.86, -87.66, 0),
            (41.86, -87.66, 0.01),
            (0, 180, 0.3),
            (89.9, 0, 90),
            (0, 0, 60),
        ]
        samples = [
            (chance.gauss(y, stddev), chance.gauss(x, stddev))
            for y, x, stddev in chance.choices(clusters, k=count)
        ]
        return [
            (n, max(-89.99, min(89.99, y)), (x + 180) % 360 - 180)
            for n, (y, x) in enumerate(samples)
        ]

    query_points = generate_points(80)
    targets = generate_points(900)
    actual_df = find_nearest_neighbours(
        create_df(spark, POINT_SCHEMA, query_points),
        "id",
        create_df(spark, POINT_SCHEMA.replace("id", "target"), targets),
        "target",
        3,
        within_km,
    )
    expected = []
    for query_id, *query_coords in query_points:
        ranked = sorted(
            (great_circle_km(query_coords, target_coords), target)
            for target, *target_coords in targets
        )[:3]
        within_radius = [
            (target, km)
            for km, target in ranked
            if within_km is None or km <= within_km
        ]
        expected += [
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(within_radius, start=1)
        ]
    assert_same_rows(
        collect_sorted(actual_df, "id", "choice", "target", "km"), expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2000, 2000)]
    )
    components = {}
    for node, component in collect_sorted(
        connected_components(create_df(spark, "source INT, target INT", edges))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000],
    ]


def test_page_rank_handles_dangling_nodes_and_nodes_without_incoming_edges(
    spark, chance
):
    weights = {
        (chance.randrange(30), chance.randrange(10, 40)): chance.randint(1, 9)
        for _ in range(70)
    }
    edges = create_df(
        spark,
        "source INT, target INT, weight BIGINT",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert_same_rows(
        collect_sorted(page_rank(edges, 7, 0.85), "node", "score"),
        brute_force.page_rank(weights, 7).items(),
    )


def test_shortest_paths_cross_blocks(spark, chance):
    costs = {
        (chance.randrange(60), chance.randrange(60)): chance.random()
        for _ in range(150)
    }
    schema = "source BIGINT, source_block BIGINT, target BIGINT, target_block BIGINT, cost DOUBLE"
    edges = create_df(
        spark,
        schema,
        [(src, src // 20, dst, dst // 20, cost) for (src, dst), cost in costs.items()],
    )
    actual_df = shortest_paths(
        edges, create_df(spark, "node BIGINT, block BIGINT", [(0, 0), (59, 2)])
    )
    assert_same_rows(
        collect_sorted(actual_df),
        brute_force.shortest_path_costs(costs, [0, 59]).items(),
    )


def test_simplify_lines_matches_douglas_peucker_for_small_and_oversized_lines(
    either_spark, chance
):
    lines = {
        "wavy": [(n / 10, math.sin(n / 9) + chance.gauss(0, 0.03)) for n in range(200)],
        "loop": [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0), (0.0, 0.0)],
        "parked": [(5.0, 5.0)] * 90,
        "overshoot": [(0.0, 0.0), (3.0, 0.0), (1.0, 0.0)],
        "dot": [(1.0, 2.0)],
    }
    points = [
        (name, n, *point)
        for name, line in lines.items()
        for n, point in enumerate(line)
    ]
    schema = "name STRING, position BIGINT, x DOUBLE, y DOUBLE"
    simplified_df = simplify_lines(
        create_df(either_spark, schema, points), ["name"], 0.1
    )
    expected = [
        (name, n)
        for name, line in lines.items()
        for n in brute_force.douglas_peucker(line, 0.1)
    ]
    assert collect_sorted(simplified_df, "name", "position") == sorted(expected)


def test_simplify_lines_does_not_materialize_points_on_every_split(spark, monkeypatch):
    session = spark.newSession()
    materialized_columns = []
    session.conf.set(ROWS_PER_GROUP, "40")
    monkeypatch.setattr(
        simplify,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    line = [(n / 10, math.sin(n / 9) * (1 + n / 100)) for n in range(240)]
    points = create_df(
        session,
        "name INT, position BIGINT, x DOUBLE, y DOUBLE",
        [(1, n, *xy) for n, xy in enumerate(line)],
    )
    simplified_df = simplify_lines(points, ["name"], 0.1)
    assert collect_sorted(simplified_df, "position") == sorted(
        zip(brute_force.douglas_peucker(line, 0.1))
    )
    num_splits, num_point_writes = (
        sum(name in columns for columns in materialized_columns)
        for name in ("cut", "x")
    )
    assert num_splits > 4 and num_point_writes == math.ceil(num_splits / 4)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).selectExpr("id", "id % 3 AS part")
    is_member = "id < 30000 AND part < 2"
    bloom_filter = build_filter(keys.filter(is_member), ["id"], "part")
    by_membership = might_contain(keys, bloom_filter, ["id"], "part", "maybe").groupBy(
        F.expr(is_member)
    )
    positive_rate = dict(
        collect_sorted(by_membership.agg(F.avg(F.col("maybe").cast("int"))))
    )
    assert positive_rate[True] == 1 and positive_rate[False] < 0.005
    assert bloom_filter.count() * 64 <= 2 * 20_000
