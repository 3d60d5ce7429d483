"""Spatial grid analytics: ping density, hotspots and the graph of truck movements between cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import IS_MOVING, compute_steps
from milepost.functions.geo import Box, distance_km, grid_index, map_cell
from milepost.operators.graph import (
    add_reverse_edges,
    connected_components,
    page_rank,
    shortest_paths,
)
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

# A cell's node id packs its row into the high 32 bits and its column into the low 32 bits. Node ids
# sort by row and then column, and adding `_ROW_STRIDE` gives the cell above.
_ROW_STRIDE = 2**32
_TILE_CELLS = 64


def compute_density(pings: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Compute ping count, distinct trucks and latest event time per cell at each resolution (cells per degree)."""
    cell_structs = [
        F.struct(
            F.lit(resolution),
            grid_index("latitude", resolution),
            grid_index("longitude", resolution),
        )
        for resolution in resolutions
    ]
    cell_key = ["cells_per_degree", "cell_y", "cell_x"]
    return (
        pings.select(
            "truck_id", "event_ts", F.inline(F.array(*cell_structs)).alias(*cell_key)
        )
        .groupBy(*cell_key)
        .agg(F.count("*"), F.count_distinct("truck_id"), F.max("event_ts"))
        .toDF(*cell_key, "pings", "trucks", "last_ts")
    )


def find_hotspots(
    pings: DataFrame, cells_per_degree: int = 500, min_pings: int = 20
) -> DataFrame:
    """Find cells with at least ``min_pings`` pings and more than one truck, and cluster the adjacent ones."""
    dense_cells = materialize(
        pings.withColumns(map_cell(cells_per_degree))
        .groupBy(_encode_node_id("cell_y", "cell_x").alias("node"))
        .agg(
            F.count("*").alias("pings"),
            (F.min("truck_id") != F.max("truck_id")).alias("shared"),
        )
        .filter(f"pings >= {min_pings} AND shared")
    )
    # Checking half of the neighbors finds each adjacent pair once; the self-loop keeps isolated cells in the graph.
    neighbors_sql = f"explode(array(node, node + 1, node + {_ROW_STRIDE - 1}, node + {_ROW_STRIDE}, node + {_ROW_STRIDE + 1})) AS target"
    edges = dense_cells.selectExpr("node AS source", neighbors_sql).join(
        dense_cells, F.expr("target = node"), "left_semi"
    )
    members = materialize(dense_cells.join(connected_components(edges), "node"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("corner"),
        F.count("*").alias("cluster_cells"),
        F.sum("pings").alias("cluster_pings"),
    )
    return join_lookup(members, clusters, ["component"]).select(
        *_decode_node_id("node", "cell"),
        "pings",
        *_decode_node_id("corner", "cluster"),
        "cluster_cells",
        "cluster_pings",
    )


def get_cell_transitions(steps: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the steps that cross from one cell (``from_y``, ``from_x``) into another (``to_y``, ``to_x``)."""
    endpoint_cols = {
        "from_y": "prev_latitude",
        "from_x": "prev_longitude",
        "to_y": "latitude",
        "to_x": "longitude",
    }
    indexed_steps = steps.withColumns(
        {
            name: grid_index(coord_col, cells_per_degree)
            for name, coord_col in endpoint_cols.items()
        }
    )
    return indexed_steps.filter("from_y != to_y OR from_x != to_x")


def compute_cell_pagerank(
    pings: DataFrame,
    cells_per_degree: int = 100,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank of each cell, with edges weighted by transition count."""
    ranked = page_rank(
        _build_cell_edges(pings, cells_per_degree, F.count("*").alias("weight")),
        iterations,
        damping,
    )
    return ranked.select(
        *_decode_node_id("node", "cell"), F.col("weight_in").alias("arrivals"), "score"
    )


def compute_travel_minutes(
    pings: DataFrame, box: Box, cells_per_degree: int = 20
) -> DataFrame:
    """Compute the shortest travel time to each cell from any cell centered in ``box``, using observed speeds."""

    def get_centroid(node_col: str) -> dict[str, Column]:
        y, x = (
            (index + 0.5) / cells_per_degree
            for index in _decode_node_id(node_col, node_col)
        )
        return {f"{node_col}_latitude": y, f"{node_col}_longitude": x}

    def get_tile_id(node_col: str) -> Column:
        y, x = (
            F.floor(index / _TILE_CELLS)
            for index in _decode_node_id(node_col, node_col)
        )
        return (y * _ROW_STRIDE + x).alias(f"{node_col}_block")

    centroid_distance_km = distance_km(
        "source_latitude", "source_longitude", "target_latitude", "target_longitude"
    )
    edges = materialize(
        _build_cell_edges(
            pings,
            cells_per_degree,
            F.expr("sum(seconds) / 60 / sum(km) AS minutes_per_km"),
        )
        .withColumns(get_centroid("source") | get_centroid("target"))
        .withColumn("cost", centroid_distance_km * F.col("minutes_per_km"))
        .select(
            "source", get_tile_id("source"), "target", get_tile_id("target"), "cost"
        )
    )
    origins = (
        add_reverse_edges(edges)
        .withColumns(get_centroid("source"))
        .filter(box.contains("source_latitude", "source_longitude"))
    )
    path_costs = shortest_paths(
        edges, origins.select("source", get_tile_id("source")).toDF("node", "block")
    )
    return path_costs.select(
        *_decode_node_id("node", "cell"), F.col("cost").alias("minutes")
    )


def _build_cell_edges(
    pings: DataFrame, cells_per_degree: int, agg_expr: Column
) -> DataFrame:
    transitions = get_cell_transitions(
        compute_steps(pings).filter(IS_MOVING), cells_per_degree
    )
    return transitions.groupBy(
        _encode_node_id("from_y", "from_x").alias("source"),
        _encode_node_id("to_y", "to_x").alias("target"),
    ).agg(agg_expr)


def _encode_node_id(y: str, x: str) -> Column:
    return F.expr(f"{y} * {_ROW_STRIDE} + {x} + {_ROW_STRIDE // 2}")


def _decode_node_id(node_col: str, prefix: str) -> tuple[Column, Column]:
    """Decode a node id into its grid row and column, aliased as ``<prefix>_y`` and ``<prefix>_x``."""
    y = F.expr(
        f"CAST(({node_col} - pmod({node_col}, {_ROW_STRIDE})) DIV {_ROW_STRIDE} AS INT)"
    )
    x = F.expr(f"CAST(pmod({node_col}, {_ROW_STRIDE}) - {_ROW_STRIDE // 2} AS INT)")
    return y.alias(f"{prefix}_y"), x.alias(f"{prefix}_x")
