"""Iterative graph algorithms on an edge list with ``source`` and ``target`` columns.

Intermediate results are materialized, so query plans stay short and a lost executor costs a few iterations at most.
"""

import heapq
from collections import defaultdict
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import TOTAL_BYTES, join_lookup
from milepost.operators.ranking import first_per_key
from milepost.sources.scratch import materialize

_STEPS_PER_TABLE = 5


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with a ``component``, identified by one of its nodes; direction is ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    smallest hash. That shrinks any graph by a constant factor, so even a long chain needs few iterations, and each
    processes fewer edges than the last.
    """
    edges = materialize(edges.select("source", "target"))
    # No label table has more rows than there are edge endpoints, so one size bound covers all of them.
    label_bytes = edges.selectExpr(f"3 * {TOTAL_BYTES}").first()[0]

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        labelled = join_lookup(
            df, labels.toDF(column, "label"), [column], "left", label_bytes
        )
        return labelled.withColumn(column, F.coalesce("label", column)).select(
            *df.columns
        )

    mappings = []
    for iteration in count():
        candidates = add_reverse_edges(edges).selectExpr(
            "source AS node", "stack(2, source, target) AS choice"
        )
        representative = F.min_by("choice", F.xxhash64("choice", F.lit(str(iteration))))
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = materialize(
            relabel(relabel(edges, "source", mapping), "target", mapping)
            .where("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order, so each of these progressively smaller tables is processed only once.
    return reduce(
        lambda labels, mapping: relabel(mapping, "component", labels),
        reversed(mappings),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over edges with a ``weight``, returning each ``node`` with its ``score`` and ``weight_in``.

    Scores start out uniform, and dangling nodes distribute their score evenly over all nodes. Each iteration thus
    adds the same base score to every node, chosen so that the scores sum to 1, which then propagates along the edges.
    Propagation is linear, so it is computed once for a base score of 1. This avoids a global aggregation per iteration.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    weights = edges.selectExpr(
        "stack(2, source, weight, weight * 0, target, weight * 0, weight) AS (node, sent, got)"
    )
    nodes = materialize(
        weights.groupBy("node").agg(
            F.sum("sent").alias("weight_out"), F.sum("got").alias("weight_in")
        )
    )
    transitions = edges.join(nodes, F.expr("source = node")).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    propagated = _propagate_scores(nodes, materialize(transitions), iterations)

    mass_by_step = dict(propagated.groupBy("step").agg(F.sum("amount")).collect())
    # Base scores are stored newest first, so each one's index is the number of steps it has propagated.
    base_scores = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * mass_by_step.get(step, 0)
            for step, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1))
    scores = propagated.groupBy("node").agg(
        F.sum(F.col("amount") * F.lit(base_scores)[F.col("step")]).alias("score")
    )
    return scores.join(nodes.select("node", "weight_in"), "node")


def _propagate_scores(
    nodes: DataFrame, transitions: DataFrame, steps: int
) -> DataFrame:
    """Propagate an initial score of 1 per node through ``transitions``, giving the ``amount`` per node and step."""
    scores = nodes.selectExpr("node", "1D AS amount")
    checkpoints = [scores.withColumn("step", F.lit(0))]
    pending = []
    for step in range(1, steps + 1):
        scores = (
            scores.join(transitions, "node")
            .groupBy("target")
            .agg(F.expr("sum(amount * share)"))
            .toDF("node", "amount")
        )
        pending.append(scores.withColumn("step", F.lit(step)))
        if len(pending) == _STEPS_PER_TABLE or step == steps:
            checkpoints.append(
                materialize(reduce(DataFrame.union, pending).where("node IS NOT NULL"))
            )
            scores = checkpoints[-1].where(F.col("step") == step)
            pending = []
    return reduce(DataFrame.union, checkpoints)


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from any origin to each reachable ``node``.

    Nodes are integers, and the caller partitions them into blocks of bounded size, such as map tiles: ``edges`` has
    ``source``, ``source_block``, ``target``, ``target_block`` and a non-negative ``cost``, and ``origins``
    has ``node`` and ``block``. Each iteration runs Dijkstra's algorithm within every block that received a
    lower cost, so the iteration count grows with the number of blocks on a path rather than the number of edges.
    """

    def run_dijkstra(
        block_edges: pd.DataFrame, block_nodes: pd.DataFrame
    ) -> pd.DataFrame:
        adjacency = defaultdict(list)
        for edge in block_edges.itertuples():
            adjacency[edge.source].append(edge)
        best_costs = dict(zip(block_nodes.node, block_nodes.cost, strict=True))
        queue = sorted(
            zip(
                block_nodes.cost[block_nodes.fresh],
                block_nodes.node[block_nodes.fresh],
                strict=True,
            )
        )
        updates = {}
        while queue:
            cost, node = heapq.heappop(queue)
            for edge in adjacency.pop(node, ()):
                new_cost = cost + edge.cost
                if new_cost < best_costs.get(edge.target, float("inf")):
                    best_costs[edge.target] = new_cost
                    updates[edge.target] = (
                        edge.target_block,
                        new_cost,
                        edge.target_block != edge.source_block,
                    )
                    heapq.heappush(queue, (new_cost, edge.target))
        return pd.DataFrame(
            [(node, *update) for node, update in updates.items()],
            columns=block_nodes.columns,
        )

    # `fresh` marks the frontier: nodes whose cost has not yet been propagated within their own block.
    costs = materialize(
        origins.selectExpr("node", "block", "0D AS cost", "true AS fresh").distinct()
    )
    while not (
        active_blocks := costs.where("fresh").selectExpr("block AS active")
    ).isEmpty():
        active_edges = edges.join(
            active_blocks, F.expr("source_block = active"), "left_semi"
        )
        active_nodes = costs.join(active_blocks, F.expr("block = active"), "left_semi")
        blocks = active_edges.groupBy("source_block").cogroup(
            active_nodes.groupBy("block")
        )
        candidates = costs.withColumn("fresh", F.lit(False)).unionByName(
            blocks.applyInPandas(run_dijkstra, costs.schema)
        )
        costs = materialize(
            first_per_key(candidates, ["node", "block"], ["cost", "fresh"])
        )
    return costs.select("node", "cost")
