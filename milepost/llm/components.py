"""Group near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.limits import rows_per_group
from milepost.llm.arrays import splitmix64
from milepost.operators.joins import salted_join
from milepost.sources.scratch import materialize


def find_local_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges from ``sources`` to ``targets``."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[sources] != roots[targets]
        sources = roots[sources[unmerged]]
        targets = roots[targets[unmerged]]
    return roots


def assign_component_leaders(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``leader`` column to ``nodes_df``: the minimum ``first`` in each node's connected component.

    ``nodes_df`` has a unique 64-bit ``node``, and ``edges_df`` has ``source`` and ``target``. Isolated nodes are
    excluded from the search, and components of any size are distributed across tasks.
    """
    components_df = materialize(
        _find_connected_components(edges_df).join(
            nodes_df.select("node", "first"), "node"
        )
    )
    leaders_df = components_df.groupBy("component").agg(F.min("first").alias("leader"))
    assigned_df = salted_join(
        components_df.select("node", "component"), leaders_df, ["component"]
    ).select("node", "leader")
    return nodes_df.join(assigned_df, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, using randomised contraction.

    Each task finds the components of a bounded block of edges, and each node merges into the root with the lowest
    random rank proposed for it by any block. Each iteration shrinks the graph by at least a constant factor, until all
    blocks agree on every node's root.
    """
    limit = rows_per_group(edges_df.sparkSession)
    label_dfs = []
    for iteration in count():
        edges_df = materialize(edges_df.select("source", "target"))
        propose = partial(_propose_roots, limit=limit, salt=iteration)
        proposals_df = edges_df.coalesce(edges_df.count() // limit + 1).mapInArrow(
            propose, "node LONG, root LONG, rank LONG"
        )
        aggregations = [
            F.min_by("root", "rank").alias("component"),
            (F.min("rank") < F.max("rank")).alias("disputed"),
        ]
        merged_df = materialize(proposals_df.groupBy("node").agg(*aggregations))
        label_dfs.append(merged_df.drop("disputed"))
        if merged_df.filter("disputed").isEmpty():
            break
        edges_df = (
            _relabel(
                _relabel(edges_df, "source", label_dfs[-1]), "target", label_dfs[-1]
            )
            .filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct()
        )
    return reduce(
        lambda acc, df: materialize(_relabel(df, "component", acc)), reversed(label_dfs)
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    labelled_df = salted_join(df, labels_df.toDF(column, "label"), [column], "left")
    return labelled_df.withColumn(column, F.coalesce("label", column)).select(
        *df.columns
    )


def _propose_roots(
    batches: Iterator[pa.RecordBatch], limit: int, salt: int
) -> Iterator[pa.RecordBatch]:
    for block in _coalesce_batches(batches, limit):
        endpoints = np.concatenate(
            [block["source"].to_numpy(), block["target"].to_numpy()]
        )
        ranks = splitmix64(endpoints.view(np.uint64) + np.uint64(salt)).view(np.int64)
        ranks, first_idx, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = find_local_roots(len(ranks), *np.split(local_ids, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
