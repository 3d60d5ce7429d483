"""Find near-duplicate vectors by cosine similarity with multi-index Hamming tables (Norouzi, Punjani and Fleet, 2012).

Exact duplicates are merged first. The hash buckets are then searched twice: candidates are retrieved from the short
codes alone, and only rows with a candidate are reranked with the original vectors. An oversized bucket is split into
blocks, and each pair of blocks, a *tile*, is processed as its own group. A pair of rows is assigned to the first table
in which it collides, so it is counted once. Each tile emits only counts and a spanning forest.

A large cluster of near-duplicates would still have quadratic cost. However, vectors within half the threshold angle of
one centre, a *core*, are all linked by the triangle inequality. Pairs inside a core are counted rather than compared,
and its members are indexed only to match vectors outside it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import to_list_array
from milepost.llm.batches import annotate
from milepost.llm.components import assign_component_leaders, find_local_roots
from milepost.llm.cores import NO_CORE, Cores
from milepost.llm.quantiser import (
    Quantiser,
    fit_quantiser,
    fold_to_dimensions,
    rescale_vectors,
)
from milepost.llm.sampling import bounded_sample
from milepost.operators.joins import join_lookup, salted_join
from milepost.sources.scratch import materialize

_BUCKET_KEY = ["length", "table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]
_SAMPLE_BYTES = 64 << 20


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    sample_rows: int = 8192,
    block_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links`` to other rows, and ``component_id``, the smallest id in its connected component.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``, and never below it. The index
    is fitted on at most ``sample_rows`` vectors, covers every row, and targets ``recall`` for pairs exactly at the
    threshold. Rows are compared in blocks of about ``block_rows``; the block size does not affect the result.

    Vectors that are null, empty or zero, or contain null or non-finite components, have no links, and vectors of
    different lengths are never linked. Duplicate rows are linked like any other exact duplicates. Null ids are ignored
    when choosing a component id. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col(vector_column)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("low"), F.xxhash64(F.lit(1), vector).alias("high")
        ),
    )
    rows = vectors.select(
        F.col(id_column).alias("id"), digest.alias("digest"), vector.alias("vector")
    )
    nodes = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    sample = _sample_unit_vectors(nodes, sample_rows)
    quantiser = fit_quantiser(sample, nodes.count(), threshold, recall)
    encoded = materialize(
        _quantise_nodes(nodes, quantiser, Cores.in_sample(sample, threshold))
    )
    matches = materialize(
        _search(_explode_tiles(encoded, block_rows), nodes, quantiser, threshold).union(
            _link_within_cores(encoded)
        )
    )

    edges = matches.filter("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_leaders(nodes.drop("vector"), edges).join(
        degrees, "node", "left"
    )
    results_by_digest = components.selectExpr(
        "digest", "leader", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    return salted_join(
        rows.drop("vector"), results_by_digest, ["digest"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("leader", "id").alias("component_id"),
    )


def _sample_unit_vectors(nodes: DataFrame, sample_rows: int) -> np.ndarray:
    """Sample vectors and return those of the most common length as unit vectors."""
    examples = nodes.select(F.lit(0).alias("label"), F.col("vector").alias("value"))
    sample = bounded_sample(examples, 8 * F.size("value"), sample_rows, _SAMPLE_BYTES)[
        "value"
    ].combine_chunks()
    largest_group = max(
        (matrix for _, matrix in _group_by_length(sample)),
        key=len,
        default=np.ones((1, 1)),
    )
    return fold_to_dimensions(largest_group, largest_group.shape[1])


def _search(
    tiles: DataFrame, nodes: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Return one row per tile and linked ``node``, with the number of rows it is linked to (``links``) and the ``root``
    of its connected component within the tile."""

    def retrieve(tile: pa.Table) -> pa.Table:
        left_rows, right_rows, candidates = _find_candidate_pairs(tile, quantiser)
        return tile.take(
            np.union1d(
                left_rows[candidates.any(axis=1)], right_rows[candidates.any(axis=0)]
            )
        )

    def rerank(tile: pa.Table) -> pa.Table:
        left_rows, right_rows, candidates = _find_candidate_pairs(tile, quantiser)
        vectors = rescale_vectors(_to_matrix(tile["vector"]))
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        cosines = (
            vectors[left_rows]
            @ vectors[right_rows].T
            / np.outer(norms[left_rows], norms[right_rows])
        )
        left_matches, right_matches = np.nonzero(candidates & (cosines >= threshold))
        left_rows = left_rows[left_matches]
        right_rows = right_rows[right_matches]
        size = len(tile)
        node = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = (
            np.bincount(left_rows, copies[right_rows], size)
            + np.bincount(right_rows, copies[left_rows], size)
        ).astype(np.int64)
        return pa.table(
            {
                "node": node,
                "root": node[find_local_roots(size, left_rows, right_rows)],
                "links": links,
            }
        ).filter(links > 0)

    retrieved = tiles.groupBy(*_TILE_KEY).applyInArrow(retrieve, tiles.schema)
    with_vectors = retrieved.join(nodes.select("node", "vector", "copies"), "node")
    return with_vectors.groupBy(*_TILE_KEY).applyInArrow(
        rerank, "node LONG, root LONG, links LONG"
    )


def _quantise_nodes(nodes: DataFrame, quantiser: Quantiser, cores: Cores) -> DataFrame:
    """Replace each node's vector with its ``code``, its bucket ``keys`` in all hash tables, and its ``core``."""

    def encode(vectors: pa.Array) -> list:
        codes = np.zeros((len(vectors), quantiser.projection.shape[1] // 64), np.uint64)
        core_ids = np.full(len(vectors), NO_CORE)
        for indices, matrix in _group_by_length(vectors):
            codes[indices], core_ids[indices] = quantiser.encode(matrix), cores.holding(
                matrix
            )
        return [
            _matrix_to_list_array(codes.view(np.int64)),
            _matrix_to_list_array(quantiser.keys(codes)),
            core_ids,
        ]

    encoded = annotate(
        nodes,
        F.col("vector"),
        lambda: encode,
        "code ARRAY<LONG>, keys ARRAY<INT>, core LONG",
    )
    return encoded.select(
        "node", "copies", F.size("vector").alias("length"), "code", "keys", "core"
    )


def _link_within_cores(encoded: DataFrame) -> DataFrame:
    """Return link counts and roots for the pairs inside each core, in the same schema as ``_search``."""
    members = encoded.filter(F.col("core") != NO_CORE)
    # Safe to broadcast: there are at most MAX_CORES rows.
    totals = F.broadcast(
        members.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    return members.join(totals, "core").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _explode_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Explode each node into one row per hash table and tile that includes its ``block``.

    In an oversized bucket, each core gets its own blocks, with the core id in the upper 32 bits of the block id.
    """
    entries = encoded.select(
        "node", "length", "code", "core", F.posexplode("keys").alias("table", "key")
    )
    block_counts = (
        entries.groupBy(*_BUCKET_KEY, "core")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_rows))
    )
    oversized_buckets = (
        block_counts.groupBy(*_BUCKET_KEY)
        .agg(
            F.sum("count").alias("size"),
            F.expr("map_from_entries(collect_list(struct(core, blocks))) AS blocks"),
        )
        .filter(F.col("size") > block_rows)
    )
    block_id = "coalesce(shiftleft(core, 32) + pmod(hash(node), blocks[core]), 0)"
    paired_cores = f"filter(map_keys(blocks), part -> part != core OR part = {NO_CORE})"
    paired_blocks = f"transform({paired_cores}, part -> sequence(shiftleft(part, 32), shiftleft(part, 32) + blocks[part] - 1))"
    tile_columns = [
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    ]
    return (
        join_lookup(entries, materialize(oversized_buckets), _BUCKET_KEY, "left")
        .selectExpr(
            "*",
            f"{block_id} AS block",
            f"explode(coalesce(flatten({paired_blocks}), array(0L))) AS other",
        )
        .selectExpr(*_BUCKET_KEY, *tile_columns, "block", "node", "code", "core")
    )


def _find_candidate_pairs(
    tile: pa.Table, quantiser: Quantiser
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks and a mask of the pairs that are within the Hamming radius,
    excluding those that share a core or collide in an earlier table."""
    table, low_block, high_block = (
        tile[name][0].as_py() for name in ("table", "low_block", "high_block")
    )
    codes = _to_matrix(tile["code"]).view(np.uint64)
    block = tile["block"].to_numpy()
    left_rows = np.flatnonzero(block == low_block)
    right_rows = np.flatnonzero(block == high_block)
    distances = np.zeros((len(left_rows), len(right_rows)), np.uint16)
    for words in codes.T:
        distances += np.bitwise_count(words[left_rows, None] ^ words[right_rows])
    core = tile["core"].to_numpy()
    candidates = (distances <= quantiser.radius) & (
        (core[left_rows, None] != core[right_rows]) | (core[right_rows] == NO_CORE)
    )
    if low_block == high_block:
        candidates &= left_rows[:, None] < right_rows
    for keys in quantiser.keys(codes).T[:table] if candidates.any() else ():
        candidates &= keys[left_rows, None] != keys[right_rows]
    return left_rows, right_rows, candidates


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, _to_matrix(vectors.take(indices))


def _to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
