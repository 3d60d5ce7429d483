"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code: the Hamming code of length 63, plus one unconstrained bit. Every
fingerprint is at most one bit, the covering radius, from its nearest anchor. It is replicated to every anchor within
the covering radius plus the threshold, which by the triangle inequality includes the nearest anchors of all its
neighbours. At each anchor, it is compared with the fingerprints for which that anchor is the nearest. There are at
most 64 of those per anchor, so the work grows linearly and no pair is missed.

At a threshold of 2, a fingerprint is replicated to about 680 anchors. To reduce shuffle volume, anchors with the same
bit prefix share a partition, keyed by ``district``. A fingerprint is shuffled once to each of the few dozen partitions
that contain its anchors, and is replicated to the individual anchors only within the partition.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.limits import rows_per_group
from milepost.llm.arrays import slice_by_size, spread
from milepost.llm.components import find_local_roots
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

COVERING_RADIUS = 1
# Each additional bit multiplies the number of anchors per fingerprint by about fifteen.
MAX_DISTANCE = 3

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_SYNDROME_BITS = 6
_MIN_DISTRICT_BITS = 6
_MAX_DISTRICT_BITS = 64 - _SYNDROME_BITS
_SPLIT_BITS = 8
_VISITS_PER_BATCH = 1 << 18


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of the set bit positions in each word. Anchors are the words with a zero syndrome."""
    syndromes = np.zeros(len(words), np.uint64)
    for bit in range(_SYNDROME_BITS):
        parity_mask = np.bitwise_or.reduce(_BITS[(np.arange(64) >> bit) & 1 == 1])
        syndromes |= (np.bitwise_count(words & parity_mask) & 1).astype(
            np.uint64
        ) << bit
    return syndromes


def find_nearest_anchors(words: np.ndarray) -> np.ndarray:
    error_bit = compute_syndromes(words)
    return np.where(error_bit == 0, words, words ^ _BITS[error_bit])


def build_hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Build ``source``/``target`` edges that connect distinct ``fingerprint`` values if and only if a chain of steps of
    at most ``max_distance`` bits joins them. Neighbours are connected as star graphs rather than pairwise.

    Partitions that exceed the row limit for one task are split using a longer anchor prefix.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    flip_masks = _flip_masks_within(COVERING_RADIUS + max_distance)
    max_rows = rows_per_group(fingerprints_df.sparkSession)
    num_rows = fingerprints_df.count()
    partitioner = _AnchorPartitioner(flip_masks, _MIN_DISTRICT_BITS)
    while (
        partitioner.bits < _MAX_DISTRICT_BITS
        and num_rows * partitioner.share_visited() > max_rows / 2
    ):
        partitioner = _AnchorPartitioner(flip_masks, partitioner.bits + 1)

    def find_edges(routed_df: DataFrame, districts: _AnchorPartitioner) -> DataFrame:
        def compare_partition(table: pa.Table) -> pa.Table:
            return _compare_per_anchor(table, districts, max_distance)

        return routed_df.groupBy("district").applyInArrow(
            compare_partition, "source LONG, target LONG"
        )

    pending_df = fingerprints_df.select(
        F.lit(0).cast("long").alias("district"), "fingerprint"
    )
    settled_bits = 0
    edge_dfs = []
    while True:
        route = partial(
            _route_to_subpartitions, districts=partitioner, settled_bits=settled_bits
        )
        routed_df = pending_df.mapInArrow(route, "district LONG, fingerprint LONG")
        oversized_df = materialize(
            routed_df.groupBy("district").count().filter(F.col("count") > max_rows)
        )
        if partitioner.bits == _MAX_DISTRICT_BITS or oversized_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs, find_edges(routed_df, partitioner))
        flagged_df = join_lookup(routed_df, oversized_df, ["district"], "left")
        edge_dfs.append(
            find_edges(flagged_df.filter("count IS NULL").drop("count"), partitioner)
        )
        pending_df = materialize(flagged_df.filter("count IS NOT NULL").drop("count"))
        settled_bits = partitioner.bits
        partitioner = _AnchorPartitioner(
            flip_masks, min(partitioner.bits + _SPLIT_BITS, _MAX_DISTRICT_BITS)
        )


def _flip_masks_within(radius: int) -> np.ndarray:
    flip_masks = np.zeros(1, np.uint64)
    for _ in range(radius):
        flip_masks = np.union1d(flip_masks, flip_masks[:, None] | _BITS)
    return flip_masks


class _AnchorPartitioner:
    """An index of the bit-flip masks that map a fingerprint to its anchors and their partitions.

    A mask yields an anchor if it has the same syndrome as the fingerprint. Masks are sorted by a key made of their
    syndrome and their leading ``bits``, so those that map to the same partition are contiguous.
    """

    def __init__(self, flip_masks: np.ndarray, bits: int):
        keys = compute_syndromes(flip_masks) << bits | flip_masks >> (64 - bits)
        order = np.argsort(keys)
        self.bits = bits
        self.flips = flip_masks[order]
        self.keys = keys[order]
        self.routes = np.unique(keys)

    def share_visited(self) -> float:
        return len(self.routes) / 2 ** (_SYNDROME_BITS + self.bits)


def _compute_flip_keys(
    batch: pa.Table | pa.RecordBatch, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's fingerprint and the key of the masks that map it to its partition (prefix length ``bits``)."""
    words, partition_ids = (
        batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "district")
    )
    return words, compute_syndromes(words) << bits | (
        words >> (64 - bits) ^ partition_ids
    )


def _route_to_subpartitions(
    batches: Iterator[pa.RecordBatch], districts: _AnchorPartitioner, settled_bits: int
) -> Iterator[pa.RecordBatch]:
    """Route fingerprints from partitions of prefix length ``settled_bits`` to the subpartitions with their anchors."""
    extra_bits = districts.bits - settled_bits
    mask = np.uint64((1 << districts.bits) - 1)
    for batch in batches:
        words, keys = _compute_flip_keys(batch, settled_bits)
        starts, stops = np.searchsorted(
            districts.routes, [keys << extra_bits, (keys + 1) << extra_bits]
        )
        for chunk in slice_by_size(stops - starts, _VISITS_PER_BATCH):
            row_idx, route_idx = spread(starts[chunk], stops[chunk])
            replicas = words[chunk][row_idx]
            partition_ids = replicas >> (64 - districts.bits) ^ (
                districts.routes[route_idx] & mask
            )
            yield pa.record_batch(
                {
                    "district": partition_ids.view(np.int64),
                    "fingerprint": replicas.view(np.int64),
                }
            )


def _compare_per_anchor(
    table: pa.Table, districts: _AnchorPartitioner, max_distance: int
) -> pa.Table:
    words, keys = _compute_flip_keys(table, districts.bits)
    nearest_anchors = find_nearest_anchors(words)
    local_idx = np.flatnonzero(
        nearest_anchors >> (64 - districts.bits) == table["district"][0].as_py()
    )
    local_idx = local_idx[np.argsort(nearest_anchors[local_idx])]
    local_anchors = nearest_anchors[local_idx]

    roots = np.arange(len(words))
    starts, stops = (
        np.searchsorted(districts.keys, keys, side) for side in ("left", "right")
    )
    for chunk in (
        slice_by_size(stops - starts, _VISITS_PER_BATCH) if len(local_idx) else ()
    ):
        probe_idx, flip_idx = spread(starts[chunk], stops[chunk])
        probe_idx += chunk.start
        anchors = words[probe_idx] ^ districts.flips[flip_idx]
        match_starts = np.searchsorted(local_anchors, anchors)
        hits = np.flatnonzero(local_anchors.take(match_starts, mode="clip") == anchors)
        hit_idx, candidate_idx = spread(
            match_starts[hits], np.searchsorted(local_anchors, anchors[hits], "right")
        )
        left = probe_idx[hits][hit_idx]
        right = local_idx[candidate_idx]
        is_match = (words[left] < words[right]) & (
            np.bitwise_count(words[left] ^ words[right]) <= max_distance
        )
        if is_match.any():
            roots = find_local_roots(
                len(words), roots[left[is_match]], roots[right[is_match]]
            )[roots]
    non_root_idx = np.flatnonzero(roots != np.arange(len(words)))
    return pa.table(
        {
            "source": words[non_root_idx].view(np.int64),
            "target": words[roots[non_root_idx]].view(np.int64),
        }
    )
