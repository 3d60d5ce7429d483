"""Spatiotemporal proximity search between bounding boxes, returning a list per box rather than a row per pair."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle the NumPy helpers below by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell width of the grid index built within each task, as a multiple of the search radius.
_GRID_CELL_RADII = 4
_PAIR_BATCH_SIZE = 500_000
# Grid cells are keyed by hash. A collision only adds candidates to the distance check.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def with_partners(
    boxes: DataFrame, owner: str, keep: Sequence[str], distance: int, duration: int
) -> DataFrame:
    """Return the ``keep`` columns and the ``partners`` of each box that has ``seeks`` set and at least one match.

    A box spans ``low`` to ``high``: integer spatial coordinates followed by time. Its partners are the owners that
    sort after its own and have a box in the same ``tile`` within ``distance`` and ``duration``, each listed once by
    its ``hash``. Boxes in a tile with equal ``keep`` values are merged into one row, to avoid repeating a long-lived
    neighbour. The input must be partitioned by tile, and a task holds one tile in memory at a time.
    """
    required_columns = dict.fromkeys([*keep, owner, "tile", "seeks", "low", "high"])
    sorted_boxes = boxes.sortWithinPartitions("tile").select(
        *required_columns, F.hash(owner).alias("_code")
    )
    search = partial(
        _search, owner=owner, keep=list(keep), distance=distance, duration=duration
    )
    return sorted_boxes.mapInArrow(
        search, boxes.selectExpr(*keep, "CAST(NULL AS ARRAY<INT>) AS partners").schema
    )


def _search(
    batches: Iterator[pa.RecordBatch],
    owner: str,
    keep: list[str],
    distance: int,
    duration: int,
) -> Iterator[pa.RecordBatch]:
    for boxes in _rebatch_by_tile(batches):
        low, high = (
            boxes[bound].flatten().to_numpy().reshape(len(boxes), -1).T.copy()
            for bound in ("low", "high")
        )
        radii = np.array([distance] * (len(low) - 1) + [duration])[:, None]
        ranks = pc.rank(boxes[owner], tiebreaker="dense").to_numpy().astype(np.int64)
        owner_hashes = np.zeros(ranks.max() + 1, np.int32)
        owner_hashes[ranks] = boxes["_code"].to_numpy()
        query_rows = np.flatnonzero(boxes["seeks"].to_numpy(zero_copy_only=False))
        representatives = _representative_indexes(boxes.select(keep))
        query_rows = query_rows[np.argsort(representatives[query_rows])]
        for left, right in _iter_candidate_pairs(
            boxes["tile"].to_numpy(), low, high, radii, query_rows
        ):
            is_ordered = ranks[left] < ranks[right]
            left, right = left[is_ordered], right[is_ordered]
            gaps = np.maximum(
                low.take(left, 1) - high.take(right, 1),
                low.take(right, 1) - high.take(left, 1),
            ).clip(0)
            is_close = (gaps[-1] <= duration) & (
                np.square(gaps[:-1]).sum(axis=0) <= distance**2
            )
            if is_close.any():
                pairs = np.unique(
                    representatives[left[is_close]] * len(owner_hashes)
                    + ranks[right[is_close]]
                )
                left, partner_ranks = np.divmod(pairs, len(owner_hashes))
                matched_rows, offsets = np.unique(left, return_index=True)
                partners = pa.ListArray.from_arrays(
                    np.append(offsets, len(left)), owner_hashes[partner_ranks]
                )
                yield boxes.select(keep).take(matched_rows).append_column(
                    "partners", partners
                )


def _representative_indexes(batch: pa.RecordBatch) -> np.ndarray:
    """Map each row to the index of a single representative among the rows equal to it."""
    group_ids = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = (
            pa.array(group_ids * len(batch) + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    representatives = np.zeros(len(batch), np.int64)
    representatives[group_ids] = np.arange(len(batch))
    return representatives[group_ids]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (
            buffered and buffered[0]["tile"][0].as_py() != tiles[-1]
        ):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_candidate_pairs(
    tiles: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    radii: np.ndarray,
    query_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indexes pairing each query box with the boxes in the grid cells within its search radius."""
    width = _GRID_CELL_RADII * radii
    box_rows, cells = _explode_grid_cells(tiles, low // width, high // width)
    order = np.argsort(cells)
    box_rows, (cells, starts, sizes) = box_rows[order], np.unique(
        cells[order], return_index=True, return_counts=True
    )
    probe_rows, probe_cells = _explode_grid_cells(
        tiles[query_rows],
        (low[:, query_rows] - radii) // width,
        (high[:, query_rows] + radii) // width,
    )
    slots = np.searchsorted(cells, probe_cells).clip(max=len(cells) - 1)
    occupied = cells[slots] == probe_cells
    probe_rows = query_rows[probe_rows[occupied]]
    starts = starts[slots[occupied]]
    sizes = sizes[slots[occupied]]
    batch_boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIR_BATCH_SIZE)) + 1
    for start, stop in pairwise([0, *batch_boundaries, len(sizes)]):
        probe_indexes, positions = _expand_ranges(starts[start:stop], sizes[start:stop])
        yield probe_rows[start:stop][probe_indexes], box_rows[positions]


def _explode_grid_cells(
    tiles: np.ndarray, min_cell: np.ndarray, max_cell: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row index and cell hash for each cell in a row's tile from ``min_cell`` to ``max_cell``, inclusive."""
    row_indexes = np.arange(len(tiles))
    cell_hashes = tiles
    for starts, sizes in zip(min_cell, max_cell - min_cell + 1, strict=True):
        range_indexes, coords = _expand_ranges(starts[row_indexes], sizes[row_indexes])
        row_indexes = row_indexes[range_indexes]
        cell_hashes = cell_hashes[range_indexes] * _HASH_MULTIPLIER + coords
    return row_indexes, cell_hashes


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_indexes = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indexes,
        np.arange(len(range_indexes))
        + (starts + sizes - np.cumsum(sizes))[range_indexes],
    )
