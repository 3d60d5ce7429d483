"""Spaced seeds: hashes of word n-grams in which a fixed mask ignores some positions (Ma, Tromp and Li, 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import MULTIPLIER, splitmix64

_PROBES, _BITS_PER_SEED = 6, 128


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for overlap detection. A text overlaps an item where ``window`` consecutive words match with at most
    ``substitutions`` mismatches. Items too short for that need at least ``shortest_item`` words and must match in full.

    In a mask, 1 marks a hashed word and 0 an ignored one. For every combination of mismatch positions, some mask must
    fit in the window and ignore them all. This is validated on construction, so every overlap has a shared seed.
    """

    masks: tuple[str, ...] = (
        "1101111",
        "11110101",
        "111010011",
        "1100010111",
        "11001100011",
    )
    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8

    def __post_init__(self):
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError(f"no mask fits into an item of {self.shortest_item} words")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if all(
                mask & sum(1 << position for position in positions)
                for mask in shifted_masks
            ):
                raise ValueError(
                    f"no mask avoids substitutions at {positions}, counted from the end of the window"
                )

    def seeds(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seeds at every position of ``word_hashes`` where the mask fits."""
        for mask_id, mask in enumerate(self.masks, start=1):
            seeds = np.full(
                max(len(word_hashes) - len(mask) + 1, 0), mask_id, np.uint64
            )
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds *= MULTIPLIER
                seeds += word_hashes[offset : offset + len(seeds)]
            yield len(mask), seeds

    def agreeing(self, text: np.ndarray, item: np.ndarray, offset: int) -> np.ndarray:
        """Align ``item`` at ``offset`` and return the matching ``text`` positions in windows that count as overlaps.

        Positions outside either sequence count as substitutions.
        """
        start = max(offset, 0)
        stop = min(len(item) + offset, len(text))
        is_match = text[start:stop] == item[start - offset : stop - offset]
        kernel = np.ones(self.window, np.int32)
        min_matches = min(
            self.window - self.substitutions, max(len(item), self.shortest_item)
        )
        is_overlap = np.convolve(is_match, kernel) >= min_matches
        return start + np.flatnonzero(
            is_match & (np.convolve(is_overlap, kernel, "valid") > 0)
        )


@dataclass(frozen=True)
class SeedFilter:
    """A Bloom filter that drops nearly all unmatched seeds before the join, with no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, max_bytes: int) -> "SeedFilter":
        """Build a filter from the ``seed`` column. An undersized ``max_bytes`` only raises the false positive rate."""
        n_bytes = (
            1
            << min(
                max(seeds.count() * _BITS_PER_SEED // 4, 1 << 16), max_bytes
            ).bit_length()
            - 1
        )

        def build_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probes = batch["seed"].to_numpy().view(np.uint64)
                for _ in range(_PROBES):
                    bits = _bit_indexes(probes, n_bytes).view(np.int64)
                    yield pa.record_batch({"word": bits >> 6, "bits": 1 << (bits & 63)})
                    probes = splitmix64(probes)

        bitmasks = seeds.select("seed").mapInArrow(
            build_bitmasks, "word LONG, bits LONG"
        )
        merged = bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        bitset = np.zeros(n_bytes // 8, "<i8")
        bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(bitset.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indexes of the seeds that may be in the filter."""
        indexes = np.flatnonzero(self._is_set(seeds))
        probes = seeds[indexes]
        for _ in range(_PROBES - 1):
            probes = splitmix64(probes)
            hits = np.flatnonzero(self._is_set(probes))
            indexes, probes = indexes[hits], probes[hits]
        return indexes

    def _is_set(self, probes: np.ndarray) -> np.ndarray:
        bits = _bit_indexes(probes, len(self.cells)).view(np.int64)
        return (self.cells.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1).view(
            bool
        )


def _bit_indexes(probes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Map each probe to a bit index in a filter of ``n_bytes`` bytes, which must be a power of two."""
    return probes >> (64 - (8 * n_bytes - 1).bit_length())
