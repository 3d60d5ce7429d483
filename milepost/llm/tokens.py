"""Vectorized tokenization of a chunk of texts, with no per-token Python loop."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    MULTIPLIER,
    to_binary_array,
    to_byte_buffer,
    splitmix64,
    sizes_to_offsets,
)

SEPARATOR, FULL_STOP, LETTER, DIGIT, IDEOGRAPH = range(5)
_UNSEEN = 255


class CharClasses:
    """Maps each byte of UTF-8 text to its character's class, calling ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.full(0x110000, _UNSEEN, np.uint8)
        self._table[:128] = [classify(chr(code_point)) for code_point in range(128)]

    def of(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(
            bytearray(data).translate(self._table[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = _decode_code_points(data[non_ascii])
        for code_point in np.unique(code_points[self._table[code_points] == _UNSEEN]):
            self._table[code_point] = self._classify(chr(code_point))
        classes[non_ascii] = np.repeat(
            self._table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of several texts, in order. Token ``i`` is ``vocabulary[codes[i]]`` and spans bytes
    ``starts[i]`` up to ``ends[i]``; text ``t`` contains tokens ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_tokens(
    data: np.ndarray,
    text_offsets: np.ndarray,
    start_mask: np.ndarray,
    keep_mask: np.ndarray | None = None,
) -> Tokens:
    """Split before each text and each byte set in ``start_mask``; keep parts whose first byte is set in ``keep_mask``."""
    is_boundary = np.append(start_mask, True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = to_binary_array(data, boundaries)
    starts = boundaries[:-1]
    ends = boundaries[1:]
    if keep_mask is not None:
        keep_indexes = np.flatnonzero(keep_mask[starts])
        parts = parts.take(keep_indexes)
        starts = starts[keep_indexes]
        ends = ends[keep_indexes]
    encoded = parts.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return Tokens(
        vocabulary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element and each element that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def prose_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LMN":
        return DIGIT if category[0] == "N" else LETTER
    return FULL_STOP if character in ".!?\n。！？।؟" else SEPARATOR


def tokenize_prose(
    data: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
) -> Tokens:
    """Split texts into lowercased runs of letters and digits. In East Asian scripts, each character is a token.

    ``classes`` holds the ``prose_class`` of each byte. Words that differ only in case keep separate vocabulary entries.
    """
    is_word = classes >= LETTER
    is_ideograph = classes == IDEOGRAPH
    start_mask = (
        mark_run_starts(is_word)
        | mark_run_starts(is_ideograph)
        | (is_ideograph & ~is_continuation_byte(data))
    )
    words = split_tokens(data, text_offsets, start_mask, is_word)
    return replace(words, vocabulary=pc.utf8_lower(words.vocabulary))


class SubstringHasher:
    """Computes a 64-bit hash of any substring of the concatenated words in constant time."""

    def __init__(self, words: pa.Array):
        code_points = _decode_code_points(to_byte_buffer(words)[0])
        self.offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * np.cumprod(np.full(len(code_points), MULTIPLIER)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(code_points) + 1, pow(int(MULTIPLIER), -1, 1 << 64), np.uint64)
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.offsets[:-1], self.offsets[1:])


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
