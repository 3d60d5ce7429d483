"""Split a chunk of texts into sentences and extract hashed features: words, stems and word bigrams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    MULTIPLIER,
    to_byte_buffer,
    splitmix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    spread,
)
from milepost.llm.tokens import (
    FULL_STOP,
    CharClasses,
    SubstringHasher,
    mark_run_starts,
    is_continuation_byte,
    tokenize_prose,
)

# Stems are word prefixes in this length range. They let a model generalise to other forms of the same word.
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
# Width of a feature hash, leaving room to pack a text index into the same 64-bit integer.
_FEATURE_BITS = 44


class Sentences:
    """Sentences indexed across a chunk; text ``t`` contains sentences ``offsets[t]`` up to ``offsets[t + 1]``."""

    def __init__(self, texts: pa.Array, classes: CharClasses):
        self._data, self._text_offsets = to_byte_buffer(texts)
        byte_classes = classes.of(self._data)
        self._words = words = tokenize_prose(
            self._data, self._text_offsets, byte_classes
        )
        is_boundary = np.zeros(len(words.codes) + 1, bool)
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(byte_classes == FULL_STOP))
        ] = is_boundary[words.offsets] = True
        self._word_offsets = np.flatnonzero(is_boundary)
        self._sentence_of = offsets_to_group_ids(self._word_offsets)
        self.offsets = np.searchsorted(self._word_offsets, words.offsets)

        # The features of each vocabulary entry are its stems, followed by the full word.
        hasher = SubstringHasher(words.vocabulary)
        starts = hasher.offsets[:-1]
        lengths = np.diff(hasher.offsets)
        n_stems = (
            np.clip(lengths, _SHORTEST_STEM - 1, _LONGEST_STEM) - _SHORTEST_STEM + 1
        )
        vocab_ids, stops = spread(
            starts + _SHORTEST_STEM, starts + _SHORTEST_STEM + n_stems + 1
        )
        features = hasher.hashes(
            starts[vocab_ids], np.minimum(stops, hasher.offsets[-1])
        )
        self._feature_offsets = sizes_to_offsets(n_stems + 1)
        features[self._feature_offsets[1:] - 1] = vocab_hashes = ~hasher.word_hashes()
        self._features = features >> (64 - _FEATURE_BITS)

        token_hashes = vocab_hashes[words.codes]
        self._pair_ends = np.flatnonzero(~is_boundary)
        bigram_hashes = splitmix64(
            token_hashes[self._pair_ends - 1] * MULTIPLIER
            + token_hashes[self._pair_ends]
        )
        self._pairs = bigram_hashes >> (64 - _FEATURE_BITS)

    def document_features(self) -> np.ndarray:
        """Return all feature hashes, deduplicated within each text."""
        codes = self._words.codes
        text_bits = (
            offsets_to_group_ids(self._words.offsets).astype(np.uint64) << _FEATURE_BITS
        )
        word_indexes, positions = spread(
            self._feature_offsets[codes], self._feature_offsets[codes + 1]
        )
        keys = np.concatenate(
            [
                text_bits[word_indexes] | self._features[positions],
                text_bits[self._pair_ends] | self._pairs,
            ]
        )
        keys.sort()
        return keys[mark_run_starts(keys)] & np.uint64((1 << _FEATURE_BITS) - 1)

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into ``features`` for each occurrence of those features."""
        matched_positions, feature_ids = _find_matching_indexes(
            self._features, features
        )
        offsets = np.searchsorted(matched_positions, self._feature_offsets)
        codes = self._words.codes
        matched_words = np.flatnonzero((np.diff(offsets) > 0)[codes])
        word_indexes, positions = spread(
            offsets[codes[matched_words]], offsets[codes[matched_words] + 1]
        )
        matched_bigrams, bigram_feature_ids = _find_matching_indexes(
            self._pairs, features
        )
        word_indexes = np.concatenate(
            [matched_words[word_indexes], self._pair_ends[matched_bigrams]]
        )
        return self._sentence_of[word_indexes], np.concatenate(
            [feature_ids[positions], bigram_feature_ids]
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        starts = self._words.starts[self._word_offsets[sentence_ids]]
        ends = self._words.ends[self._word_offsets[sentence_ids + 1] - 1]
        byte_offsets = np.array(
            [
                self._text_offsets[offsets_to_group_ids(self.offsets)[sentence_ids]],
                starts,
                ends,
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(is_continuation_byte(self._data)), byte_offsets
        )
        return starts - text_starts, ends - text_starts


def _find_matching_indexes(
    values: np.ndarray, value_set: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the ``values`` found in ``value_set``, and their indexes in ``value_set``."""
    indexes = pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(indexes >= 0)
    return matched, indexes[matched]
