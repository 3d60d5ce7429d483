"""Exact SentencePiece encoding (via backtracking) and decoding.

BPE repeatedly merges the highest-scoring adjacent pair. The result is the only sequence of pieces in which every
adjacent pair is *compatible*: encoding the pair on its own yields the same two pieces (van Antwerpen and Neubeck,
2024). The encoder therefore scans left to right and takes the longest piece that is compatible with the previous one.
If there is none, it marks the position as failed and backtracks to a shorter previous piece.

No shuffle is required. A null or empty text encodes to just the BOS and EOS ids and decodes to an empty string. Texts
are never truncated, each row is encoded independently of its id, and output columns overwrite existing columns of the
same name. On tied scores the leftmost pair merges first. Empty input produces empty output.
"""

import math
import struct
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import to_binary_array, to_byte_buffer, to_list_array
from milepost.llm.batches import annotate
from milepost.llm.columns import text_or_empty
from milepost.llm.piece_model import SPACE_MARK, PieceModel
from milepost.llm.tokens import is_continuation_byte, split_tokens

# Per-task cache limits: bytes of encoded segments, and entries in each LRU cache (pair compatibility, longest prefix).
_REMEMBERED_BYTES, _REMEMBERED = 12 << 20, 1 << 17
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(docs: DataFrame, model: PieceModel, text_column: str = "text") -> DataFrame:
    """Add an ``ids`` column with each text's piece ids, wrapped in the BOS and EOS ids."""

    def make_batch_fn():
        encoder = Encoder(model)
        return lambda texts: [to_list_array(*encoder.encode(texts))]

    return annotate(docs, text_or_empty(text_column), make_batch_fn, "ids ARRAY<INT>")


def decode(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the decoded text. Null and out-of-vocabulary ids are skipped."""

    def make_batch_fn():
        decoder = Decoder(model)
        return lambda ids: [
            decoder.decode(
                ids.flatten().to_numpy(),
                ids.offsets.to_numpy() - ids.offsets[0].as_py(),
            )
        ]

    valid_ids = F.filter(
        ids_column, lambda piece_id: piece_id.between(0, len(model.surfaces) - 1)
    )
    return annotate(
        df,
        F.coalesce(valid_ids, F.array()).cast("array<int>"),
        make_batch_fn,
        "decoded STRING",
    )


def round_trip(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass. ``packed_ids`` holds the ``ids`` as little-endian unsigned 32-bit integers."""

    def make_batch_fn():
        encoder, decoder = Encoder(model), Decoder(model)

        def process_batch(texts: pa.Array):
            ids, offsets = encoder.encode(texts)
            return (
                to_list_array(ids, offsets),
                to_binary_array(ids.astype("<u4"), 4 * offsets),
                decoder.decode(ids, offsets),
            )

        return process_batch

    return annotate(
        docs,
        text_or_empty(text_column),
        make_batch_fn,
        "ids ARRAY<INT>, packed_ids BINARY, decoded STRING",
    )


class Encoder:
    """Encodes batches of texts. Texts are first split into segments (roughly words) at boundaries that no piece can
    span, so repeated segments can be served from a cache."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._packed = {
            piece: struct.pack("<i", piece_id) for piece, piece_id in model.ids.items()
        }
        # The automaton reports end positions, so match reversed pieces against reversed text to get start positions.
        self._automaton = ahocorasick.Automaton()
        for piece in (piece for piece in model.ids if len(piece) > 1):
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()

        self._separable = np.tile(~is_continuation_byte(np.arange(256)), (256, 1))
        for prev_byte, next_byte in {
            pair for piece in model.ids for pair in pairwise(piece.encode())
        }:
            self._separable[prev_byte, next_byte] = False

        self._known = pa.table(
            {
                "segment": pa.array([], pa.string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )
        self._compatible = lru_cache(_REMEMBERED)(self._survive_merging)
        self._shorter = lru_cache(_REMEMBERED)(self._longest_prefix)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts as one flat array, and each text's offset into it."""
        prefix = " " if self._model.dummy_prefix else ""
        normalised = [
            prefix + text.replace(SPACE_MARK, " ") if text else ""
            for text in texts.to_pylist()
        ]
        data, text_offsets = to_byte_buffer(pa.array(normalised, pa.large_string()))
        segments = split_tokens(
            data,
            text_offsets,
            self._separable.take(np.roll(data, 1).astype(np.uint16) << 8 | data),
        )
        data, segment_offsets = to_byte_buffer(
            self._packed_ids(segments.vocabulary).take(segments.codes)
        )
        offsets = segment_offsets[segments.offsets] // 4
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        return np.insert(
            data.view("<i4"), np.repeat(offsets, 2)[1:-1], bos_eos_ids
        ), offsets + 2 * np.arange(len(offsets))

    def pieces(self, segment: str) -> list[str]:
        """Split a segment into pieces by backtracking. An out-of-vocabulary character becomes its own piece."""
        size = len(segment)
        is_compatible = self._compatible
        longest_prefix = self._shorter
        longest_match = list(segment)
        for end, piece in self._automaton.iter(segment[::-1]):
            if len(piece) > len(longest_match[~end]):
                longest_match[~end] = piece
        longest_match.append("")

        failed_bitmap = bytearray(size // 8 + 1)
        stack, position, piece = [""], 0, longest_match[0]
        while position < size:
            end = position + len(piece)
            if not piece:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                position -= len(stack[-1])
                piece = longest_prefix(stack.pop())
            elif not failed_bitmap[end >> 3] >> (end & 7) & 1 and is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                position, piece = end, longest_match[end]
            else:
                piece = longest_prefix(piece)
        return stack[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` yields exactly these two pieces; ``left`` may be empty."""
        get_score = self._model.scores.get
        no_merge = -math.inf
        symbols = list(left + right)
        pair_scores = [
            get_score(first + second, no_merge) for first, second in pairwise(symbols)
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            index = pair_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index > 0:
                pair_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], no_merge
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], no_merge
                )
        return symbols == ([left, right] if left else [right])

    def _longest_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._packed:
            prefix = prefix[:-1]
        return prefix

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return the ids of distinct segments, packed as bytes. Only cache misses are encoded."""
        indices = (
            pc.index_in(segments, self._known["segment"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        new_segments = segments.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(new_segments))
        new_ids = pa.array(
            [self._pack(segment) for segment in new_segments.to_numpy(False)],
            pa.large_binary(),
        )
        lookup = pa.concat_tables(
            [self._known, pa.table({"segment": new_segments, "ids": new_ids})]
        )
        self._known = _select_segments_to_cache(lookup)
        return lookup["ids"].take(indices).combine_chunks()

    def _pack(self, segment: str) -> bytes:
        return b"".join(
            [
                self._packed.get(piece) or self._spell(piece)
                for piece in self.pieces(segment)
            ]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(
            struct.pack("<i", self._model.byte_ids[byte]) for byte in character.encode()
        )


class Decoder:
    def __init__(self, model: PieceModel):
        self._size = len(model.surfaces)
        self._visible = np.array([bool(surface) for surface in model.surfaces])
        # The second half of the lookup table holds each piece's start-of-text form, without the dummy prefix space.
        start_surfaces = list(model.surfaces)
        if model.dummy_prefix:
            for piece_id in model.ids.values():
                start_surfaces[piece_id] = start_surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + start_surfaces, pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by ``offsets``. Each invalid UTF-8 byte becomes U+FFFD."""
        is_visible = self._visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        surface_indices = ids.copy()
        surface_indices[first_visible[first_visible < offsets[1:]]] += self._size
        data, piece_offsets = to_byte_buffer(self._surfaces.take(surface_indices))
        # A multi-byte character cannot span a control id.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        data, boundary_offsets = to_byte_buffer(
            _decode_utf8_lossy(to_binary_array(data, piece_offsets[boundaries]))
        )
        return to_binary_array(
            data, boundary_offsets[np.searchsorted(boundaries, offsets)]
        ).view(pa.large_string())


def _select_segments_to_cache(segments: pa.Table) -> pa.Table:
    """Keep the earliest segments that fit in the cache, since frequent segments tend to be seen first."""
    while len(segments) and segments.nbytes > _REMEMBERED_BYTES:
        # Copy rather than slice, so the evicted half's memory is released.
        segments = segments.take(np.arange(len(segments) // 2))
    return segments


def _decode_utf8_lossy(chunks: pa.Array) -> pa.Array:
    try:
        return chunks.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            chunk.decode(errors="surrogateescape") for chunk in chunks.to_pylist()
        )
        return pa.array([chunk.translate(_ESCAPED_BYTES) for chunk in escaped])
