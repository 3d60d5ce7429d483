"""Load the vocabulary of a SentencePiece BPE model from its ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Field numbers and enum values of SentencePiece's public protocol buffer schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``ids`` and ``scores`` are keyed by the mergeable pieces, written with plain spaces.
    ``surfaces`` holds each id's decoded bytes, and ``byte_ids`` the fallback ids for out-of-vocabulary characters.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    begin_id: int
    end_id: int
    dummy_prefix: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a model file. Raise ``ValueError`` if it uses features that cannot be reproduced exactly."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER)
    )
    piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "has user-defined or unused pieces": not set(piece_types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "rewrites characters": normaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, True),
        "marks spaces unusually": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"the model {path} "
            + " and ".join(reason for reason, applies in unsupported.items() if applies)
        )

    ids, scores, surfaces = {}, {}, []
    for piece_id, (piece, piece_type) in enumerate(
        zip(pieces, piece_types, strict=True)
    ):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        if piece_type == _NORMAL:
            ids[text], scores[text] = (
                piece_id,
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            )
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes([int(text.strip("<>"), 16)]))
        else:
            surfaces.append(
                trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                if piece_type == _UNKNOWN
                else b""
            )
    piece_to_id = {piece[_TEXT]: piece_id for piece_id, piece in enumerate(pieces)}
    return PieceModel(
        ids,
        scores,
        surfaces,
        byte_ids=[piece_to_id[b"<0x%02X>" % byte] for byte in range(256)],
        begin_id=piece_to_id[trainer.get(_BEGIN_PIECE, b"<s>")],
        end_id=piece_to_id[trainer.get(_END_PIECE, b"</s>")],
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else (byte & 0x7F) | _read_varint(stream) << 7
