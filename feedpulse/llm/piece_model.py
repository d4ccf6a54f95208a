"""Parser for the vocabulary and encoding settings in a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# The character that represents a space in a piece.
SPACE_MARKER = "\u2581"

# Protobuf field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The integer value of a byte piece such as ``<0x0A>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model with byte fallback. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    adds_space: bool
    begin_id: int | None
    end_id: int | None
    unknown_surface: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file, raising ``ValueError`` if it uses settings that are not fully supported."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        pieces = tuple(
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        )
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        piece_types = [piece.kind for piece in pieces]
        unsupported_checks = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": piece_types.count(PieceType.BYTE) != 256,
            "has user-defined or unused pieces": PieceType.USER_DEFINED in piece_types
            or PieceType.UNUSED in piece_types,
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "does not keep every space": normalizer.get(_SQUEEZE_SPACES, 1)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "has pieces that span words": any(
                SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in pieces
            ),
        }
        if errors := [
            reason
            for reason, is_unsupported in unsupported_checks.items()
            if is_unsupported
        ]:
            raise ValueError(f"{path} is not supported: it {' and '.join(errors)}")
        # A disabled BOS or EOS id is stored as -1, which decodes as a very large unsigned integer.
        special_ids = trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2)
        bos_id, eos_id = (
            token_id if token_id < len(pieces) else None for token_id in special_ids
        )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
        return cls(
            pieces,
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
            bos_id,
            eos_id,
            unknown_surface,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, offset
