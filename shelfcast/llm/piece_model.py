"""Parser for SentencePiece ``.model`` files: protocol buffers containing the pieces and normalisation rules."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. ``rewrites`` is the normaliser's raw precompiled character map, or empty if it has none."""

    pieces: tuple[Piece, ...]
    algorithm: ModelType
    rewrites: bytes
    adds_leading_space: bool
    squeezes_spaces: bool
    unknown_text: str

    @cached_property
    def byte_ids(self) -> list[int]:
        """The piece id of each byte value, from 0 to 255."""
        return [
            id_
            for _, id_ in sorted(
                (p.text, id_)
                for id_, p in enumerate(self.pieces)
                if p.kind == PieceType.BYTE
            )
        ]

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a model. Only unigram and BPE models with byte fallback and whitespace as a prefix are supported."""
        model_fields = list(_parse_proto_fields(model_bytes))
        piece_messages = (
            dict(_parse_proto_fields(value))
            for number, value in model_fields
            if number == 1
        )
        pieces = tuple(
            Piece(
                fields[1].decode(),
                *struct.unpack("<f", fields.get(2, bytes(4))),
                PieceType(fields.get(3, 1)),
            )
            for fields in piece_messages
        )
        trainer_spec, normaliser_spec = (
            dict(
                _parse_proto_fields(
                    b"".join(
                        value for number, value in model_fields if number == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        algorithm = ModelType(trainer_spec.get(3, 1))
        space_is_suffix = trainer_spec.get(24, 0)
        escapes_spaces = normaliser_spec.get(5, 1)
        piece_types = [piece.kind for piece in pieces]
        if (
            algorithm not in (ModelType.UNIGRAM, ModelType.BPE)
            or piece_types.count(PieceType.BYTE) != 256
        ):
            raise ValueError(
                "only unigram and BPE models with byte fallback are supported"
            )
        if (
            space_is_suffix
            or not escapes_spaces
            or {PieceType.USER_DEFINED, PieceType.UNUSED} & set(piece_types)
        ):
            raise ValueError(
                "trailing or unescaped spaces, and user-defined or unused pieces, are not supported"
            )
        return cls(
            pieces,
            algorithm,
            rewrites=normaliser_spec.get(2, b""),
            adds_leading_space=bool(normaliser_spec.get(3, 1)),
            squeezes_spaces=bool(normaliser_spec.get(4, 1)),
            unknown_text=trainer_spec.get(44, " \u2047 ".encode()).decode(),
        )


def _parse_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protocol buffer message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] > 127:
        value = value | (message[pos] & 127) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
