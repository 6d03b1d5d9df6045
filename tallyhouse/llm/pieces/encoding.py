"""Encode text to SentencePiece token ids with byte offsets, and decode ids back to text.

Normalization runs here so that each normalized byte can be mapped to its source offset. The
sentencepiece library only tokenizes the normalized text, and token boundaries are then mapped back
to the original. The ids match those produced by the library alone. No shuffle is required.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.columns import null_to_empty, with_fields
from tallyhouse.llm.pieces.normalizer import CharacterMap, Normalizer

# Protobuf field numbers in the model file: the top-level message, then its three nested messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
# Piece types.
_USER_DEFINED, _BYTE = 4, 6

# Append to a serialized model to disable its normalizer: clears the character map and three flags.
_NO_NORMALIZER = bytes(
    [_NORMALIZER << 3 | 2, 8, _CHARACTER_MAP << 3 | 2, 0]
    + [_ADD_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0, _MARK_SPACES << 3, 0]
)

_ENCODED_SCHEMA = "ids: array<int>, starts: array<int>, ends: array<int>"


class PieceModel:
    """A serialized SentencePiece model, deserialized lazily once per task."""

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file. The file only needs to exist on the calling machine."""
        return cls(Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        return type(self), (self._serialized,)

    @functools.cached_property
    def _whole(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @functools.cached_property
    def _cutter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized + _NO_NORMALIZER)

    @functools.cached_property
    def _pieces(self) -> list[tuple[bytes, int | None]]:
        pieces = map(_parse_last_values, _parse_proto_fields(self._serialized)[_PIECE])
        return [(piece[_PIECE_TEXT], piece.get(_PIECE_TYPE)) for piece in pieces]

    @functools.cached_property
    def _widths(self) -> np.ndarray:
        """The length of each piece in normalized bytes, indexed by token id."""
        return np.array(
            [1 if kind == _BYTE else len(text) for text, kind in self._pieces]
        )

    @functools.cached_property
    def _normalizer(self) -> Normalizer:
        model_fields = _parse_proto_fields(self._serialized)
        trainer_spec, normalizer_spec = (
            _parse_last_values(b"".join(model_fields[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        return Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            [text for text, kind in self._pieces if kind == _USER_DEFINED],
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_last=bool(trainer_spec.get(_WHITESPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            mark_spaces=bool(normalizer_spec.get(_MARK_SPACES, True)),
        )

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of UTF-8 text, with each token's start and end byte offsets."""
        normalized, offsets = self._normalizer(text)
        ids = np.array(self._cutter.encode(normalized), np.int32)
        byte_lengths = self._widths[ids]
        if self._cutter.unk_id() in ids:
            pieces = self._cutter.encode(normalized.decode(), out_type=str)
            byte_lengths = [len(piece.encode()) for piece in pieces]
        boundaries = offsets[np.append(0, np.cumsum(byte_lengths))]
        is_continuation_byte = np.frombuffer(text + b"\0", np.uint8) & 0xC0 == 0x80
        while (is_misaligned := is_continuation_byte[boundaries]).any():
            boundaries -= is_misaligned
        return ids, boundaries[:-1], boundaries[1:]

    def decode(self, ids: list[int] | None) -> str:
        """Decode token ids to text."""
        return self._whole.decode(ids) if ids else ""


def encode_texts(
    docs: DataFrame, model: PieceModel, *, text: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add token ``ids`` (without BOS or EOS) and each token's ``starts`` and exclusive ``ends``.

    Spans are contiguous, non-overlapping UTF-8 byte ranges in the original text. If one character
    produces several tokens, the last gets its span and the others get empty spans. Null and empty
    texts produce no tokens. With ``round_trip``, also add ``decoded``, the ids decoded to text.
    Each row is encoded independently and in full. Existing output columns are overwritten.
    """

    def encode(text_bytes: bytes) -> tuple:
        encoded = model.encode(text_bytes)
        return (*encoded, model.decode(encoded[0].tolist())) if round_trip else encoded

    fields = f"{_ENCODED_SCHEMA}, decoded: string" if round_trip else _ENCODED_SCHEMA
    text_bytes = make_valid_utf8(null_to_empty(text)).cast("binary")
    return with_fields(docs, map_values(text_bytes, encode, f"struct<{fields}>"))


def decode_ids(encoded: DataFrame, model: PieceModel, *, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``. Null ids are skipped; a null array decodes to an empty string."""
    return encoded.withColumn(
        "decoded", map_values(array_compact(ids), model.decode, "string")
    )


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, else raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _parse_last_values(message: bytes) -> dict:
    return {field: values[-1] for field, values in _parse_proto_fields(message).items()}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
