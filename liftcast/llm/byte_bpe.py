"""Byte-level BPE tokenizer loaded from a token rank file and backed by sentencepiece.

A sentencepiece BPE model merges the adjacent pair with the lowest rank if each piece's score is its negated rank.
The vocabulary is therefore serialised directly into such a model, without training: tokens are encoded in the
byte alphabet and normalisation is the identity. Token ids are the ranks, packed as little-endian unsigned 32-bit
integers. There are no special tokens.
"""

import base64
import re
import struct
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from liftcast.llm.arrays import flatten_binary_array
from liftcast.llm.character_classes import expand_character_classes
from liftcast.llm.execution import apply_row_udf, to_utf8_bytes
from liftcast.llm.vocabularies import (
    BoundedCache,
    pack_ids,
    to_byte_alphabet,
    unspelled,
)

# Pre-tokenization: contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Field numbers and enum values of sentencepiece's protobuf model format.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_RULE_NAME = 1
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# The format requires an unknown piece. The byte alphabet has no space, so this cannot collide with a real token.
_UNKNOWN_PIECE = b"<no token>"
_LAST_OF_BASIC_PLANE = 0xFFFF
_BEYOND_BASIC_PLANE = re.compile(rb"[\xf0-\xf4]")


@dataclass(frozen=True)
class ByteBpe:
    """A serialised sentencepiece ``model``, its piece ranks, and the split pattern with character classes expanded.

    ``basic_pattern`` is the equivalent pattern for texts within the Unicode Basic Multilingual Plane (BMP), where
    character classes compile to fast bitmaps.
    """

    model: bytes
    ranks: list[int]
    pattern: str
    basic_pattern: str

    @classmethod
    def from_rank_file(
        cls, path: Path | str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        tokens = sorted(filter(None, ranks), key=ranks.get)
        pieces = [
            {
                _PIECE_TEXT: to_byte_alphabet(token).encode(),
                _PIECE_SCORE: -float(ranks[token]),
            }
            for token in tokens
        ]
        pieces.append({_PIECE_TEXT: _UNKNOWN_PIECE, _PIECE_TYPE: _UNKNOWN})
        normaliser_spec = {
            _RULE_NAME: b"identity",
            _ADD_PREFIX: 0,
            _SQUEEZE_SPACES: 0,
            _ESCAPE_SPACES: 0,
        }
        settings = {
            _TRAINER: _encode_protobuf_message({_MODEL_TYPE: _BPE}),
            _NORMALISER: _encode_protobuf_message(normaliser_spec),
        }
        model = b"".join(
            _encode_protobuf_message({_PIECES: _encode_protobuf_message(piece)})
            for piece in pieces
        ) + _encode_protobuf_message(settings)
        patterns = expand_character_classes(pattern), expand_character_classes(
            pattern, _LAST_OF_BASIC_PLANE
        )
        return cls(model, [ranks[token] for token in tokens], *patterns)

    def encode(self, text: Column | str) -> Column:
        """Encode a text of any length as packed token ids. Null and empty texts produce no ids.

        This is a scalar expression, so it is independent of other columns and rows and works on an empty DataFrame.
        """
        return apply_row_udf(self._encoder, "binary", to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null decodes to empty bytes, and an out-of-vocabulary id raises an error."""
        return apply_row_udf(self._decoder, "binary", ids)

    def _encoder(self) -> Callable[[bytes], bytes]:
        processor = SentencePieceProcessor(model_proto=self.model)
        rank_by_piece = dict(zip(self._pieces(), self.ranks))
        pattern = re.compile(self.pattern)
        basic_pattern = re.compile(self.basic_pattern)

        def pre_tokenize(text: bytes) -> list[str]:
            is_bmp_only = text.isascii() or not _BEYOND_BASIC_PLANE.search(text)
            return (basic_pattern if is_bmp_only else pattern).findall(
                text.decode(errors="replace")
            )

        def encode_pre_token(pre_token: str) -> bytes:
            piece = to_byte_alphabet(pre_token.encode())
            if piece in rank_by_piece:
                return pack_ids([rank_by_piece[piece]])
            return pack_ids([self.ranks[index] for index in processor.encode(piece)])

        cache = BoundedCache(encode_pre_token)
        return lambda text: b"".join(map(cache.__getitem__, pre_tokenize(text)))

    def _decoder(self) -> Callable[[bytes | None], bytes]:
        token_by_rank = dict(zip(self.ranks, map(unspelled, self._pieces())))
        vocabulary = pa.array(
            map(token_by_rank.get, range(self.ranks[-1] + 1)), pa.large_binary()
        )

        def decode(ids: bytes | None) -> bytes:
            tokens = vocabulary.take(np.frombuffer(ids or b"", "<u4"))
            if tokens.null_count:
                raise IndexError("An id is not in the vocabulary")
            return flatten_binary_array(tokens)[0].tobytes()

        return decode

    def _pieces(self) -> list[str]:
        return SentencePieceProcessor(model_proto=self.model).id_to_piece(
            list(range(len(self.ranks)))
        )


def _encode_protobuf_message(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
