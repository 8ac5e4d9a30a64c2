"""Shared tokenization utilities: vocabulary paths, the byte-level alphabet, ID packing and a bounded cache."""

import os
import struct
from collections.abc import Callable, Hashable, Sequence
from itertools import count
from pathlib import Path
from typing import Any

ID_BYTES = 4

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 64


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def _build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_code_points = count(256)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    )


BYTE_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_ALPHABET)}


def to_byte_alphabet(data: bytes) -> str:
    """Convert bytes to a string in the byte-level alphabet."""
    return data.decode("latin-1").translate(BYTE_ALPHABET)


def unspelled(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class BoundedCache(dict):
    """Memoize a function for short keys until the cache is full. Frequent keys appear early, so nothing is evicted."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        value = self._function(key)
        if len(self) < _MAX_CACHE_ENTRIES and len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
