"""Document-level text statistics. Words are split on ASCII whitespace, and lines on line feeds."""

import string
from typing import NamedTuple

import numpy as np

from liftcast.llm.numbering import (
    LINE_END,
    distinct,
    is_repeated,
    numbered,
    parts,
    windows,
)

REPEAT_WINDOW_WORDS = 8

_BYTES_AT_ONCE = 2**20
_SPACES = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
_ASCII = bytes(range(0x80))
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": _ASCII.translate(None, _SPACES) + _LEADING_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _LEADING_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in class_bytes for class_bytes in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    int,
)


class TextStatistics(NamedTuple):
    """Word, line and character counts. Characters are code points, and all non-ASCII characters count as letters.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    an 8-gram that occurs at least twice. ``n_echoes`` counts words identical to the previous word, and
    ``n_separators`` counts punctuation-only words.
    """

    n_words: int
    n_distinct_words: int
    n_echoes: int
    n_separators: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    word_chars: int
    n_symbols: int
    n_letters: int
    n_capitals: int
    n_exclamations: int


STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in TextStatistics._fields)

# Maps each feature to its (numerator, denominator). The ratio is zero when the denominator is zero.
RATIO_FEATURES = {
    "distinct": ("n_distinct_words", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "separators": ("n_separators", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "symbol_chars": ("n_symbols", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "word_length": ("word_chars", "n_words"),
}


def measure(text: bytes) -> TextStatistics:
    """Compute exact statistics for a text of any length. Peak memory is at most about ten times the text size."""
    word_ids = numbered(chunk.split() for chunk in parts(text))
    line_ids = numbered(
        list(filter(bytes.strip, chunk.split(b"\n"))) for chunk in parts(text, LINE_END)
    )
    return TextStatistics(
        n_words=len(word_ids),
        n_distinct_words=distinct(word_ids),
        n_echoes=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
        n_separators=len(word_ids)
        - sum(
            len(chunk.translate(None, _PUNCTUATION).split()) for chunk in parts(text)
        ),
        n_repeat_words=_count_repeated_words(word_ids),
        n_lines=len(line_ids),
        n_dup_lines=len(line_ids) - distinct(line_ids),
        **dict(zip(_CHARACTER_CLASSES, (_count_bytes(text) @ _CLASS_OF_BYTE).tolist())),
    )


def _count_bytes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    counts = np.zeros(256, np.int64)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        counts += np.bincount(data[start : start + _BYTES_AT_ONCE], minlength=256)
    return counts


def _count_repeated_words(word_ids: np.ndarray) -> int:
    is_repeat_start = is_repeated(windows(word_ids, REPEAT_WINDOW_WORDS))
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS if is_repeat_start.any() else 0):
        is_covered[offset : offset + len(is_repeat_start)] |= is_repeat_start
    return int(np.count_nonzero(is_covered))
