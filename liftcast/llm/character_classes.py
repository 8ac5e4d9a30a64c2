"""Pin the character classes in split patterns to one Unicode version.

Each regex engine ships its own Unicode tables and each Unicode version adds letters, so engines can split rare
characters differently. Rank files are defined by tiktoken, so its tables are read once and expanded into explicit
code point ranges, which match identically in any engine on any executor.
"""

import re
import sys

import numpy as np
import tiktoken

from liftcast.llm.arrays import runs

_ESCAPE_PATTERN = r"(?P<name>\\[pP]\{\w+\}|\\[sSdDwW])|\\."
_SET_OR_ESCAPE_PATTERN = rf"(?P<set>\[(?:\\.|[^\]])*\])|{_ESCAPE_PATTERN}"


def expand_character_classes(pattern: str, last: int = sys.maxunicode) -> str:
    """Replace named character classes with explicit ranges, valid for texts with no code point above ``last``."""
    ranges_by_class = {
        name: _get_class_ranges(name, last)
        for name in set(re.findall(_ESCAPE_PATTERN, pattern))
        if name
    }

    def expand_escape(match: re.Match) -> str:
        return ranges_by_class.get(match["name"], match[0])

    def expand_set_or_escape(match: re.Match) -> str:
        if match["set"]:
            return re.sub(_ESCAPE_PATTERN, expand_escape, match[0])
        return f"[{expand_escape(match)}]" if match["name"] else match[0]

    return re.sub(_SET_OR_ESCAPE_PATTERN, expand_set_or_escape, pattern)


def _get_class_ranges(class_name: str, last: int) -> str:
    """Return the code point ranges that tiktoken matches for a character class, up to ``last``.

    An encoding drops text that its pattern does not match, so encoding every character with a single-byte
    vocabulary keeps only the members of the class.
    """
    all_chars = (
        np.arange(last + 1, dtype="<u4").tobytes().decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=class_name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    run_starts, run_lengths = runs(code_points - np.arange(len(code_points)))
    return "".join(
        rf"\U{low:08x}-\U{high:08x}"
        for low, high in zip(
            code_points[run_starts], code_points[run_starts + run_lengths - 1]
        )
    )
