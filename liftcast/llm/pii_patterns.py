"""Extract PII candidates from a single text: fixed-format matches, other identifiers and their context words."""

import string
from collections.abc import Iterator

import regex

IDENTIFIER, NUMBER = "identifier", "number"
CONTEXT_WORDS = 2

_CONTEXT_CHARS = 80
_MIN_IDENTIFIER_CHARS = 6
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(float(octet) <= 255 for octet in match.split("."))


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Regex and validator for each PII kind. (*SKIP) does not change the matches; it avoids retrying a long run at every offset.
PII_FORMATS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9]++)+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number),
}
# Letters and digits joined by punctuation, or digits joined by spaces. The first alternative skips ordinary words.
_TOKEN_PATTERN = regex.compile(
    r"\p{L}++(?![0-9]|[._/@+-]\w)(*SKIP)(*FAIL)"
    r"|[\p{L}0-9]++(?:(?:[._/@+-]|(?<=[0-9])\)?\x20(?=[0-9]))[\p{L}0-9]++)*+"
)
_PREFILTER_PATTERN = regex.compile(r"[0-9@]")
# Year-first or year-last dates with an optional trailing hour, and year ranges.
_DATE_PATTERN = regex.compile(
    r"(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{2,4})(?:[T\x20]\d\d?)?|(?:19|20)\d\d[/-](?:19|20)?\d\d"
)
# Counts and amounts: up to eight digits with an optional decimal part, or digits with thousands separators.
_PLAIN_NUMBER_PATTERN = regex.compile(r"\d{1,8}(?:\.\d+)?|\d{1,3}(?:[\x20.]\d{3})+")


def find_format_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each format's leftmost non-overlapping matches that pass its validator."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def plain(text: bytes) -> bytes:
    """Normalise text by lowercasing it and replacing punctuation with spaces."""
    return text.lower().translate(_PUNCTUATION_TO_SPACES)


def mentions(data: bytes) -> list[tuple]:
    """Extract fixed-format matches and, outside those, candidate identifiers: long tokens containing a digit or @.

    Dates are excluded, and plain numbers get the kind ``number``. Each mention is a tuple of kind, start, end,
    lowercased text and context patterns.
    """
    text = data.decode(errors="replace")
    if not _PREFILTER_PATTERN.search(text):
        return []
    spans, matched_mask = find_format_spans(text), bytearray(len(text))
    for _, start, end in spans:
        matched_mask[start:end] = b"\1" * (end - start)
    tokens = (
        match
        for match in _TOKEN_PATTERN.finditer(text)
        if len(match[0]) >= _MIN_IDENTIFIER_CHARS
    )
    spans += [
        (
            NUMBER if _PLAIN_NUMBER_PATTERN.fullmatch(token[0]) else IDENTIFIER,
            *token.span(),
        )
        for token in tokens
        if _PREFILTER_PATTERN.search(token[0])
        and not any(matched_mask[slice(*token.span())])
        and not _DATE_PATTERN.fullmatch(token[0])
    ]
    return [
        (
            kind,
            start,
            end,
            text[start:end].lower(),
            [*_extract_context_patterns(text, start, end)],
        )
        for kind, start, end in spans
    ]


def _extract_context_patterns(
    text: str, start: int, end: int
) -> Iterator[tuple[bool, bytes]]:
    """Yield ``(leads, words)`` for the unigram and bigram on each side of a span; ``leads`` is true if they precede it."""
    words_before = plain(text[max(start - _CONTEXT_CHARS, 0) : start].encode()).split()
    words_after = plain(text[end : end + _CONTEXT_CHARS].encode()).split()
    for ngram_size in range(1, CONTEXT_WORDS + 1):
        if ngram_size <= len(words_before):
            yield True, b" ".join(words_before[-ngram_size:])
        if ngram_size <= len(words_after):
            yield False, b" ".join(words_after[:ngram_size])
