"""Encode text to token IDs using a ``tokenizers`` library definition file."""

import re
from collections.abc import Callable

from tokenizers import Tokenizer

from liftcast.llm.vocabularies import BoundedCache, pack_ids, to_byte_alphabet

# Latin letters plus trailing punctuation. These words only need lowercasing and always split between the two groups.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)")
_PROBE_TEXT = (
    "It's  a\tTEST, isn't it?!\n\n Ça  coûte 12,50€; McÄrger ÿß é ́ΟΔΟΣ x#$%&* "
)


def build_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text to packed token IDs from a JSON tokenizer definition.

    A byte-level tokenizer that lowercases and drops whitespace produces the same IDs word by word, so results
    are cached per word, which is many times faster. Other tokenizers fall back to encoding the full text.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize

    def encode_text(text: bytes) -> bytes:
        return pack_ids(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def encode_stem(stem: str) -> bytes:
        return pack_ids(
            [
                token.id
                for token in tokenize(
                    stem if stem.isascii() else to_byte_alphabet(stem.encode())
                )
            ]
        )

    def encode_word(word: bytes) -> bytes:
        if word.isalpha():
            return stem_cache[word.decode().lower()]
        match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        return (
            stem_cache[match[1].lower()] + punctuation_cache[match[2].encode()]
            if match
            else encode_text(word)
        )

    def encode_by_word(text: bytes) -> bytes:
        return b"".join(map(word_cache.__getitem__, text.split()))

    word_cache = BoundedCache(encode_word)
    stem_cache = BoundedCache(encode_stem)
    punctuation_cache = BoundedCache(encode_text)
    return (
        encode_by_word
        if encode_by_word(_PROBE_TEXT.encode()) == encode_text(_PROBE_TEXT.encode())
        else encode_text
    )
