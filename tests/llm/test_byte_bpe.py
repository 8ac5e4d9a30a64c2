"""Test the serialised SentencePiece model for parity with tiktoken and lossless round trips."""

import random
import sys
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from liftcast.llm import queries
from liftcast.llm.byte_bpe import ByteBpe
from liftcast.llm.character_classes import expand_character_classes
from liftcast.llm.vocabularies import pack_ids, vocabulary_path
from tests.compare import collect_tuples
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpora import make_documents_df


def encode_and_decode(tokenizer, docs):
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    return collect_tuples(
        encoded.withColumn("bytes", tokenizer.decode("ids")), "text", "ids", "bytes"
    )


def test_sample_corpus_token_ids_match_tiktoken(spark, data_dir, sample_texts):
    encode = load_tiktoken_encoding(queries.BYTE_RANKS).encode_ordinary
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(pack_ids(encode(text))).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert collect_tuples(queries.token_round_trips(spark, data_dir)) == expected


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_random_texts_round_trip_and_match_tiktoken(
    spark, odd_docs, name
):
    rng = random.Random(8)
    alphabet = [*map(chr, range(0x500)), *"  \n\tae1'" * 100, "'ll", " ", "﻿", "🙂"]
    random_docs = make_documents_df(
        spark, [(None, "".join(rng.choices(alphabet, k=200))) for _ in range(300)]
    )
    docs = odd_docs.unionByName(random_docs, allowMissingColumns=True).coalesce(2)
    encode = load_tiktoken_encoding(name).encode_ordinary
    results = encode_and_decode(ByteBpe.from_rank_file(vocabulary_path(name)), docs)
    assert len(results) == docs.count()
    for text, ids, decoded in results:
        assert (ids, decoded) == (pack_ids(encode(text or "")), (text or "").encode())


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    blocks = (
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    )
    texts = [
        "".join(f"a{char}'s1{char}\n\n{char}" for char in block) for block in blocks
    ]
    tokenizer = ByteBpe.from_rank_file(vocabulary_path(queries.BYTE_RANKS))
    encoding = load_tiktoken_encoding(queries.BYTE_RANKS)
    digests_df = (
        make_documents_df(spark, enumerate(texts))
        .repartition(8)
        .select("doc_id", F.sha2(tokenizer.encode("text"), 256))
    )
    assert collect_tuples(digests_df) == [
        *enumerate(
            sha256(pack_ids(encoding.encode_ordinary(text))).hexdigest()
            for text in texts
        )
    ]


def test_expands_character_classes_and_preserves_other_escapes():
    digits = r"\U00000030-\U00000039"
    spaces = r"\U00000009-\U0000000d\U00000020-\U00000020"
    assert (
        expand_character_classes(r"\p{N}+|[^\s\]\p{N}]\\s\[", last=0x7F)
        == rf"[{digits}]+|[^{spaces}\]{digits}]\\s\["
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark, no_docs):
    tokenizer = ByteBpe.from_ranks(
        {
            **{bytes([byte]): byte for byte in range(256)},
            b"bc": 300,
            b"ab": 301,
            b"aa": 400,
        }
    )
    results = encode_and_decode(
        tokenizer, make_documents_df(spark, [(1, "aaa"), (2, "abc")])
    )
    assert results == [
        ("aaa", pack_ids([400, 97]), b"aaa"),
        ("abc", pack_ids([97, 300]), b"abc"),
    ]
    assert encode_and_decode(tokenizer, no_docs) == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe.from_ranks({b"a": 0})
