"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed the capacity.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length distribution, and
each shard is packed by bin completion. This leaves about one partially filled sequence per shard. If the search has
not proved a packing optimal after ``STEPS_PER_PIECE`` steps per piece, it uses the best one found so far.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftcast.llm.arrays import runs
from liftcast.llm.bin_completion import pack_by_bin_completion
from liftcast.llm.execution import apply_row_udf, to_utf8_bytes
from liftcast.llm.token_ids import build_encoder
from liftcast.llm.vocabularies import ID_BYTES, pack_ids

DEFAULT_SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 8192
STEPS_PER_PIECE = 40


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path | str,
    capacity: int = DEFAULT_SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    keep_ids: bool = True,
    pieces_per_shard: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and its ``offset`` in that sequence (no padding).

    Each document is encoded as its token ids followed by ``eos_token_id``, so null or empty text yields one token.
    Documents longer than ``capacity`` are split into full-length pieces and a remainder. Each piece has its
    ``doc_id``, its index ``piece``, the ``start`` and ``length`` of its ids within the document, their checksum
    ``ids_crc32`` and, if ``keep_ids`` is set, the packed ``ids``. Every row is packed, including duplicates and rows
    with a null id; other columns are ignored. Pieces of equal length are placed in ``doc_id`` order. Empty input
    produces no pieces.

    If a shard's search exhausts its ``steps_per_piece`` budget, the best packing found so far is used.
    """
    # Every token is at least one byte, so byte length gives an upper bound on the piece count without tokenising.
    max_pieces = (
        docs.agg(
            F.sum(F.floor(F.octet_length(to_utf8_bytes()) / capacity) + 1)
        ).first()[0]
        or 1
    )
    pieces = _pieces(docs, tokenizer_file, capacity, eos_token_id)
    num_shards = math.ceil(max_pieces / pieces_per_shard)
    return _pack_pieces(
        pieces if keep_ids else pieces.drop("ids"),
        capacity,
        num_shards,
        steps_per_piece,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its ``ids`` and the start ``offsets`` of its pieces."""
    grouped_pieces = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_pieces.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _pieces(
    docs: DataFrame, tokenizer_file: Path | str, capacity: int, eos_token_id: int
) -> DataFrame:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    piece_bytes = capacity * ID_BYTES

    def encode_and_split(encode: Callable[[bytes], bytes], text: bytes) -> list[bytes]:
        ids = encode(text) + pack_ids([eos_token_id])
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    pieces = apply_row_udf(
        lambda: partial(encode_and_split, build_encoder(tokenizer_json)),
        "array<binary>",
        to_utf8_bytes(),
    )
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "ids",
    )


def _pack_pieces(
    pieces: DataFrame, capacity: int, num_shards: int, steps_per_piece: int
) -> DataFrame:
    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, num_shards, steps_per_piece)

    schema = (
        StructType(pieces.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded_pieces = pieces.withColumn(
        "shard",
        F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(num_shards)).cast(
            "int"
        ),
    )
    return (
        sharded_pieces.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack, schema)
    )


def _pack_shard(
    pieces: pa.Table, capacity: int, num_shards: int, steps_per_piece: int
) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "ids_crc32")]
    )
    bins = pack_by_bin_completion(
        pieces["length"].to_pylist(), capacity, steps_per_piece * max(len(pieces), 1000)
    )
    lengths = np.fromiter(chain(*bins), np.int64)
    bin_ids = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    shard_offsets, (bin_starts, bin_sizes) = np.cumsum(lengths) - lengths, runs(bin_ids)
    offsets = shard_offsets - np.repeat(shard_offsets[bin_starts], bin_sizes)
    length_order = np.argsort(lengths, kind="stable")
    sequence_ids = bin_ids[length_order] * num_shards + pieces["shard"][0].as_py()
    assigned_pieces = pieces.drop_columns("shard").append_column(
        "sequence_id", [sequence_ids]
    )
    return assigned_pieces.append_column("offset", [offsets[length_order]])
