"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first. Fingerprints with a small Hamming distance agree on most bit blocks, so
assigning each to one bucket per block combination (Manku et al., 2007) guarantees that every close pair shares a
bucket. Buckets only determine which *shards* a fingerprint probes: small buckets are pooled into one shard, and large
ones are split across several. Each shard is a BK-tree of a few hundred fingerprints, and a search follows only the
edges within the radius.

If the trees are small enough, they are broadcast and probed without a shuffle. Otherwise, each shard's fingerprints
probe their own tree locally and are shuffled only to the other shards of a split bucket.

Shared boilerplate skews the data toward a few hot buckets. Close pairs in a hot bucket also agree on a block of the
bits outside its mask, so the bucket is split recursively for as long as that reduces the number of comparisons.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liftcast.functions.columns import coalesce_to_zero
from liftcast.llm import bk_tree
from liftcast.llm.clusters import build_star_edges, with_component_ids
from liftcast.llm.execution import (
    Batches,
    apply_row_udf,
    map_arrow_batches,
    stored,
    to_utf8_bytes,
)
from liftcast.operators.joins import broadcast_if_small, anti_join, lookup_join
from liftcast.runtime import materialize_with_metrics, get_shuffle_partitions

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_TREE_NODES = 512
# Every Python worker holds its own copy of the broadcast trees.
MAX_BROADCAST_BYTES = 10 * 2**20

_SEED = 42
_FINGERPRINT_BITS = 64
_MAX_KEY_BLOCKS = 3
_HOT_BUCKET_SHARDS = 8
_HASH_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 1024
_BUCKET_KEY = ["mask", "bits"]


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` is treated as a
    single shingle. Null or blank text has fingerprint zero.
    """
    return apply_row_udf(
        lambda: partial(_compute_fingerprint, shingle_words),
        "bigint",
        to_utf8_bytes(text),
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tree_nodes: int = MAX_TREE_NODES,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. The search is exact regardless of
    ``tree_nodes`` and ``broadcast_bytes``. Long texts are not truncated, duplicate rows produce duplicate results, and
    other columns are ignored. A row with a null id gets the component of its fingerprint, or null if no row with an id
    has that fingerprint. Null and empty texts have fingerprint zero, tied bits are 0, and empty input returns no rows.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    documents = stored(docs.select(F.col("doc_id").cast("bigint"), fingerprint_col))
    nodes = documents.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes, metrics = materialize_with_metrics(nodes, count=F.count("*"))
    bucketed = in_buckets(
        nodes, bucket_masks(metrics["count"], radius, tree_nodes), radius, tree_nodes
    )
    components = with_component_ids(
        nodes, _find_edges(assign_shards(bucketed, tree_nodes), radius, broadcast_bytes)
    )
    return lookup_join(documents, components.drop("node"), ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns and dropping duplicate rows.

    Rows with a null id are kept, deduplicated by text.
    """
    components = stored(
        near_duplicates(docs, shingle_words, radius).drop("fingerprint")
    )
    deduped = anti_join(
        docs, components.where(F.col("doc_id") > F.col("component_id")), ["doc_id"]
    )
    ids_are_unique = (
        components.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    )
    return deduped if ids_are_unique else deduped.dropDuplicates(["doc_id", "text"])


def bucket_masks(num_fingerprints: int, radius: int, tree_nodes: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Larger inputs get more and wider masks, so that the average bucket still fits in one tree.
    """
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = radius + num_key_blocks
        if (
            num_fingerprints
            <= 2 ** (_FINGERPRINT_BITS * num_key_blocks // num_blocks) * tree_nodes / 2
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [
                sum(key_blocks)
                for key_blocks in combinations(block_masks, num_key_blocks)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def in_buckets(
    nodes: DataFrame, masks: list[int], radius: int, tree_nodes: int
) -> DataFrame:
    """Return each ``fingerprint`` and ``node`` once per bucket, with the number of ``shards`` that bucket needs.

    A bucket is keyed by a ``mask`` and the masked ``bits``. Any two fingerprints within ``radius`` share a bucket.
    """
    bucketed = nodes.withColumn("mask", F.explode(F.lit(masks))).withColumn(
        "bits", _masked_fingerprint("mask")
    )
    finalized = []
    while True:
        bucket_sizes = (
            bucketed.groupBy(*_BUCKET_KEY).count().where(F.col("count") > tree_nodes)
        )
        large_buckets = broadcast_if_small(
            bucket_sizes.withColumn("shards", F.ceil(F.col("count") / tree_nodes))
        )
        with_shard_counts = lookup_join(
            bucketed, large_buckets.drop("count"), _BUCKET_KEY
        ).fillna(1, "shards")
        hot_buckets = large_buckets.where(F.col("shards") >= _HOT_BUCKET_SHARDS)
        if hot_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized, with_shard_counts)
        bucketed, split_buckets = _split_hot_buckets(bucketed, hot_buckets, radius)
        finalized.append(
            lookup_join(with_shard_counts, split_buckets, _BUCKET_KEY, "left_anti")
        )


def assign_shards(bucketed: DataFrame, tree_nodes: int) -> DataFrame:
    """Return each bucketed ``fingerprint`` and ``node`` with its ``shard`` and its bucket's ``last_shard``.

    Shards that pool whole buckets are numbered from 0. A split bucket gets consecutive ids derived from its hash.
    """
    is_pooled = F.col("shards") == 1
    bucket_hash = F.xxhash64(*_BUCKET_KEY)
    num_pools = bucketed.where(is_pooled).count() // tree_nodes + 1
    first_shard = F.when(is_pooled, F.pmod(bucket_hash, F.lit(num_pools))).otherwise(
        F.shiftright(bucket_hash, 1)
    )
    shard = (first_shard + F.pmod(F.xxhash64("fingerprint"), F.col("shards"))).alias(
        "shard"
    )
    return bucketed.select(
        "fingerprint",
        "node",
        shard,
        (first_shard + F.col("shards") - 1).alias("last_shard"),
    )


def build_shard_trees(sharded: DataFrame) -> DataFrame:
    """Return one row per ``shard``, with its ``last_shard`` and its serialized BK-tree in ``tree``."""
    members = F.collect_set(F.struct("fingerprint", "node")).alias("members")
    shards = sharded.repartition(
        get_shuffle_partitions(sharded.sparkSession), "shard"
    ).groupBy("shard")
    tree = apply_row_udf(
        lambda: bk_tree.grow, "binary", "members.fingerprint", "members.node"
    ).alias("tree")
    return shards.agg(F.max("last_shard").alias("last_shard"), members).select(
        "shard", "last_shard", tree
    )


def _masked_fingerprint(mask_col: str) -> Column:
    return F.col("fingerprint").bitwiseAND(F.col(mask_col))


def _split_hot_buckets(
    bucketed: DataFrame, hot_buckets: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Split hot buckets where that at least halves their candidate pairs.

    Returns the rebucketed rows and the keys of the buckets that were split.
    """
    parents = hot_buckets.select(
        *_BUCKET_KEY, F.col("count").alias("size"), _widen_masks(radius).alias("wider")
    )
    members = stored(
        lookup_join(bucketed, broadcast_if_small(parents), _BUCKET_KEY, "inner")
    )
    exploded = members.withColumn("wider", F.explode("wider"))
    child_sizes = exploded.groupBy(
        *_BUCKET_KEY, "size", "wider", _masked_fingerprint("wider")
    ).count()
    pair_ratios = child_sizes.groupBy(*_BUCKET_KEY).agg(
        F.sum((F.col("count") / F.col("size")) ** 2).alias("pairs_left")
    )
    split_buckets = broadcast_if_small(
        pair_ratios.where(F.col("pairs_left") <= 0.5).select(*_BUCKET_KEY)
    )
    rebucketed = lookup_join(
        exploded, split_buckets, _BUCKET_KEY, "left_semi"
    ).withColumns({"mask": F.col("wider"), "bits": _masked_fingerprint("wider")})
    return rebucketed.select(*bucketed.columns), split_buckets


def _widen_masks(radius: int) -> Column:
    """Return an array of ``radius + 1`` masks, each extending ``mask`` with one block of its unset bits."""
    single_bits = F.expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    unset_bits = F.filter(single_bits, lambda bit: F.col("mask").bitwiseAND(bit) == 0)

    def widen_mask(block: Column) -> Column:
        block_bits = F.filter(
            unset_bits, lambda _, index: index % (radius + 1) == block
        )
        return F.aggregate(
            block_bits,
            F.col("mask").cast("bigint"),
            lambda acc, bit: acc.bitwiseOR(bit),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), widen_mask)


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _find_edges(sharded: DataFrame, radius: int, broadcast_bytes: int) -> DataFrame:
    """Find edges by probing each fingerprint against the trees of its own shard and its bucket's later shards."""
    spark = sharded.sparkSession
    schema = "node bigint, other bigint"
    trees, metrics = materialize_with_metrics(
        build_shard_trees(sharded), size=coalesce_to_zero(F.sum(F.octet_length("tree")))
    )
    if metrics["size"] <= broadcast_bytes:
        broadcast_trees = spark.sparkContext.broadcast(trees.toArrow().sort_by("shard"))
        probes = sharded.select(
            "fingerprint",
            "node",
            F.explode(F.sequence("shard", "last_shard")).alias("shard"),
        )
        return stored(
            map_arrow_batches(
                probes, partial(_probe_broadcast, broadcast_trees, radius), schema
            )
        )

    later_shard = F.explode(F.sequence(F.col("shard") + 1, "last_shard")).alias("shard")
    cross_shard_probes = trees.where(F.col("shard") < F.col("last_shard")).select(
        later_shard, F.col("tree").alias("probes")
    )
    cross_shard_searches = cross_shard_probes.repartition(
        get_shuffle_partitions(spark), "shard"
    ).join(trees.hint("merge"), "shard")
    searches = trees.select(F.col("tree").alias("probes"), "tree").union(
        cross_shard_searches.select("probes", "tree")
    )
    return stored(
        map_arrow_batches(searches, partial(_probe_colocated, radius), schema)
    )


def _probe_broadcast(shipped: Broadcast, radius: int, batches: Batches) -> Batches:
    shards = shipped.value["shard"].to_numpy()
    forest = bk_tree.BKForest(shipped.value["tree"].combine_chunks())
    for batch in batches:
        probes, ids, target_shards = (column.to_numpy() for column in batch.columns)
        tree_indices = np.searchsorted(shards[:-1], target_shards)
        has_tree = shards[tree_indices] == target_shards
        yield from _probe_trees(
            forest, probes[has_tree], ids[has_tree], tree_indices[has_tree], radius
        )


def _probe_colocated(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        probes, bounds = bk_tree.unpack_trees(batch["probes"])
        tree_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        yield from _probe_trees(
            bk_tree.BKForest(batch["tree"]),
            probes["fingerprint"].copy(),
            probes["id"],
            tree_indices,
            radius,
        )


def _probe_trees(
    forest: bk_tree.BKForest,
    probes: np.ndarray,
    ids: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Batches:
    """Search the trees in batches, yielding only the edges needed to connect the matches."""
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        chunk = slice(start, start + _PROBE_BATCH_SIZE)
        probe_indices, match_indices = forest.search(
            probes[chunk], tree_indices[chunk], radius
        )
        yield build_star_edges(ids[start + probe_indices], forest.ids[match_indices])
