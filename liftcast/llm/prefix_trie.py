"""Build a prefix trie over all conversations to find shared prefixes and measure how much text they save.

A turn id is the first 128 bits of the SHA-256 of its role and text, big-endian. Concatenated turn ids form the keys of
an adaptive radix tree. That tree can branch on any byte; trie nodes are its positions at turn boundaries. Text is
never shuffled.

Neither a conversation nor a prefix has to fit in a single task:

- Conversations are split into segments, one per *stratum* (a fixed-size range of turns). Each segment key starts with
  a hash of all preceding turns, so segments share a key prefix only if they descend from the same node.
- Keys are deduplicated and counted, then sorted and split into *shards* of bounded size, with one tree per shard.
  A node that spans shards gets a partial aggregate from each; values that must count once come from the last shard.
- Subtree sums propagate across strata through member conversations. A first pass assigns each subtree of a later
  stratum to one of its conversations, and the sums are then added to that conversation's earlier segments.
"""

import hashlib
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_empty_string, coalesce_to_zero
from liftcast.llm.execution import (
    configure_session,
    stored,
    materialize_as_parquet,
    map_partition_tuples,
)
from liftcast.llm.radix_tree import AdaptiveRadixTree
from liftcast.operators.joins import lookup_join
from liftcast.operators.ordered import OrderedGroups, over_group, so_far
from liftcast.runtime import materialize_with_metrics

ID_BYTES = 16
TURNS_PER_STRATUM = 32
KEYS_PER_SHARD = 1024

_SEGMENT_KEY = ["conv_id", "base"]
_EMPTY_PREFIX_HASH = bytes(ID_BYTES)
_SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_PARTIAL_AGGREGATES_SCHEMA = (
    "node_id binary, parent_id binary, conv_id bigint, depth bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct turn prefix; ``ends`` maps each ``conv_id`` to its final ``node_id``.

    A node's members are the conversations that start with its prefix. Each node has ``node_id``, ``parent_id``,
    ``depth``, its minimum member id (``conv_id``), its parent's minimum member id (``parent_conv_id``), and the counts
    ``n_convs`` and ``n_children``. Two columns aggregate over the subtree, including the node itself: ``n_leaves``
    counts leaf nodes, and ``saved_tokens`` sums the UTF-8 byte length of each node's last turn times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    stratum_turns: int = TURNS_PER_STRATUM,
    shard_keys: int = KEYS_PER_SHARD,
) -> PrefixTrie:
    """Build the prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``stratum_turns`` and ``shard_keys`` are tuning parameters and do not affect the trie. ``conversations``
    optionally lists conversation ids; those with no turns belong only to the root. Turns are sorted by ``turn``,
    nulls first, with ties broken by turn id. Null roles and texts are treated as empty strings, texts are never
    truncated, and duplicate rows count as separate turns. Rows with a null ``conv_id`` and extra columns are ignored.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    configure_session(turns.sparkSession)
    segments = _build_segments(turns, conversations, stratum_turns)
    segments, metrics = materialize_with_metrics(
        segments, later=F.count_if(F.col("base") > 0)
    )
    is_single_segment = (F.col("base") == 0) & ~F.col("goes_on")
    zero_sums = dict.fromkeys(_SUBTREE_SUM_COLUMNS, F.lit(0))
    keyed = _with_prefix_hash(
        segments.where(is_single_segment), F.lit(_EMPTY_PREFIX_HASH)
    ).withColumns(zero_sums)
    if metrics["later"]:
        chained = stored(_chain_segments(segments.where(~is_single_segment)))
        later_partials = _compute_partial_aggregates(
            chained.where(F.col("base") > 0).withColumns(zero_sums), shard_keys
        )
        keyed = keyed.unionByName(stored(_with_subtree_sums(chained, later_partials)))

    # Stratum roots contribute only to n_children; the other totals already propagate through member conversations.
    sum_aggs = [
        F.sum(F.when(~_is_stratum_root(), F.col(name))).alias(name)
        for name in ["n_convs", *_SUBTREE_SUM_COLUMNS]
    ]
    min_aggs = [F.min(name).alias(name) for name in ("parent_id", "conv_id")]
    partials_by_node = _compute_partial_aggregates(keyed, shard_keys).groupBy(
        "node_id", "depth"
    )
    nodes = stored(
        partials_by_node.agg(
            *min_aggs, *sum_aggs, F.sum("n_children").alias("n_children")
        )
    )
    parents = nodes.where(F.col("n_children") > 0).selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    columns = [
        "node_id",
        "parent_id",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUBTREE_SUM_COLUMNS,
    ]
    ends = keyed.where(~F.col("goes_on")).select(
        "conv_id", F.col("end_id").alias("node_id")
    )
    return PrefixTrie(lookup_join(nodes, parents, ["parent_id"]).select(*columns), ends)


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, stratum_turns: int
) -> DataFrame:
    """Return one segment per ``conv_id`` and stratum, with its turn ids (``path``) and text ``sizes``.

    ``base`` is the number of turns before the stratum, and ``goes_on`` is true if another segment follows. Each row of
    ``conversations`` adds a placeholder row with a null turn id, which is not counted as a turn.
    """
    role = coalesce_to_empty_string("role")
    text = coalesce_to_empty_string("text")
    conv_id = F.col("conv_id").cast("bigint")
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.substring(F.sha2(content, 256), 1, 2 * ID_BYTES).alias("id")
    hashed_turns = turns.select(
        conv_id, "turn", turn_id, F.octet_length(text).alias("size")
    )
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    ordered = OrderedGroups.of(
        materialize_as_parquet(hashed_turns.dropna(subset="conv_id"), "turn-ids"),
        ["conv_id"],
        ["turn", "id"],
    )
    is_turn = F.isnotnull("id")
    numbered = ordered.scan(
        depth=so_far(F.sum, is_turn.cast("int")),
        length=over_group(F.sum, is_turn.cast("int")),
    ).rows

    turn_index = F.when(is_turn, F.col("depth") - 1).otherwise(0)
    sorted_turns = F.sort_array(
        F.collect_list(F.when(is_turn, F.struct("depth", "id", "size")))
    )
    segments = numbered.groupBy(
        "conv_id", (turn_index - turn_index % stratum_turns).alias("base")
    ).agg(
        F.unhex(F.array_join(sorted_turns["id"], "")).alias("path"),
        sorted_turns["size"].alias("sizes"),
        F.max("length").alias("length"),
    )
    derived_columns = {
        "digest": _md5("path"),
        "goes_on": F.col("length") > F.col("base") + stratum_turns,
    }
    return segments.withColumns(derived_columns).drop("length")


def _with_prefix_hash(segments: DataFrame, prefix_hash: Column) -> DataFrame:
    """Add the hash of the preceding turns (``before``), the end node id, and a ``head_id`` set to the root node."""
    id_columns = {
        "end_id": _md5(F.concat("before", "digest")),
        "head_id": F.lit(_compute_node_id(_EMPTY_PREFIX_HASH)),
    }
    return segments.withColumn("before", prefix_hash).withColumns(id_columns)


def _chain_segments(segments: DataFrame) -> DataFrame:
    """Link each segment of a multi-segment conversation to the preceding ones by prefix hash and ``head_id``.

    The per-conversation window processes only one digest per stratum. The prefix hash is an XOR of the preceding
    strata's hashes, because a hash chain would have to be computed sequentially.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("base")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    hash_halves = (
        coalesce_to_zero(
            F.bit_xor(F.xxhash64(F.lit(half), "base", "digest")).over(preceding_window)
        )
        for half in range(2)
    )
    prefix_hash = F.unhex(
        F.concat(*(F.lpad(F.hex(half), ID_BYTES, "0") for half in hash_halves))
    )
    chain = _with_prefix_hash(
        segments.select(*_SEGMENT_KEY, "digest"), prefix_hash
    ).drop("digest")
    return segments.join(
        chain.withColumn(
            "head_id", F.coalesce(F.lag("end_id").over(conv_window), "head_id")
        ),
        _SEGMENT_KEY,
    )


def _md5(data: Column | str) -> Column:
    return F.unhex(F.md5(data))


def _compute_node_id(key: bytes) -> bytes:
    """Return the node id for ``key``, matching the ``end_id`` of a segment with that key."""
    return hashlib.md5(key[:ID_BYTES] + hashlib.md5(key[ID_BYTES:]).digest()).digest()


def _is_stratum_root() -> Column:
    return F.col("parent_id").isNull() & (F.col("depth") > 0)


def _with_subtree_sums(segments: DataFrame, later_partials: DataFrame) -> DataFrame:
    """Add to each segment the subtree sums assigned to its conversation in all later strata."""
    stratum_roots = later_partials.where(_is_stratum_root()).select(
        "conv_id", F.col("depth").alias("base"), *_SUBTREE_SUM_COLUMNS
    )
    later_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("base"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_columns = {
        name: F.sum(name).over(later_window) for name in _SUBTREE_SUM_COLUMNS
    }
    subtree_sums = (
        segments.select(*_SEGMENT_KEY)
        .join(stratum_roots, _SEGMENT_KEY, "left")
        .withColumns(sum_columns)
    )
    return segments.join(subtree_sums, _SEGMENT_KEY, "left").fillna(
        0, _SUBTREE_SUM_COLUMNS
    )


class _KeyEntry(NamedTuple):
    """A distinct segment key with its minimum ``conv_id``, conversation count and subtree sums from later strata."""

    key: bytes
    base: int
    sizes: list[int]
    head_id: bytes
    conv_id: int
    goes_on: bool
    n_convs: int
    n_leaves: int
    saved_tokens: int


def _compute_partial_aggregates(segments: DataFrame, shard_keys: int) -> DataFrame:
    """Compute partial aggregates per shard and node. The next shard's first key identifies nodes that span both."""
    aggs = (
        F.min("conv_id"),
        F.bool_or("goes_on"),
        F.count("*"),
        *map(F.sum, _SUBTREE_SUM_COLUMNS),
    )
    keys = (
        segments.groupBy(F.concat("before", "path"), "base", "sizes", "head_id")
        .agg(*aggs)
        .toDF(*_KeyEntry._fields)
    )
    is_first = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    sorted_keys = stored(
        keys.repartitionByRange("key")
        .sortWithinPartitions("key")
        .withColumn("is_first", is_first)
    )
    # Only the first key of each partition is collected to the driver.
    first_keys = sorted(
        bytes(row.key) for row in sorted_keys.where("is_first").select("key").collect()
    )
    return map_partition_tuples(
        sorted_keys.drop("is_first"),
        partial(_aggregate_partition, first_keys, shard_keys),
        _PARTIAL_AGGREGATES_SCHEMA,
    )


def _aggregate_partition(
    firsts: list[bytes], shard_keys: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    entries = map(_KeyEntry._make, rows)
    shard = list(islice(entries, shard_keys))
    while shard:
        next_shard = list(islice(entries, shard_keys))
        next_partition = bisect(firsts, shard[-1].key)
        yield from _aggregate_shard(
            shard,
            (
                next_shard[0].key
                if next_shard
                else b"".join(firsts[next_partition : next_partition + 1])
            ),
        )
        shard = next_shard


@dataclass(slots=True)
class _Subtree:
    """Partial aggregates for a subtree within one shard, with an arbitrary ``entry`` from that subtree."""

    entry: _KeyEntry
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int

    def absorb(self, other: "_Subtree") -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens


def _aggregate_shard(entries: list[_KeyEntry], next_key: bytes) -> Iterator[tuple]:
    tree, stack = AdaptiveRadixTree(), []
    for entry in entries:
        tree.insert(entry.key, entry)
    for path, node in tree.bottom_up():
        parts = [stack.pop() for _ in range(len(node.children))]
        if entry := node.value:
            n_leaves = entry.n_leaves + (
                not (parts or entry.goes_on or next_key.startswith(path))
            )
            parts.append(
                _Subtree(
                    entry, entry.conv_id, entry.n_convs, 0, n_leaves, entry.saved_tokens
                )
            )
        subtree = parts.pop()
        for part in parts:
            subtree.absorb(part)
        # A compressed prefix may span several turns or end partway through a turn id.
        for length in range(
            len(path) - len(path) % ID_BYTES, len(path) - len(node.prefix), -ID_BYTES
        ):
            yield _finalize_node(
                subtree, path[:length], is_last=not next_key.startswith(path[:length])
            )
        stack.append(subtree)


def _finalize_node(subtree: _Subtree, key: bytes, is_last: bool) -> tuple:
    """Return the partial aggregate for the node at ``key``, mutating ``subtree`` into its contribution to the parent."""
    n_turns = len(key) // ID_BYTES - 1
    entry = subtree.entry
    node_id, parent_id = entry.head_id, None
    if n_turns:
        node_id = _compute_node_id(key)
        parent_id = _compute_node_id(key[:-ID_BYTES]) if n_turns > 1 else entry.head_id
        subtree.saved_tokens += (subtree.n_convs - is_last) * entry.sizes[n_turns - 1]
    n_children, subtree.n_children = subtree.n_children, int(is_last)
    counts = subtree.n_convs, n_children, subtree.n_leaves, subtree.saved_tokens
    return node_id, parent_id, subtree.conv_id, entry.base + n_turns, *counts
