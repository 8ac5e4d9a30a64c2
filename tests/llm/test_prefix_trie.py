"""Test the radix tree against a dict and the trie against brute-force prefix enumeration. All turns are synthetic."""

import random

import pytest

from liftcast.llm import queries
from liftcast.llm.digests import compute_sha256_by_key
from liftcast.llm.prefix_trie import build_prefix_trie
from liftcast.llm.radix_tree import AdaptiveRadixTree, Node4, Node16, Node48, Node256
from liftcast.llm.tables import read_corpus
from tests.compare import collect_tuples
from tests.llm.brute_force import sha256, build_trie_nodes
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, with_conflicting_columns


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return make_corpus_df(spark, "conversations", rows[::-1])


def make_branching_conversations(count, max_turns):
    """Generate conversations that each extend a prefix of an earlier one by zero or more turns."""
    rng, conversations = random.Random(13), [[]]
    candidate_turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "é", "long enough")
    ]
    for _ in range(count):
        prefix = rng.choice(conversations)
        prefix = prefix[: rng.randint(len(prefix) // 2, len(prefix))]
        conversations.append(
            (prefix + rng.choices(candidate_turns, k=rng.choice([0, 0, 1, 2, 5])))[
                :max_turns
            ]
        )
    return dict(zip(rng.sample(range(-50, 10 * count), count + 1), conversations))


def test_node_type_grows_with_child_count():
    tree, node_types = AdaptiveRadixTree(), []
    for byte in random.Random(1).sample(range(256), 256):
        tree.insert(bytes([byte]), byte)
        node_types.append(type(tree.root.children))
        child_values = [child.value for child in tree.root.children]
        assert child_values == [
            byte for byte in range(256) if tree.root.children.get(byte)
        ] and len(child_values) == len(node_types)
    assert node_types == [Node4] * 4 + [Node16] * 12 + [Node48] * 32 + [Node256] * 208


def test_radix_tree_stores_all_keys_with_path_compression():
    rng, tree = random.Random(2), AdaptiveRadixTree()
    fragments = [
        b"\0",
        b"\0\0\0\1",
        b"\xff" * 9,
        *(bytes([byte]) for byte in range(70)),
    ]
    entries = {
        b"".join(rng.choices(fragments, [40] * 3 + [1] * 70, k=rng.randint(0, 6))): n
        for n in range(2000)
    }
    for key, value in entries.items():
        tree.insert(key, value)
    *non_root_nodes, _ = nodes = tree.bottom_up()
    assert {
        path: node.value for path, node in nodes if node.value is not None
    } == entries
    assert all(
        node.value is not None or len(node.children) > 1 for _, node in non_root_nodes
    )


@pytest.mark.parametrize(
    ("stratum_turns", "shard_keys", "route"),
    [(1, 1000, "setting"), (3, 1, "no_broadcasts"), (4, 7, "tiny_blocks")],
)
def test_trie_is_independent_of_stratum_and_shard_size(
    spark, request, setting, stratum_turns, shard_keys, route
):
    request.getfixturevalue(route)
    setting("spark.sql.adaptive.coalescePartitions.enabled", route == "tiny_blocks")
    conversations = make_branching_conversations(150, 12) | {
        5000: [("user", "é")] * 200,
        5001: [("user", "é")] * 60,
    }
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), ids_df, stratum_turns, shard_keys
    )
    nodes_df = trie.nodes.join(
        compute_sha256_by_key(trie.ends, "node_id", "conv_id", chunk_values=2),
        "node_id",
        "left",
    )
    assert collect_tuples(
        nodes_df.drop("node_id", "parent_id").fillna(sha256())
    ) == build_trie_nodes(conversations)


def test_sample_conversations_match_brute_force(spark, data_dir):
    turns_df = read_corpus(spark, data_dir, "conversations")
    conversations = {}
    for conv_id, _, *role_and_text in collect_tuples(turns_df):
        conversations.setdefault(conv_id, []).append(tuple(role_and_text))
    assert collect_tuples(queries.trie_digests(turns_df)) == build_trie_nodes(
        conversations
    )


def test_edge_case_rows_map_to_expected_nodes(spark):
    edge_case_turns = [("user", text or "") for text in EDGE_CASE_TEXTS.values()]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id in (1, 2)
        for turn, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [
        (3, -9, "ab", "c"),
        (3, None, None, None),
        (4, 1, "a", "bc"),
        (4, 0, "", ""),
        (None, 0, "user", "no id"),
    ]
    rows += [(5, 0, "user", "twice")] * 2
    conversations = {
        1: edge_case_turns,
        2: edge_case_turns,
        3: [("", ""), ("ab", "c")],
        4: [("", ""), ("a", "bc")],
        5: [("user", "twice")] * 2,
    }
    digests_df = queries.trie_digests(
        with_conflicting_columns(make_corpus_df(spark, "conversations", rows))
    )
    assert collect_tuples(digests_df) == build_trie_nodes(conversations)


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in [(1, "abc"), (2, "cab")]
        for text in texts
    ]
    nodes_df = build_prefix_trie(make_corpus_df(spark, "conversations", rows)).nodes
    assert collect_tuples(nodes_df, "depth", "n_convs") == [
        (depth, 2) for depth in range(4)
    ]


def test_empty_conversations_yield_only_root_and_empty_input_yields_no_nodes(spark):
    empty_df = make_turns_df(spark, {})
    ids_df = spark.createDataFrame([(10,), (9,), (9,), (None,)], "conv_id int")
    assert collect_tuples(queries.trie_digests(empty_df, ids_df)) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]
    assert queries.trie_digests(empty_df).isEmpty()
