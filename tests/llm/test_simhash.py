"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against all-pairs comparison."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from liftcast.llm import bk_tree, queries
from liftcast.llm.simhash import (
    MAX_BROADCAST_BYTES,
    bucket_masks,
    drop_near_duplicates,
    in_buckets,
    assign_shards,
    near_duplicates,
    build_shard_trees,
)
from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def compute_expected_groups(texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = brute_force.find_hamming_components(fingerprints)
    return sorted((doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in texts)


def collect_actual_groups(groups_df):
    return [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in collect_tuples(
            groups_df, "doc_id", "fingerprint", "component_id"
        )
    ]


def test_bk_tree_search_returns_exactly_the_nodes_within_radius():
    values = [value - 2**11 for value in random.Random(1).sample(range(2**12), 600)]
    forest = bk_tree.BKForest(
        pa.array([bk_tree.grow([0, -1], [1, 2]), bk_tree.grow(values, range(600))])
    )
    fingerprints = forest.fingerprints[2:]
    matches = forest.search(fingerprints, np.ones(600, int), 2).T - [0, 2]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert sorted(matches.tolist()) == np.argwhere(distances <= 2).tolist()
    assert forest.search(np.array([-2]), np.array([0]), 2).tolist() == [[0], [1]]


def test_bk_tree_search_prunes_edges_outside_radius():
    values = np.random.default_rng(1).integers(-(2**63), 2**63, 512)
    trees = pa.array([bk_tree.grow(values.tolist(), range(512))])
    forest, (nodes, _), n_visits = (
        bk_tree.BKForest(trees),
        bk_tree.unpack_trees(trees),
        0,
    )
    for query_indices, visited, _ in list(forest.walk(values, np.zeros(512, int), 3))[
        1:
    ]:
        parents, edges = np.divmod(nodes["edge"][visited], 65)
        parent_distances = np.bitwise_count(
            (values[query_indices] ^ forest.fingerprints[parents]).view(np.uint64)
        )
        assert np.abs(edges - parent_distances).max() <= 3
        n_visits += len(visited)
    assert n_visits < 512 * 512 / 5


def test_small_buckets_are_merged_into_trees_near_target_size(spark):
    fingerprints_df = spark.range(9000).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    )
    trees_df = build_shard_trees(
        assign_shards(
            in_buckets(fingerprints_df, bucket_masks(9000, 3, 512), 3, 512), 512
        )
    )
    sizes = [
        len(tree) // bk_tree.NODE_DTYPE.itemsize
        for (tree,) in collect_tuples(trees_df, "tree")
    ]
    assert 350 < min(sizes) and max(sizes) < 650


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**3, 4), (10**9, 10), (10**12, 20)]
)
def test_close_fingerprints_share_a_bucket_at_every_corpus_size(fingerprints, tables):
    masks = bucket_masks(fingerprints, 3, 512)
    rng = random.Random(2)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3000)
    ]
    assert len(masks) == tables and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


def test_skewed_bucket_is_split_without_losing_close_pairs(spark):
    masks = bucket_masks(2000, 3, 16)
    rng = random.Random(3)
    unmasked_bits = [1 << bit for bit in range(63) if not masks[0] >> bit & 1]
    values = {sum(rng.sample(unmasked_bits, 24)) for _ in range(1000)}
    values = np.array(
        [*values | {value ^ sum(rng.sample(unmasked_bits, 3)) for value in values}]
    )
    fingerprints_df = spark.createDataFrame(
        list(enumerate(values.tolist())), "node bigint, fingerprint bigint"
    )
    buckets_by_node = defaultdict(set)
    for node, *bucket in (
        in_buckets(fingerprints_df, masks, 3, 16)
        .select("node", "mask", "bits")
        .collect()
    ):
        buckets_by_node[node].add(tuple(bucket))
    close_pairs = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1)
    )
    assert len(close_pairs) >= 1000 and all(
        buckets_by_node[left] & buckets_by_node[right] for left, right in close_pairs
    )
    sizes = Counter(
        bucket for buckets in buckets_by_node.values() for bucket in buckets
    )
    assert sum(size**2 for size in sizes.values()) < len(values) ** 2 / 100


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in compute_expected_groups(sample_texts)
    ]
    assert collect_tuples(queries.simhash_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("route", "broadcast_bytes"),
    [("setting", MAX_BROADCAST_BYTES), ("no_broadcasts", 0)],
)
def test_skewed_buckets_preserve_cross_shard_matches(
    spark, request, monkeypatch, route, broadcast_bytes
):
    request.getfixturevalue(route)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
    )
    texts = {
        seed: generate_prose(seed % 2, 150) + " " + generate_prose(seed + 2, 10)
        for seed in range(200)
    }
    expected = compute_expected_groups(texts)
    assert 2 < len({root for _, _, root in expected}) < 150
    groups_df = near_duplicates(
        make_documents_df(spark, texts.items()),
        tree_nodes=4,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_actual_groups(
        groups_df
    ) == expected and broadcast_spy.called == bool(broadcast_bytes)


def test_edge_case_rows_are_grouped_and_deduplicated(spark, odd_docs):
    expected = compute_expected_groups(EDGE_CASE_TEXTS)
    assert collect_actual_groups(near_duplicates(odd_docs)) == [*expected, expected[-1]]
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, [(0, EDGE_CASE_TEXTS[0]), (None, "no id")]),
        allowMissingColumns=True,
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == odd_docs.columns
    assert collect_tuples(deduped_df, "doc_id") == [
        *sorted({(root,) for _, _, root in expected}),
        (None,),
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicates(no_docs).isEmpty()
