"""Test Merkle manifests, proofs and root recomputation against full-tree hashing. All tampering is simulated."""

import hashlib

import pytest

from liftcast.llm import midstate_tree, queries
from liftcast.llm.merkle import (
    MerkleScheme,
    build_manifest,
    find_unlisted_documents,
    verify_corpus,
)
from liftcast.llm.midstate_tree import MidstateTree
from liftcast.llm.tables import read_corpus
from tests.compare import collect_dicts, collect_tuples
from tests.llm.brute_force import (
    build_merkle_entries,
    compute_root_from_proof,
    merkle_leaf,
    build_merkle_proofs,
    sha256,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def collect_audit_entries(audit_rows):
    columns = ["doc_id", "leaf", "subroot", "root"]
    entries = [
        (
            *map(row.get, columns),
            [(step["left"], step["right"]) for step in row["proof"]],
        )
        for row in audit_rows
    ]
    return sorted(entries, key=str)


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_proofs_and_recomputed_roots_match_brute_force_across_tree_sizes(arity):
    for size in range(1, 40):
        leaves = [sha256(str(i)) for i in range(size)]
        tree = MidstateTree(leaves, arity)
        assert (
            tree.root,
            [tree.proof(index) for index in range(size)],
        ) == build_merkle_proofs(leaves, arity)
        for index in range(size):
            tampered_leaves = [*leaves[:index], sha256("other"), *leaves[index + 1 :]]
            assert (
                tree.fold(index, tampered_leaves[index])
                == build_merkle_proofs(tampered_leaves, arity)[0]
                != tree.root
            )
            assert tree.fold(index, leaves[index]) == tree.root


def test_fold_does_not_rehash_left_siblings(monkeypatch):
    hashed_inputs, real_sha256 = [], hashlib.sha256

    class Sha256Spy:
        def __init__(self, state=None):
            self.state = state or real_sha256()
            self.hexdigest = self.state.hexdigest

        def copy(self):
            return Sha256Spy(self.state.copy())

        def update(self, data):
            hashed_inputs.append(data)
            self.state.update(data)

    leaves = [sha256(str(i)) for i in range(27)]
    monkeypatch.setattr(midstate_tree.hashlib, "sha256", Sha256Spy)
    tree = MidstateTree(leaves, 3)
    for index, digests_per_level in [(26, 1), (13, 2), (0, 3)]:
        hashed_inputs.clear()
        assert (
            tree.fold(index, leaves[index]) == tree.root
            and list(map(len, hashed_inputs)) == [64 * digests_per_level] * 3
        )


@pytest.mark.parametrize(
    ("block_levels", "route"), [(1, "setting"), (2, "tiny_blocks")]
)
def test_edge_case_rows_and_varied_source_sizes_match_brute_force(
    spark, request, block_levels, route
):
    request.getfixturevalue(route)
    source_sizes = {
        None: 4,
        "": 1,
        "a": 2,
        "B": 3,
        "é": 9,
        "￿": 10,
        "🙂": 28,
        ":": 1,
        "-": 1,
        "aa": 1,
    }
    rows = [
        (7 * i - 20, f"text {i}", "en", source, 6)
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    rows += [
        (doc_id, text, None, "odd")
        for doc_id, text in [
            *EDGE_CASE_TEXTS.items(),
            (0, "tie"),
            (None, "-"),
            (0, "tie"),
        ]
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scheme = MerkleScheme(block_levels=block_levels)
    audit_rows = collect_dicts(
        verify_corpus(build_manifest(docs, scheme), docs, scheme)
    )
    assert collect_audit_entries(audit_rows) == sorted(
        build_merkle_entries(collect_dicts(docs)), key=str
    )
    assert all(
        row["verified"] and row["folded_root"] == row["root"] for row in audit_rows
    )


def test_stored_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}", "en", "web") for doc_id in [*range(5), None]]
    build_manifest(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    tampered_df = make_documents_df(
        spark,
        [
            *rows[:2],
            rows[0],
            (2, "text 2", "de", "web"),
            (3, None),
            (9, "new"),
            (None, "other"),
        ],
    )
    leaf_by_id = {row["doc_id"]: merkle_leaf(row) for row in collect_dicts(tampered_df)}
    audit_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(verify_corpus(manifest_df, tampered_df))
    }
    assert {doc_id for doc_id, row in audit_by_id.items() if row["verified"]} == {0, 1}
    assert audit_by_id.pop(4)["folded_root"] is None and len(audit_by_id) == 5
    for doc_id, row in audit_by_id.items():
        assert row["folded_root"] == compute_root_from_proof(
            leaf_by_id[doc_id], (step.values() for step in row["proof"])
        )
    assert collect_tuples(
        find_unlisted_documents(manifest_df, tampered_df), "doc_id"
    ) == [(2,), (3,), (9,), (None,)]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs = read_corpus(spark, data_dir)
    expected = [
        (doc_id, leaf, subroot, root, sha256(*map("".join, proof)), root, True)
        for doc_id, leaf, subroot, root, proof in build_merkle_entries(
            collect_dicts(docs)
        )
    ]
    assert collect_tuples(queries.manifest_audit(docs, docs)) == sorted(expected)


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark, no_docs):
    single_row_df = make_documents_df(spark, [(1, "é")])
    leaf = sha256("1:1---2:é")
    assert collect_tuples(queries.manifest_audit(single_row_df, single_row_df)) == [
        (1, leaf, leaf, leaf, sha256(), leaf, True)
    ]
    assert queries.manifest_audit(no_docs, single_row_df).isEmpty()


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="two children"):
        MerkleScheme(arity=1)
