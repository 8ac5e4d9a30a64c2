"""Build and verify a Merkle manifest of a corpus: a root hash over all rows, with an inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the per-source roots (*subroots*). Trees are
partitioned into *blocks* of a few levels, so a source of any size is distributed across tasks. In the bottom-up pass,
each tier of blocks passes only its top digests to the next. In the top-down pass, each block receives the sibling
digests on the path from its top to the root. Each leaf block then contains everything its proofs need, and the
manifest is an ordinary table of those blocks. Within a task, a block is represented by a ``MidstateTree``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_empty_string
from liftcast.llm.execution import (
    configure_session,
    flat_map_rows,
    apply_row_udf,
    stored,
)
from liftcast.llm.midstate_tree import MidstateTree
from liftcast.operators.joins import lookup_join
from liftcast.operators.ordered import OrderedGroups, over_group, so_far
from liftcast.runtime import materialize_with_metrics

_PROOF_STEPS_SCHEMA = "array<struct<left: string, right: string>>"
_BLOCK_KEY = ["tree", "block"]


@dataclass(frozen=True)
class MerkleScheme:
    """Merkle tree settings: each leaf hashes ``columns``, and each parent has up to ``arity`` children.

    ``block_levels`` only controls partitioning and never affects a digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A parent needs room for two children, and a block one level"
            )

    def leaf(self) -> Column:
        """Return the SHA-256 of the columns, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = (F.col(name).cast("string") for name in self.columns)
        fields = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256
        )


def build_manifest(docs: DataFrame, scheme: MerkleScheme = MerkleScheme()) -> DataFrame:
    """Build the manifest of ``docs``: one row per leaf block, with its source's ``subroot`` and the corpus ``root``.

    Leaves are sorted by ``doc_id``, nulls first, with ties broken by digest. Sources are sorted by their UTF-8 bytes,
    nulls first. Every row, including duplicates, becomes a leaf that hashes its full text; null and empty values hash
    differently. A single leaf is its own subroot and a single subroot is the root, but an incomplete last group of
    children is hashed like a full one. Other columns are ignored, and empty input produces an empty manifest.
    """
    configure_session(docs.sparkSession)
    tree_key = coalesce_to_empty_string(F.concat(F.lit(":"), "source")).alias("tree")
    leaves = stored(
        docs.select(
            tree_key,
            F.col("doc_id").cast("bigint").alias("name"),
            scheme.leaf().alias("digest"),
        )
    )
    source_tiers = _build_tiers(leaves, scheme)
    subroots = _get_tree_roots(source_tiers).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"
    )
    root_tiers = _build_tiers(subroots, scheme)

    root_proof = _get_tree_roots(root_tiers).select(
        "tree",
        F.array().cast(_PROOF_STEPS_SCHEMA).alias("above"),
        *(F.col("digest").alias(name) for name in ("subroot", "root")),
    )
    sources = _explode_block_members(_descend(root_tiers, root_proof, scheme), scheme)
    subroot_proofs = sources.select(
        F.col("name").alias("tree"), "above", F.col("digest").alias("subroot"), "root"
    )
    return stored(_descend(source_tiers, subroot_proofs, scheme))


def verify_corpus(
    manifest: DataFrame, docs: DataFrame, scheme: MerkleScheme = MerkleScheme()
) -> DataFrame:
    """Verify ``docs``, a copy of a corpus, against its manifest and return one row per leaf.

    Each row has ``doc_id``, ``leaf``, ``subroot``, ``root`` and a ``proof`` listing the ``left`` and ``right``
    siblings at each level. ``folded_root`` is the root recomputed from that proof and the matching row in ``docs``,
    and ``verified`` is true if it equals ``root``. A leaf is matched to an unchanged row if one exists, and otherwise
    to the row with the same id and the smallest digest among those not in the manifest. If there is no match,
    ``folded_root`` is null. Duplicates in ``docs`` have no effect; use ``find_unlisted_documents`` to find added rows.
    """
    manifest_leaves = manifest.select(*_BLOCK_KEY, F.inline("members"))
    actual_leaves = stored(
        docs.select(_id_as_string("doc_id"), scheme.leaf().alias("digest")).distinct()
    )
    unlisted_leaves = lookup_join(
        actual_leaves,
        manifest_leaves.select("digest").distinct(),
        ["digest"],
        "left_anti",
    )
    replacements = unlisted_leaves.groupBy("id").agg(
        F.min("digest").alias("replacement")
    )
    missing_leaves = lookup_join(
        manifest_leaves.select("*", _id_as_string("name")),
        actual_leaves.select("digest"),
        ["digest"],
        "left_anti",
    )
    changes = lookup_join(missing_leaves, replacements, ["id"]).groupBy(*_BLOCK_KEY)
    changes = changes.agg(
        F.map_from_entries(F.collect_list(F.struct("place", "replacement"))).alias(
            "changes"
        )
    )

    blocks = lookup_join(manifest, changes, _BLOCK_KEY).select(
        "members", "height", "above", "subroot", "root", "changes"
    )
    output_schema = f"doc_id bigint, leaf string, subroot string, root string, proof {_PROOF_STEPS_SCHEMA}, folded_root string"
    recomputed_roots = flat_map_rows(
        blocks, partial(_verify_block_members, scheme.arity), output_schema
    )
    return recomputed_roots.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_documents(
    manifest: DataFrame, docs: DataFrame, scheme: MerkleScheme = MerkleScheme()
) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of each row in ``docs`` that is not in the manifest (added or modified)."""
    manifest_leaves = manifest.select(
        F.explode("members.digest").alias("leaf")
    ).distinct()
    return lookup_join(
        docs.select("doc_id", scheme.leaf().alias("leaf")),
        manifest_leaves,
        ["leaf"],
        "left_anti",
    )


def _id_as_string(column: str) -> Column:
    return coalesce_to_empty_string(F.col(column).cast("string")).alias("id")


def _build_tiers(nodes: DataFrame, scheme: MerkleScheme) -> list[DataFrame]:
    """Build tiers of blocks bottom-up, from the leaf nodes (``tree``, ``name``, ``digest``) to each tree's root.

    Blocks that share a tier with others of the same tree have the full ``height``. A tree's top block has ``height``
    0, meaning it is only hashed until a single digest remains.
    """
    block_size = scheme.arity**scheme.block_levels
    tiers = []
    ordered = OrderedGroups.of(nodes, ["tree"], ["name", "digest"])
    nodes = ordered.scan(
        place=so_far(F.sum, F.lit(1)), width=over_group(F.sum, F.lit(1))
    ).rows
    top_digest = apply_row_udf(
        lambda: partial(_compute_root_digest, scheme.arity),
        "string",
        "members.digest",
        "height",
    )
    while True:
        block_id, num_blocks = (
            F.ceil(F.col(name) / block_size) for name in ("place", "width")
        )
        tier = nodes.groupBy(
            "tree", block_id.alias("block"), num_blocks.alias("blocks")
        ).agg(
            F.sort_array(F.collect_list(F.struct("place", "name", "digest"))).alias(
                "members"
            )
        )
        tier = tier.withColumn(
            "height", F.when(F.col("blocks") > 1, scheme.block_levels).otherwise(0)
        )
        tier, metrics = materialize_with_metrics(
            tier.withColumn("digest", top_digest),
            unfinished=F.count_if(~_is_top_block()),
        )
        tiers.append(tier)
        if not metrics["unfinished"]:
            return tiers
        child_blocks = tier.where(~_is_top_block())
        nodes = child_blocks.selectExpr(
            "tree", "block AS place", "block AS name", "blocks AS width", "digest"
        )


def _is_top_block() -> Column:
    return F.col("height") == 0


def _get_tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """Return the root ``digest`` of each ``tree``."""
    roots = tiers[0].where(_is_top_block()).select("tree", "digest")
    return roots.union(_get_tree_roots(tiers[1:])) if tiers[1:] else roots


def _descend(
    tiers: list[DataFrame], tree_proofs: DataFrame, scheme: MerkleScheme
) -> DataFrame:
    """Propagate proof steps top-down and return the lowest tier, with each block's steps in ``above``.

    ``tree_proofs`` holds the proof steps from the top of each tree to the corpus root.
    """
    blocks = tiers[0].drop("blocks", "digest")
    top_blocks = blocks.where(_is_top_block()).join(tree_proofs, "tree")
    if not tiers[1:]:
        return top_blocks
    block_proofs = (
        _explode_block_members(_descend(tiers[1:], tree_proofs, scheme), scheme)
        .withColumnRenamed("name", "block")
        .drop("digest")
    )
    return top_blocks.unionByName(
        blocks.where(~_is_top_block()).join(block_proofs, _BLOCK_KEY)
    )


def _explode_block_members(blocks: DataFrame, scheme: MerkleScheme) -> DataFrame:
    """Return one row per block member, with its ``name``, ``digest`` and proof steps in ``above``."""

    def explode_block(
        tree: str, members: list[dict], height: int, above: list[dict], *roots: str
    ) -> Iterator[tuple]:
        block_tree = _build_block_tree(scheme.arity, members, height, above)
        return (
            (tree, member["name"], member["digest"], block_tree.proof(index), *roots)
            for index, member in enumerate(members)
        )

    name_type = (
        blocks.schema["members"].dataType.elementType["name"].dataType.simpleString()
    )
    output_schema = f"tree string, name {name_type}, digest string, above {_PROOF_STEPS_SCHEMA}, subroot string, root string"
    return stored(
        flat_map_rows(
            blocks.select("tree", "members", "height", "above", "subroot", "root"),
            explode_block,
            output_schema,
        )
    )


def _compute_root_digest(arity: int, digests: list[str], height: int) -> str:
    return MidstateTree(digests, arity, height).top


def _build_block_tree(
    arity: int, members: list[dict], height: int, above: list[dict]
) -> MidstateTree:
    proof_steps = ((step["left"], step["right"]) for step in above)
    return MidstateTree(
        [member["digest"] for member in members], arity, height, proof_steps
    )


def _verify_block_members(
    arity: int,
    members: list[dict],
    height: int,
    above: list[dict],
    subroot: str,
    root: str,
    changes: list | None,
) -> Iterator[tuple]:
    block_tree = _build_block_tree(arity, members, height, above)
    replacements = dict(changes or ())
    for index, member in enumerate(members):
        actual_digest = replacements.get(member["place"], member["digest"])
        folded_root = actual_digest and block_tree.fold(index, actual_digest)
        yield member["name"], member["digest"], subroot, root, block_tree.proof(
            index
        ), folded_root
