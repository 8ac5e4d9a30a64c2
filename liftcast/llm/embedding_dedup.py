"""Find near-duplicate embeddings, using ``sign_codes`` to generate candidates and exact cosines to verify them.

Vectors are encoded without being shuffled, and exact duplicates are collapsed. For large labels, codes are bucketed
into *cells* by random-hyperplane LSH, with enough hash tables to keep the same miss probability bound at any scale.
Cells are split into blocks, and each task searches a *tile*, a pair of blocks. A large cluster of near duplicates gets
dedicated blocks, which are compared with the rest of their cell but not with each other (see ``dense_balls``).

Tiles contain codes rather than embeddings. A pair is a *candidate* if the upper bound on its estimated similarity
reaches the threshold. Each tile emits its candidate vectors in *patches*, groups that never split a candidate pair.
Only those embeddings are fetched and only candidate pairs are verified, so no link falls below the threshold. No stage
emits pairs: a tile outputs at most one row per vector. Tiles are processed in waves, each of which cleans up its
shuffle files, so disk usage does not grow with the number of hash tables.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_zero
from liftcast.llm.arrays import flatten_binary_array
from liftcast.llm.clusters import union_sets, with_component_ids
from liftcast.llm.dense_balls import NO_BALL, DenseBalls, compute_intra_ball_links
from liftcast.llm.execution import (
    Batches,
    map_arrow_batches,
    stored,
    materialize_as_parquet,
)
from liftcast.llm.sign_codes import (
    SignCoder,
    estimate_stddevs,
    error_lengths,
    estimate_lower_bounds,
)
from liftcast.operators.joins import broadcast_if_small, lookup_join, prefilter_by_keys
from liftcast.runtime import get_shuffle_partitions

_MAX_CELL_BITS = 30
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 1024
_PATCH_ROWS = 512
_WAVE_CODES_PER_VECTOR = 3
_MIN_WAVE_CODES = 250_000
_GROUP_KEY = ["label", "dimension"]
_CELL_KEY = [*_GROUP_KEY, "table", "cell"]
_SIDES = ["low", "high"]
_CODES = ["low_code", "high_code"]
_TILE_KEY = [*_CELL_KEY, *_SIDES]
_CONTENT_HASH_COLUMNS = ["content_0", "content_1"]


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for finding pairs with a cosine similarity of at least ``threshold``.

    A pair at the threshold shares no LSH cell with probability at most ``miss_probability``, and is verified unless
    its estimate is ``confidence`` standard deviations too low. More similar pairs are even less likely to be missed.

    A ``miss_probability`` of 0 makes the search exact. All codes within a label are then compared, at quadratic cost,
    and longer codes are used so that a deterministic bound still prunes most pairs.
    """

    threshold: float = 0.93
    miss_probability: float = 1e-3
    confidence: float = 5.0
    block_rows: int = 8192
    seed: int = 42
    _last_coders: list[SignCoder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.miss_probability < 1):
            raise ValueError(
                "The threshold must be a positive cosine, and the probability of a miss below 1"
            )

    def coders(self, dimension: int) -> list[SignCoder]:
        """Return the coders for the low and high blocks of a tile."""
        if not self._last_coders or len(self._last_coders[0].rotation) != dimension:
            bits = (
                max(256, dimension)
                if self.miss_probability
                else max(512, 4 * dimension)
            )
            self._last_coders[:] = [
                SignCoder.of(dimension, -(-bits // 64) * 64, self.seed, side)
                for side in range(2)
            ]
        return list(self._last_coders)

    def least_estimates(
        self, query_errors: np.ndarray, target_errors: np.ndarray, dimension: int
    ) -> np.ndarray:
        """Return the minimum estimated similarity for a candidate pair, given its two quantization error norms."""
        if not self.miss_probability:
            return estimate_lower_bounds(self.threshold, query_errors, target_errors)
        return self.threshold - self.confidence * estimate_stddevs(
            self.threshold, query_errors, target_errors, dimension
        )

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the (hash tables, hyperplanes per table) that meet ``miss_probability`` with the fewest comparisons."""
        collision_probability = 1 - math.acos(min(self.threshold, 0.999)) / math.pi
        layouts = [(1, 0)] + [
            (
                math.ceil(
                    math.log(self.miss_probability)
                    / math.log1p(-(collision_probability**bits))
                ),
                bits,
            )
            for bits in range(1, _MAX_CELL_BITS + 1)
            if self.miss_probability
        ]
        return min(
            layouts,
            key=lambda layout: layout[0]
            * max(num_vectors / 2 ** layout[1], self.block_rows),
        )

    def cells(self, unit_vectors: np.ndarray, num_vectors: int) -> np.ndarray:
        """Return each unit vector's LSH cell in every hash table, for a group of size ``num_vectors``."""
        num_tables, bits = self.layout(num_vectors)
        normals = np.random.default_rng([self.seed, 2]).standard_normal(
            (unit_vectors.shape[1], num_tables * bits)
        )
        return (unit_vectors @ normals > 0).reshape(
            len(unit_vectors), num_tables, bits
        ) @ (1 << np.arange(bits, dtype=np.int32))


def find_near_duplicates(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other vectors, ``component_id`` (minimum reachable id) and ``kept``.

    Only vectors with the same ``label`` and dimension are compared. A row has no links if its id, label or
    ``embedding`` is null, or if the embedding is empty, all zeros, or contains a null or non-finite value. Duplicate
    rows count as one vector and produce duplicate results. Other columns are ignored, and empty input returns no rows.
    """
    dimension = F.size("embedding").alias("dimension")
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), "label", "embedding", dimension
    )
    hash_inputs = F.isnull("vec_id"), F.isnull("label"), *_GROUP_KEY, "embedding"
    df = df.withColumns(
        {
            name: F.xxhash64(F.lit(salt), *hash_inputs)
            for salt, name in enumerate(_CONTENT_HASH_COLUMNS)
        }
    )
    valid_df = df.where(_is_valid_embedding())

    encoded_df = _encode_vectors(valid_df, config)
    links_df = stored(
        _compute_verified_links(
            _find_candidates(encoded_df, config), valid_df, config
        ).unionByName(compute_intra_ball_links(encoded_df))
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = lookup_join(
        with_component_ids(
            encoded_df.select(*_CONTENT_HASH_COLUMNS, "node", "copies"), links_df
        ),
        degrees_df,
        ["node"],
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        df.select("vec_id", *_CONTENT_HASH_COLUMNS), nodes_df, _CONTENT_HASH_COLUMNS
    ).select(
        "vec_id",
        (coalesce_to_zero("links") + coalesce_to_zero(F.col("copies") - 1)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _encode_vectors(valid_df: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return one row per distinct vector with ``node`` (minimum id), ``copies``, both codes, ``ball`` and ``cells``."""
    aggregations = F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias(
        "copies"
    )
    distinct_df = materialize_as_parquet(
        valid_df.groupBy(*_CONTENT_HASH_COLUMNS, *_GROUP_KEY).agg(*aggregations),
        "vectors",
    )
    group_sizes_df = broadcast_if_small(
        distinct_df.groupBy(*_GROUP_KEY).agg(F.count("*").alias("vectors"))
    )
    balls = DenseBalls.of(
        valid_df.withColumnRenamed("vec_id", "node"),
        config.threshold,
        config.block_rows // 4,
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            shapes = np.column_stack([batch["dimension"], batch["vectors"]])
            for dimension, group_size in np.unique(shapes, axis=0).tolist():
                sub_batch = batch.filter(
                    (shapes == (dimension, group_size)).all(axis=1)
                )
                unit_vectors = _to_unit_vectors(sub_batch["embedding"])
                codes = (
                    pa.array(map(bytes, coder.encode(unit_vectors)))
                    for coder in config.coders(dimension)
                )
                yield pa.record_batch(
                    {
                        **{name: sub_batch[name] for name in _CONTENT_HASH_COLUMNS},
                        **dict(zip(_CODES, codes)),
                        "ball": balls.numbers(
                            sub_batch["label"].to_pylist(), unit_vectors
                        ),
                        "cells": pa.array(list(config.cells(unit_vectors, group_size))),
                    }
                )

    schema = "content_0 bigint, content_1 bigint, low_code binary, high_code binary, ball int, cells array<int>"
    codes_df = map_arrow_batches(
        lookup_join(valid_df, group_sizes_df, _GROUP_KEY), encode_batches, schema
    ).dropDuplicates(_CONTENT_HASH_COLUMNS)
    return materialize_as_parquet(
        codes_df.join(distinct_df.hint("merge"), _CONTENT_HASH_COLUMNS), "codes"
    )


def _find_candidates(encoded_df: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return the vectors that belong to a candidate pair in each tile, with their ``patch`` ids."""
    bucketed_df = encoded_df.select("*", F.posexplode("cells").alias("table", "cell"))
    blocks_df = broadcast_if_small(_plan_blocks(bucketed_df, config.block_rows))
    partner_block = F.col("rank") + F.when(
        F.col("rank") >= F.col("first_block"), F.col("skipped")
    ).otherwise(0)
    earlier_cells = F.slice("cells", 1, F.col("table")).alias("earlier")
    side_codes = [
        F.when(F.col("block") == F.col(side), F.col(code)).alias(code)
        for side, code in zip(_SIDES, _CODES)
    ]
    tiled_df = (
        lookup_join(bucketed_df, blocks_df, [*_CELL_KEY, "ball"], "inner")
        .withColumn(
            "block", F.col("first_block") + F.pmod(F.xxhash64("node"), F.col("blocks"))
        )
        .withColumn("rank", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "low": F.least("block", partner_block),
                "high": F.greatest("block", partner_block),
            }
        )
        .select(
            *_TILE_KEY,
            "block",
            *_CONTENT_HASH_COLUMNS,
            "node",
            "copies",
            earlier_cells,
            *side_codes,
        )
    )
    num_vectors, num_codes = blocks_df.selectExpr(
        "sum(count) FILTER (WHERE table = 0)", "sum(count * partners)"
    ).first()
    num_waves = (
        math.ceil(
            num_codes
            / max(_WAVE_CODES_PER_VECTOR * (num_vectors or 0), _MIN_WAVE_CODES)
        )
        if num_codes
        else 1
    )
    schema = f"{tiled_df.drop(*_CODES).schema.toDDL()}, patch bigint"

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_tile(config, tile)

    def search_wave(wave: int) -> DataFrame:
        wave_df = tiled_df.where(
            F.pmod(F.xxhash64(*_TILE_KEY), F.lit(num_waves)) == wave
        )
        wave_df = wave_df.repartition(
            get_shuffle_partitions(encoded_df.sparkSession), *_TILE_KEY
        )
        return materialize_as_parquet(
            wave_df.groupBy(*_TILE_KEY).applyInArrow(screen, schema), "suspects"
        )

    return reduce(DataFrame.union, map(search_wave, range(num_waves)))


def _plan_blocks(bucketed_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each cell and ball a range of ``blocks`` starting at ``first_block``.

    ``partners`` is the number of blocks each one is compared with: all blocks in the cell, minus those ``skipped``
    because they belong to the same ball.
    """
    cell_window = Window.partitionBy(*_CELL_KEY)
    num_blocks = F.ceil(F.col("count") / block_rows)
    num_skipped = F.when(F.col("ball") != NO_BALL, num_blocks).otherwise(0)
    blocks_df = (
        bucketed_df.groupBy(*_CELL_KEY, "ball")
        .count()
        .withColumns(
            {
                "blocks": num_blocks,
                "first_block": F.sum(num_blocks).over(cell_window.orderBy("ball"))
                - num_blocks,
                "skipped": num_skipped,
                "partners": F.when(
                    F.sum("count").over(cell_window) > 1,
                    F.sum(num_blocks).over(cell_window) - num_skipped,
                ),
            }
        )
    )
    return blocks_df.where(F.col("partners") > 0)


def _compute_verified_links(
    candidates_df: DataFrame, valid_df: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """For each ``node`` in a patch, return its verified ``links`` count and the minimum connected node as ``other``."""
    vectors_df = prefilter_by_keys(
        valid_df.select(*_CONTENT_HASH_COLUMNS, "embedding"),
        candidates_df,
        _CONTENT_HASH_COLUMNS,
    ).dropDuplicates(_CONTENT_HASH_COLUMNS)
    patches_df = vectors_df.join(candidates_df.hint("merge"), _CONTENT_HASH_COLUMNS)
    patches_df = patches_df.repartition(
        get_shuffle_partitions(valid_df.sparkSession), *_TILE_KEY, "patch"
    )

    def verify(patch: pa.Table) -> pa.Table:
        return _verify_candidates(config, patch)

    return patches_df.groupBy(*_TILE_KEY, "patch").applyInArrow(
        verify, "node bigint, other bigint, links bigint"
    )


def _screen_tile(config: CosineSearchConfig, tile: pa.Table) -> pa.Table:
    codes = [
        flatten_binary_array(tile[name].combine_chunks().drop_null())[0]
        for name in _CODES
    ]
    roots = np.arange(len(tile))
    for pairs in _iter_candidate_pairs(config, tile, codes):
        union_sets(roots, *pairs)
    component_sizes = np.bincount(roots, minlength=len(tile))
    component_sizes[component_sizes == 1] = 0
    patch_ids = np.cumsum(component_sizes)[roots] // _PATCH_ROWS
    return (
        tile.drop_columns(_CODES)
        .append_column("patch", pa.array(patch_ids))
        .filter(component_sizes[roots] > 0)
    )


def _verify_candidates(config: CosineSearchConfig, rows: pa.Table) -> pa.Table:
    patch = rows.sort_by("node")
    nodes = patch["node"].to_numpy()
    copies = patch["copies"].to_numpy()
    unit_vectors = _to_unit_vectors(patch["embedding"].combine_chunks())
    codes = [
        coder.encode(unit_vectors[indices])
        for coder, indices in zip(
            config.coders(unit_vectors.shape[1]), _split_tile_sides(patch)
        )
    ]
    roots = np.arange(len(patch))
    link_counts = np.zeros(len(patch), np.int64)
    for pairs in _iter_candidate_pairs(config, patch, codes):
        pairs = pairs[
            :, _compute_exact_cosines(unit_vectors, *pairs) >= config.threshold
        ]
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        union_sets(roots, *pairs)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _split_tile_sides(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's low and high blocks, which may be the same block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in _SIDES
    ]


def _iter_candidate_pairs(
    config: CosineSearchConfig, tile: pa.Table, codes: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs whose similarity bound reaches the threshold, given both sides' ``codes``."""
    dimension, table_index, low_block, high_block = (
        tile[name][0].as_py() for name in ("dimension", "table", "low", "high")
    )
    queries, targets = (
        coder.sketches(side_codes)
        for coder, side_codes in zip(config.coders(dimension), codes)
    )
    query_errors, target_errors, (low_indices, high_indices) = (
        error_lengths(queries),
        error_lengths(targets),
        _split_tile_sides(tile),
    )
    tile_cutoff = config.least_estimates(
        query_errors.max(initial=0), target_errors.max(initial=0), dimension
    )
    earlier_cells = (
        tile["earlier"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), table_index)
    )
    for query_start in range(0, len(queries) if len(targets) else 0, _QUERY_BATCH_SIZE):
        target_start = query_start if low_block == high_block else 0
        estimates = (
            queries[query_start : query_start + _QUERY_BATCH_SIZE]
            @ targets[target_start:].T
        ).ravel()
        passing_indices = np.flatnonzero(estimates >= tile_cutoff)
        query_indices, target_indices = np.divmod(
            passing_indices, len(targets) - target_start
        ) + np.array([[query_start], [target_start]])
        pair_cutoffs = config.least_estimates(
            query_errors[query_indices], target_errors[target_indices], dimension
        )
        is_candidate = (estimates[passing_indices] >= pair_cutoffs) & (
            (query_indices < target_indices) | (low_block != high_block)
        )
        pairs = np.array(
            [
                low_indices[query_indices[is_candidate]],
                high_indices[target_indices[is_candidate]],
            ]
        )
        # Deduplicate across hash tables: count a pair only in the first table where it shares a cell.
        for cells in earlier_cells.T:
            pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]
        yield pairs


def _compute_exact_cosines(
    unit_vectors: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left_indices))
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
        cosines[batch_slice] = np.einsum(
            "pd,pd->p",
            unit_vectors[left_indices[batch_slice]],
            unit_vectors[right_indices[batch_slice]],
        )
    return cosines


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
