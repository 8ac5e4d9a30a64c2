"""Test the cosine estimator's bias and bounds, and check near-duplicate links and groups against brute force."""

import math

import numpy as np
import pytest

from liftcast.llm import embedding_dedup, queries
from liftcast.llm.dense_balls import NO_BALL, DenseBalls
from liftcast.llm.embedding_dedup import CosineSearchConfig, find_near_duplicates
from liftcast.llm.sign_codes import (
    estimate_stddevs,
    error_lengths,
    estimate_lower_bounds,
)
from liftcast.llm.tables import read_corpus
from tests.compare import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import make_corpus_df, with_conflicting_columns


def expected_rows(rows):
    components = brute_force.find_cosine_components(rows)
    return sorted(
        (vec_id, *components[vec_id], components[vec_id][1] == vec_id)
        for vec_id, _, _ in rows
    )


def make_clustered_vectors(count):
    """Generate clustered vectors with many cosine similarities just above and just below the threshold."""
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((count // 10, 48))
    vectors = centroids[
        rng.integers(0, len(centroids), count)
    ] + 0.28 * rng.standard_normal((count, 48))
    with_duplicates = [*vectors.tolist(), *vectors[:9].tolist()]
    return [
        (vec_id, vector, int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(with_duplicates)
    ]


def make_dense_clusters():
    """Generate two partly linked dense clusters, a sparse periphery, noise and exact duplicates across two labels."""
    rng = np.random.default_rng(4)
    centroid, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T * math.sqrt(
        48
    )
    cluster_specs = [
        (centroid, 0.05, 150),
        (centroid + 0.39 * orthogonal, 0.05, 100),
        (centroid, 0.37, 80),
        (0, 1, 70),
    ]
    vectors = np.concatenate(
        [
            mean + stddev * rng.standard_normal((count, 48))
            for mean, stddev, count in cluster_specs
        ]
    )
    with_duplicates = rng.permutation([*vectors, *vectors[::20]]).tolist()
    return [
        (vec_id, vector, int(vec_id % 4 == 0))
        for vec_id, vector in enumerate(with_duplicates)
    ]


def make_pairs_with_cosine(cosine, count, dimension):
    """Return two arrays of unit vectors whose corresponding rows have cosine similarity ``cosine``."""
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(5).standard_normal((count, dimension, 2))
    )[0].transpose(2, 0, 1)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def estimate_cosines(config, pairs):
    """Return each pair's cosine estimated from its sign codes alone, plus the quantization error norms of both sides."""
    sketches = [
        coder.sketches(coder.encode(vectors))
        for coder, vectors in zip(config.coders(pairs[0].shape[1]), pairs)
    ]
    return np.einsum("pd,pd->p", *sketches), *map(error_lengths, sketches)


def test_estimates_are_unbiased_with_predicted_stddev():
    pair = make_pairs_with_cosine(0.93, 1, 8)
    estimates, *error_norms = np.hstack(
        [estimate_cosines(CosineSearchConfig(seed=seed), pair) for seed in range(2000)]
    )
    z_scores = (estimates - 0.93) / estimate_stddevs(0.93, *error_norms, 8)
    assert abs(np.mean(z_scores)) < 0.07 and np.std(z_scores) == pytest.approx(
        1, abs=0.07
    )


@pytest.mark.parametrize("dimension", [2, 3, 64])
def test_estimates_never_fall_below_lower_bound(dimension):
    estimates, *error_norms = estimate_cosines(
        CosineSearchConfig(miss_probability=0),
        make_pairs_with_cosine(0.93, 20_000, dimension),
    )
    lower_bounds = estimate_lower_bounds(0.93, *error_norms)
    assert (estimates >= lower_bounds).all() and lower_bounds.mean() > 0.6


def test_exact_search_finds_all_pairs_just_above_threshold(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            np.vstack(make_pairs_with_cosine(0.931, 9000, 64)).tolist()
        )
    ]
    result_df = find_near_duplicates(
        make_corpus_df(spark, "embeddings", rows),
        CosineSearchConfig(miss_probability=0),
    )
    assert collect_tuples(result_df) == [
        (vec_id, 1, vec_id % 9000, vec_id < 9000) for vec_id in range(18_000)
    ]


def test_comparison_count_grows_subquadratically():
    assert (
        CosineSearchConfig().layout(57_344)
        == CosineSearchConfig(miss_probability=0).layout(10**9)
        == (1, 0)
    )
    assert CosineSearchConfig().layout(57_345) != (1, 0)
    num_tables, num_bits = CosineSearchConfig().layout(10**9)
    assert num_tables / 2**num_bits < 1e-3


def test_label_spanning_multiple_blocks_matches_brute_force(spark):
    rows = make_clustered_vectors(300)
    actual = collect_tuples(
        find_near_duplicates(
            make_corpus_df(spark, "embeddings", rows), CosineSearchConfig(block_rows=60)
        )
    )
    assert (
        actual == expected_rows(rows)
        and sum(num_links for _, num_links, _, _ in actual) > 300
    )


def test_multiple_hash_tables_preserve_recall_without_double_counting(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_MIN_WAVE_CODES", 8000)
    rows = make_clustered_vectors(1500)
    config = CosineSearchConfig(block_rows=64)
    assert config.layout(1200)[0] > 4
    actual = [
        num_links
        for _, num_links, _, _ in collect_tuples(
            find_near_duplicates(make_corpus_df(spark, "embeddings", rows), config)
        )
    ]
    expected = [num_links for _, num_links, _, _ in expected_rows(rows)]
    assert all(np.less_equal(actual, expected)) and sum(actual) >= 0.995 * sum(expected)


def test_all_pairs_within_a_ball_meet_similarity_threshold(spark):
    rows = make_dense_clusters()
    balls = DenseBalls.of(
        make_corpus_df(spark, "embeddings", rows).withColumnRenamed("vec_id", "node"),
        0.93,
        20,
    )
    _, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ball_ids = balls.numbers(labels.tolist(), unit_vectors)
    same_ball = (
        (ball_ids[:, None] == ball_ids)
        & (labels[:, None] == labels)
        & (ball_ids != NO_BALL)
    )
    assert (
        np.count_nonzero(ball_ids) >= 250
        and ball_ids.max() == 2
        and (unit_vectors @ unit_vectors.T)[same_ball].min() >= 0.93
    )


@pytest.mark.parametrize("block_rows", [20, 70])
def test_large_near_duplicate_clusters_match_brute_force(spark, block_rows):
    rows = make_dense_clusters()
    config = CosineSearchConfig(block_rows=block_rows, miss_probability=1e-9)
    assert collect_tuples(
        find_near_duplicates(make_corpus_df(spark, "embeddings", rows), config)
    ) == expected_rows(rows)


def test_invalid_vectors_are_unlinked_and_valid_duplicates_are_linked(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
        [3e38, 3e38],
        [1e-40],
    ]
    rows = [(index, vector, 1) for index, vector in enumerate(vectors * 2)]
    rows += [
        (50, [2.0, 4.0], 1),
        (50, [2.0, 4.0], 1),
        (51, [1.0, 2.0], 2),
        (52, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(53, [1.0, 2.0], None), (54, [1.0, 2.0], None)]
    result_df = find_near_duplicates(
        with_conflicting_columns(
            make_corpus_df(spark, "embeddings", [*rows, (None, [1.0, 2.0], 1)])
        )
    )
    assert collect_tuples(result_df) == [*expected_rows(rows), (None, 0, None, True)]
    assert find_near_duplicates(make_corpus_df(spark, "embeddings", [])).isEmpty()


def test_sample_embeddings_with_injected_near_duplicates_match_brute_force(
    spark, data_dir, tmp_path
):
    rows = collect_tuples(read_corpus(spark, data_dir, "embeddings"))
    rng = np.random.default_rng(6)
    for vec_id, (_, vector, label) in enumerate(rows[:100] * 3, start=10_000):
        rows.append(
            (
                vec_id,
                (
                    vector + 0.37 * np.std(vector) * rng.standard_normal(len(vector))
                ).tolist(),
                label,
            )
        )
    make_corpus_df(spark, "embeddings", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = collect_tuples(queries.embedding_duplicates(spark, str(tmp_path)))
    assert (
        actual == expected_rows(rows)
        and sum(num_links for _, num_links, _, _ in actual) > 300
    )
