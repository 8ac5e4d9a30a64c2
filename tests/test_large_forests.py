"""Validate random forests trained from merged histograms against brute-force results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from liftcast.models import histograms
from liftcast.models.encoding import FeatureEncoding
from liftcast.models.examples import Examples
from liftcast.models.forest import (
    PREDICTION,
    ForestSettings,
    VolumeModel,
    repartition_deterministically,
)
from liftcast.models.histograms import FeatureBins, bootstrap_sample, grow_nodes
from liftcast.models.registry import ModelRegistry
from liftcast.models.validation import predictions_match
from liftcast.schemas import LABEL, NUMERIC_FEATURES
from tests.compare import frame
from tests.rows import day


def make_synthetic_examples(spark, num_rows):
    """Generate synthetic examples whose volume is a function of three features plus noise."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(num_buckets))

    features = {
        name: hash_bucket(name, 3 * 2**i) / 4 - 1
        for i, name in enumerate(NUMERIC_FEATURES)
    }
    features["muscle_group"] = F.get(
        F.lit(["Back", "Chest", "Legs"]), hash_bucket("group", 3).cast("int")
    )
    features |= {
        "day_of_week": hash_bucket("day", 7).cast("int"),
        "hour_of_day": hash_bucket("hour", 24).cast("int"),
    }
    volume = F.expr(
        "if(hour_of_day > 17, 900, 100) + if(muscle_group = 'Chest', 300, 0) + if(day_of_week = 2, 90, 0)"
    )
    df = (
        spark.range(num_rows)
        .withColumns(features)
        .withColumn(LABEL, volume + hash_bucket("noise", 1000) / 100)
    )
    return Examples(df, {day(0).date(): num_rows})


def test_each_node_selects_best_split_for_its_bootstrap_sample(spark):
    train = make_synthetic_examples(spark, 300)
    encoding = FeatureEncoding.fit(train)
    bins = FeatureBins.fit(train.rows, encoding, max_bins=8)
    nodes = grow_nodes(
        repartition_deterministically(train), bins, trees=3, max_depth=5, seed=42
    )

    train_pdf = frame(
        repartition_deterministically(train).withColumn("part", F.spark_partition_id())
    )
    features = encoding.matrix(train_pdf)
    labels = train_pdf[LABEL].to_numpy()
    partition_sizes = train_pdf.groupby("part").size()
    assert len(partition_sizes) > 1 and max(map(len, bins.upper_bounds.values())) == 8

    def weighted_sse(weights):
        return (
            weights @ (labels - np.average(labels, weights=weights)) ** 2
            if weights.any()
            else 0
        )

    def split_gain(weights, feature, threshold):
        left_mask = features[:, int(feature)] <= threshold
        return (
            weighted_sse(weights)
            - weighted_sse(weights * left_mask)
            - weighted_sse(weights * ~left_mask)
        ) / weights.sum()

    node_weights = {
        (tree, 1): np.concatenate(
            [
                bootstrap_sample(42, partition_id, tree, size)[1]
                for partition_id, size in partition_sizes.items()
            ]
        ).astype(float)
        for tree in range(3)
    }
    for node in nodes.itertuples():
        weights = node_weights.pop((node.tree, node.place))
        assert (node.weight, node.value) == (
            weights.sum(),
            pytest.approx(np.average(labels, weights=weights)),
        )
        best_gain = max(
            split_gain(weights, *split) for split in bins.splits().to_numpy()
        )
        if np.isnan(node.gain):
            assert node.place >= 2**5 or best_gain < 1e-9
        else:
            assert [
                node.gain,
                split_gain(weights, node.feature, node.threshold),
            ] == pytest.approx([best_gain, best_gain])
            left_mask = features[:, int(node.feature)] <= node.threshold
            (
                node_weights[node.tree, 2 * node.place],
                node_weights[node.tree, 2 * node.place + 1],
            ) = (weights * left_mask, weights * ~left_mask)
    assert not node_weights and 2**5 <= nodes["place"].max() < 2**6


def test_trees_with_identical_splits_keep_separate_bootstrap_weights(spark):
    train = make_synthetic_examples(spark, 40_000)
    encoding = FeatureEncoding.fit(train)
    single_partition_df = train.rows.coalesce(1)
    nodes = grow_nodes(
        single_partition_df,
        FeatureBins.fit(train.rows, encoding, max_bins=64),
        trees=30,
        max_depth=4,
        seed=42,
    )

    train_pdf = frame(single_partition_df)
    features = encoding.matrix(train_pdf)
    labels = train_pdf[LABEL].to_numpy()
    node_weights = {
        (tree, 1): bootstrap_sample(42, 0, tree, len(train_pdf))[1].astype(float)
        for tree in range(30)
    }
    for node in nodes.itertuples():
        weights = node_weights.pop((node.tree, node.place))
        assert (node.weight, node.value) == (
            weights.sum(),
            pytest.approx(np.average(labels, weights=weights)),
        )
        if not np.isnan(node.gain):
            left_mask = features[:, int(node.feature)] <= node.threshold
            (
                node_weights[node.tree, 2 * node.place],
                node_weights[node.tree, 2 * node.place + 1],
            ) = (weights * left_mask, weights * ~left_mask)
    assert not node_weights and len(nodes) == 30 * 31


def test_histograms_for_shared_rows_are_batched_across_trees(spark, monkeypatch):
    train = make_synthetic_examples(spark, 5_000)
    bins = FeatureBins.fit(train.rows, FeatureEncoding.fit(train), max_bins=64)
    partition = histograms._Partition(
        histograms._pack_partitions(train.rows.coalesce(1), bins).first().asDict(),
        bins,
        100,
        seed=42,
    )
    row_indices = np.arange(0, 5_000, 2)
    trees = np.arange(1, 100, 2)
    per_tree_histograms = [
        partition.histograms(row_indices, [tree])[0] for tree in trees
    ]
    monkeypatch.setattr(
        histograms,
        "_histogram",
        lambda *_: pytest.fail("A tree was counted on its own"),
    )
    assert np.array_equal(partition.histograms(row_indices, trees), per_tree_histograms)


def test_poisson_weights_are_independent_across_seeds_partitions_and_trees():
    samples = [
        bootstrap_sample(*key, 100_000)
        for key in [(42, 0, 0), (42, 0, 1), (42, 1, 0), (-1, 0, 0)]
    ]
    assert all(
        np.array_equal(row_indices, np.flatnonzero(weights))
        for row_indices, weights in samples
    )
    counts = np.array([weights for _, weights in samples])
    assert np.allclose(counts.mean(axis=1), 1, atol=0.02) and np.allclose(
        np.cov(counts), np.eye(4), atol=0.03
    )


def test_forest_on_large_dataset_is_reproducible_and_round_trips_through_registry(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("Every row was counted at every level"),
    )
    train = make_synthetic_examples(spark, 150_000)
    test = make_synthetic_examples(spark, 500)
    settings = ForestSettings(trees=4, max_depth=3)
    fitted_model = VolumeModel.fit(train, settings)
    registry = ModelRegistry(spark, tmp_path)
    registry.register(fitted_model, settings, {})
    loaded_model = registry.load()

    scored_pdf = frame(loaded_model.score(test.rows))
    assert (scored_pdf[PREDICTION] - scored_pdf[LABEL]).abs().max() < 5.3
    assert np.allclose(
        registry.load_trees().predict(loaded_model.encoding.matrix(scored_pdf)),
        scored_pdf[PREDICTION],
    )
    variances = np.array([800**2 * 3 / 16, 300**2 * 2 / 9, 90**2 * 6 / 49])
    expected_importances = dict(
        zip(
            ["hour_of_day", "muscle_group=Chest", "day_of_week=2"],
            variances / variances.sum(),
        )
    )
    assert dict(loaded_model.importances()[:3]) == pytest.approx(
        expected_importances, abs=0.005
    )
    forest = loaded_model.forest
    assert (
        forest.getNumTrees,
        forest.getSeed(),
        forest.getFeatureSubsetStrategy(),
    ) == (4, 42, "all")
    assert predictions_match(
        VolumeModel.fit(replace(train, rows=train.rows.repartition(7)), settings),
        loaded_model,
        test,
    )


@pytest.mark.parametrize("name", [LABEL, "volume_trend"])
def test_rejects_non_finite_values(spark, name):
    train = make_synthetic_examples(spark, 10)
    invalid_df = train.rows.withColumn(
        name, F.when(F.col("id") == 3, float("nan")).otherwise(F.col(name))
    )
    with pytest.raises(ValueError, match=name):
        FeatureBins.fit(
            invalid_df, FeatureEncoding.fit(replace(train, rows=invalid_df)), max_bins=8
        )


@pytest.mark.parametrize(("rows_per_tally", "tallies"), [(1000, 1), (12, 3)])
def test_value_counts_are_aggregated_across_batches(
    monkeypatch, rows_per_tally, tallies
):
    monkeypatch.setattr(histograms, "_ROWS_PER_TALLY", rows_per_tally)
    batches = [pa.record_batch({"volume": [1.0, 2.0, 2.0]})] * 10
    counts_pdf = pa.Table.from_batches(
        histograms._count_levels(iter(batches))
    ).to_pandas()
    assert len(counts_pdf) == 2 * tallies
    assert counts_pdf.groupby("level")["count"].sum().to_dict() == {1.0: 10, 2.0: 20}
