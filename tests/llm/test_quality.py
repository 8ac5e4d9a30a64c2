"""Tests for the weak-label classifier and boosted quality rules, using ground truth and held-out labels."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftcast.llm import queries
from liftcast.llm.boosting import BoostedTrees
from liftcast.llm.linear import LinearScorers
from liftcast.llm.quality_classifier import NOT_ASKED, LabelModel, QualityClassifier
from liftcast.llm.quality_rules import apply_quality_rules, fit_trees
from liftcast.llm.sampling import stratified_sample
from liftcast.llm.tables import read_corpus
from tests.compare import frame, collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_documents_df,
    generate_prose,
)

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def assert_base_rules_hold(rows, texts):
    assert {row["doc_id"] for row in rows} == set(texts)
    for row in rows:
        n_words, *_, n_repeat_words = expected = brute_force.compute_base_statistics(
            texts[row["doc_id"]]
        )
        assert tuple(row[name] for name in BASE_STATISTICS) == expected
        assert row["base_failed"] == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        )
        assert row["kept"] == (not row["base_failed"] and row["quality_score"] >= 0.5)


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(12)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    y_true = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.posterior(np.full((1, 5), NOT_ASKED)) == pytest.approx(0.7, abs=0.02)
    is_clean = y_true[:, 0] > 0
    assert ((model.posterior(votes) > 0.5) == is_clean).mean() > (
        (votes.sum(axis=1) >= 0) == is_clean
    ).mean() + 0.02


def test_label_model_matches_per_document_expectation_maximisation():
    rng = np.random.default_rng(15)
    vote_priors = [[0.4, 0.5, 0.1], [0.01, 0.69, 0.3]]
    vote_distributions = [[0.6, 0.2, 0.1, 0.1]] * 25 + [[0.05, 0.25, 0.6, 0.1]] * 75
    votes = [
        rng.choice([-1, 0, 1, NOT_ASKED], 3, p=probs).tolist()
        for probs in vote_distributions
    ]
    class_probs, confusion = [0.2, 0.8], {
        (label, rule): vote_priors[label] for label, rule in product(range(2), range(3))
    }
    for _ in range(200):
        posteriors = []
        for row in votes:
            observed = [
                (rule, vote + 1) for rule, vote in enumerate(row) if vote != NOT_ASKED
            ]
            joint = [
                class_probs[label]
                * math.prod(confusion[label, rule][vote] for rule, vote in observed)
                for label in range(2)
            ]
            posteriors.append([prob / sum(joint) for prob in joint])
        class_probs = [
            (sum(posterior[label] for posterior in posteriors) + prior) / 110
            for label, prior in enumerate([2, 8])
        ]
        for label, rule in confusion:
            counts = [10 * prior for prior in vote_priors[label]] + [0]
            for row, posterior in zip(votes, posteriors):
                counts[row[rule] + 1] += posterior[label]
            confusion[label, rule] = [count / sum(counts[:3]) for count in counts[:3]]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(np.array(votes)) == pytest.approx(
        [p_clean for _, p_clean in posteriors], abs=1e-6
    )


def test_linear_scorer_matches_plain_gradient_descent():
    rng = np.random.default_rng(16)
    features, targets, weights = (
        rng.standard_normal((30, 2)),
        rng.random((30, 1)),
        [0.0] * 3,
    )
    for _ in range(500):
        gradients = [0.05 * weights[0], 0.05 * weights[1], 0]
        for (x1, x2), (target,) in zip(features, targets):
            error = (
                1 / (1 + math.exp(-weights[0] * x1 - weights[1] * x2 - weights[2]))
                - target
            )
            gradients = [
                gradient + error * value / 30
                for gradient, value in zip(gradients, (x1, x2, 1))
            ]
        weights = [weight - gradient for weight, gradient in zip(weights, gradients)]
    scorer = LinearScorers.fit(features, targets, penalty=0.05, steps=150)
    assert scorer.logits(features)[:, 0] == pytest.approx(
        features @ weights[:2] + weights[2], abs=1e-4
    )


def test_flattened_trees_match_recursive_traversal():
    features = np.random.default_rng(17).integers(0, 6, (300, 3)).astype(float)
    trees = BoostedTrees.fit(
        features,
        features[:, 0] + features[:, 1] * features[:, 2] > 8,
        np.array([1, 0, 0]),
    )

    def get_leaf_value(node, row):
        feature, threshold, left, right, value = trees.nodes[node].tolist()
        return (
            value
            if left == node
            else get_leaf_value(left if row[feature] <= threshold else right, row)
        )

    rows = np.vstack([features[:40], features[:40] + 0.5])
    logits = [
        trees.base + sum(get_leaf_value(root, row) for root in trees.roots)
        for row in rows
    ]
    assert trees.probabilities(rows) == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )


def test_classifier_agrees_with_unseen_labels(spark, data_dir):
    scored = frame(
        queries.quality_scores(spark, data_dir).join(
            read_corpus(spark, data_dir, "labels"), "doc_id"
        )
    )
    assert (
        scored.kept[scored.quality == 1].mean() > 0.99
        and scored.kept[scored.quality == 0].mean() < 0.05
    )


def test_classifier_fits_and_scores_edge_case_and_empty_inputs(odd_docs, no_docs):
    predictions = collect_tuples(
        QualityClassifier.fit(odd_docs).score(odd_docs),
        "doc_id",
        "kept",
        "quality_score",
    )
    assert predictions[:3] == [(-3, False, 0), (-2, False, 0), (-1, False, 0)]
    assert predictions[-1] == predictions[-2] and all(
        is_kept for _, is_kept, _ in predictions[-5:]
    )
    untrained = QualityClassifier.fit(no_docs)
    assert (
        untrained.score(no_docs).isEmpty()
        and untrained.score(odd_docs).where("NOT kept").count() == 3
    )


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, "", "ab"[doc_id % 20 == 0]) for doc_id in range(2000)]
        + [(-1, "", "c")],
    )
    sample = collect_tuples(
        stratified_sample(docs_df, 61, F.col("lang")), "lang", "doc_id"
    )
    assert (
        len(sample) == 61
        and sample[-1] == ("c", -1)
        and 20 <= sum(lang == "b" for lang, _ in sample) <= 40
    )
    assert (
        collect_tuples(
            stratified_sample(docs_df.repartition(7), 61, F.col("lang")),
            "lang",
            "doc_id",
        )
        == sample
    )
    assert (
        stratified_sample(make_documents_df(spark, [(None, "tie")] * 50), 5).count()
        == 5
    )


def test_boosted_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(13)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(12 * features[:, 0])
        - features[:, 1]
        + np.abs(features[:, 2] - 0.5)
    )
    grid = np.tile(rng.random((40, 1, 3)), (1, 50, 1))

    def compute_deltas(trees, feature):
        sweep = grid.copy()
        sweep[..., feature] = np.linspace(0, 1, 50)
        return np.diff(trees.probabilities(sweep.reshape(-1, 3)).reshape(40, 50))

    unconstrained, constrained = (
        BoostedTrees.fit(
            features[:2000], signal[:2000] > 0.25, np.array([sign, -sign, 0])
        )
        for sign in (0, 1)
    )
    assert (
        (unconstrained.probabilities(features[2000:]) > 0.5) == (signal[2000:] > 0.25)
    ).mean() > 0.93
    assert (
        compute_deltas(unconstrained, 0).min() < -0.1
        and compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_deltas(constrained, 2).min() < 0 < compute_deltas(constrained, 2).max()
    )


def test_boosted_trees_classify_held_out_documents(spark, data_dir):
    docs_df = read_corpus(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    trees = fit_trees(docs_df, labels_df.where("doc_id % 3 > 0"), sample_size=250)
    scored = frame(
        apply_quality_rules(
            docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), trees
        )
    )
    assert ((scored.quality_score >= 0.5) == scored.quality).mean() > 0.97


def test_sample_corpus_statistics_match_brute_force(spark, data_dir, sample_texts):
    assert_base_rules_hold(
        collect_dicts(queries.quality_verdicts(spark, data_dir)), sample_texts
    )


@pytest.mark.parametrize(
    "labels", [[], [(9, 1), (9, 1), (9, 0), (8, None), (None, 1), (99, 0), (-3, 0)]]
)
def test_quality_rules_handle_edge_case_rows_with_invalid_or_missing_labels(
    spark, odd_docs, no_docs, labels
):
    boundary_texts = {
        None: generate_prose(1, 19),
        21: generate_prose(1, 20),
        22: f"{generate_prose(3, 9)} {generate_prose(4, 42)} {generate_prose(3, 9)}",
    }
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, boundary_texts.items()), allowMissingColumns=True
    )
    trees = fit_trees(docs_df, make_corpus_df(spark, "labels", labels))
    assert_base_rules_hold(
        collect_dicts(apply_quality_rules(docs_df, trees)),
        EDGE_CASE_TEXTS | boundary_texts,
    )
    assert apply_quality_rules(no_docs, trees).isEmpty()
