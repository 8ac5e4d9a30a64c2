"""Tests for forest evaluation, explainability and the other models, using brute-force references and holdout accuracy."""

import json
import re
from dataclasses import replace
from datetime import timedelta
from unittest.mock import MagicMock, create_autospec

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from liftcast.features.sessions import compute_session_features
from liftcast.models.cold_start import forecast_first_sessions
from liftcast.models.encoding import FeatureEncoding
from liftcast.models.examples import Examples
from liftcast.models.explanation import permutation_importance, top_importances
from liftcast.models.forest import PREDICTION, ForestSettings, VolumeModel
from liftcast.models.intervals import IntervalModel, holdout_intervals
from liftcast.models.metrics import BASELINES, error_metrics
from liftcast.models.muscle_classifier import predict_muscle_groups
from liftcast.models.personal import fit_personal_models, score_with_personal_models
from liftcast.models.ridge import ridge_coefficients
from liftcast.models.smoothing import smoothed_volume
from liftcast.models.trees import Trees
from liftcast.models.validation import errors_by_segment, walk_forward_validate
from liftcast.operators.joins import semi_join
from liftcast.plans.prediction import predict_personally
from liftcast.plans.training import train_personal_models
from liftcast.queries import models, serving_sql
from liftcast.queries.shared_sql import DATED_CTE
from liftcast.queries.training_sql import TRAINING_SET
from liftcast.runtime import materialize
from liftcast.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    HISTORY_KEY,
    LABEL,
    NUMERIC_FEATURES,
    SESSION_KEY,
)
from liftcast.sources.tables import table_path
from tests.compare import (
    assert_same_rows,
    frame,
    get_query_plan,
    collect_dicts,
    run_sql_to_pandas,
    collect_tuples,
)
from tests.rows import BENCH, day, make_session, make_regular_sessions

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def rows(data_dir):
    return run_sql_to_pandas(TRAINING_SET, data_dir)


@pytest.fixture(scope="module")
def personal(spark, trained, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("personal")
    return model_dir, train_personal_models(spark, trained.features, model_dir).rows


def test_recent_volume_has_highest_feature_importance(spark, model):
    ranked = frame(top_importances(spark, model)).sort_values("place")
    assert list(ranked["place"]) == list(range(1, 11)) and ranked["feature"].is_unique
    assert (
        ranked["importance"].is_monotonic_decreasing
        and ranked["feature"].iloc[0] in BASELINES
    )
    assert sum(importance for _, importance in model.importances()) == pytest.approx(1)


def test_segment_errors_cover_entire_holdout(examples, model):
    _, test = examples.split()
    scored = frame(model.score(test.rows))
    segments = frame(errors_by_segment(test, model))
    scored["miss"] = (scored[PREDICTION] - scored[LABEL]).abs()
    scored["all"], scored["break"] = "all", np.where(
        scored["days_since_last_exercise"] < 14, "short", "long"
    )
    assert set(segments["dimension"]) == {"all", "muscle_group", "day_of_week", "break"}
    for dimension, actual in segments.set_index("segment").groupby("dimension"):
        expected = scored.groupby(scored[dimension].astype(str))["miss"]
        assert actual["samples"].to_dict() == expected.size().to_dict()
        assert actual["mae"].to_dict() == pytest.approx(expected.mean().to_dict())
    assert (
        (segments["bias"].abs() <= segments["mae"])
        & (segments["mae"] <= segments["rmse"])
    ).all()


def test_permutation_importance_is_highest_for_recent_volume_and_zero_for_constant_feature(
    examples, model
):
    _, test = examples.split()
    constant_hour = replace(test, rows=test.rows.withColumn("hour_of_day", F.lit(12)))
    actual = frame(permutation_importance(constant_hour, model)).set_index("feature")
    assert set(actual.index) == set(FEATURES) and set(actual["samples"]) == {
        test.samples
    }
    assert list(actual["base_mae"].unique()) == pytest.approx(
        [model.evaluate(constant_hour)["test_mae"]]
    )
    assert actual["increase"].idxmax() in BASELINES and actual["increase"].max() > 100
    assert actual.loc["hour_of_day", "increase"] == 0


def test_walk_forward_folds_train_only_on_past_data(examples, rows):
    folds = collect_dicts(walk_forward_validate(examples, SMALL_FOREST))
    assert [fold["fold"] for fold in folds] == [1, 2, 3]
    for fold in folds:
        cutoff = rows["workout_date"].max() - timedelta(days=30 * fold["fold"])
        train = rows[rows["workout_date"] <= cutoff]
        test = rows[
            (rows["workout_date"] > cutoff)
            & (rows["workout_date"] <= cutoff + timedelta(days=30))
        ]
        assert (fold["cutoff_date"], fold["train_samples"], fold["test_samples"]) == (
            cutoff,
            len(train),
            len(test),
        )
        assert fold["baseline_mae"] == pytest.approx(
            (test[LABEL] - test["rolling_3s_avg_volume"]).abs().mean()
        )
        assert fold["mean_mae"] == pytest.approx(
            (test[LABEL] - train[LABEL].mean()).abs().mean()
        )
        assert (
            fold["test_mae"] <= fold["test_rmse"]
            and fold["test_mae"] < fold["mean_mae"]
        )


def test_folds_with_empty_train_or_test_set_have_null_model_metrics(table, rules):
    sessions = [make_session(day(offset)) for offset in (0, 1, 2, 70)]
    sparse = Examples.of(
        compute_session_features(table("exercise_sessions", sessions), rules),
        stored=False,
    )
    assert collect_tuples(
        walk_forward_validate(sparse, SMALL_FOREST).drop("cutoff_date")
    ) == [
        (1, 1, 1, 0, 0, 0, 0),
        (2, 1, 0, None, None, None, None),
        (3, 0, 1, 0, None, None, None),
    ]


def test_intervals_have_about_90_percent_coverage_and_are_narrower_than_label_range(
    examples, rows
):
    train, test = examples.split()
    actual = frame(holdout_intervals(test, IntervalModel.fit(train)))
    low, high = rows.loc[rows["split"] == "train", LABEL].quantile([0.05, 0.95])
    assert len(actual) == test.samples and 0.85 < actual["covered"].mean() < 0.95
    assert (
        actual["predicted_volume_kg"]
        .between(actual["lower_kg"], actual["upper_kg"])
        .all()
    )
    assert (actual["upper_kg"] - actual["lower_kg"]).mean() < (high - low) / 2


@pytest.mark.parametrize("days", [36, 40, 200])
def test_interval_fit_and_calibration_sets_are_disjoint_for_any_history_length(
    table, rules, monkeypatch, days
):
    sessions = table("exercise_sessions", make_regular_sessions(days) * 2)
    train, test = Examples.of(
        compute_session_features(sessions, rules), stored=False
    ).split()
    fit_spy = MagicMock(wraps=VolumeModel.fit)
    score_spy = create_autospec(VolumeModel.score, side_effect=VolumeModel.score)
    monkeypatch.setattr(VolumeModel, "fit", fit_spy)
    monkeypatch.setattr(VolumeModel, "score", score_spy)
    interval_model = IntervalModel.fit(train, SMALL_FOREST)
    fit_keys, calibration_keys = (
        collect_tuples(df, *SESSION_KEY)
        for df in (fit_spy.call_args.args[0].rows, score_spy.call_args.args[1])
    )
    assert (
        fit_keys
        and calibration_keys
        and not set(fit_keys) & set(calibration_keys)
        and len(fit_keys + calibration_keys) == train.samples
    )
    actual = frame(holdout_intervals(test, interval_model))
    assert len(actual) == 60 and np.isfinite(actual[["lower_kg", "upper_kg"]]).all(
        axis=None
    )


def test_intervals_are_finite_for_single_session(examples):
    single_example = Examples.of(
        examples.rows.orderBy(*SESSION_KEY).limit(1).withColumn(LABEL, F.lit(50.0))
    )
    actual = holdout_intervals(
        single_example, IntervalModel.fit(single_example, SMALL_FOREST)
    )
    assert collect_tuples(actual, "lower_kg", "upper_kg") == [(0, 100)]


@pytest.mark.parametrize(
    "kept",
    ["true", "muscle_group = 'Back' AND hour_of_day = 18", "total_volume_kg = 0"],
)
def test_ridge_coefficients_solve_the_normal_equations(examples, kept):
    train = Examples.of(examples.rows.where(kept))
    train_pdf = frame(train.rows)
    numeric = train_pdf[NUMERIC_FEATURES].astype(float)
    one_hot = pd.get_dummies(
        train_pdf[CATEGORICAL_FEATURES].astype(str), prefix_sep="=", dtype=float
    )
    inputs = one_hot.join(
        (numeric - numeric.mean()) / numeric.std(ddof=0).replace(0, 1)
    )
    centred = (inputs - inputs.mean()).to_numpy()
    labels = train_pdf[LABEL].to_numpy()
    gram = centred.T @ centred / len(train_pdf) + 0.01 * np.eye(inputs.shape[1])
    weights = np.linalg.solve(gram, centred.T @ labels / len(train_pdf))
    expected = dict(
        zip(inputs.columns, weights), intercept=labels.mean() - inputs.mean() @ weights
    )
    assert dict(collect_tuples(ridge_coefficients(train))) == pytest.approx(
        expected, rel=1e-7, abs=1e-7
    )


def test_personal_models_use_per_athlete_split_and_beat_mean_baseline(personal, rows):
    metrics = frame(personal[1].drop("trees")).set_index("athlete_id")
    assert set(metrics.index) == set(rows["athlete_id"]) and set(metrics["status"]) == {
        "ok",
        "no_training_rows",
    }
    for athlete_id, athlete_rows in rows.groupby("athlete_id"):
        cutoff = athlete_rows["workout_date"].max() - timedelta(days=30)
        result = metrics.loc[athlete_id]
        train = athlete_rows[athlete_rows["workout_date"] <= cutoff]
        test = athlete_rows[athlete_rows["workout_date"] > cutoff]
        assert tuple(result[["cutoff_date", "train_samples", "test_samples"]]) == (
            cutoff,
            len(train),
            len(test),
        )
        assert result["mean_mae"] == pytest.approx(
            (test[LABEL] - train[LABEL].mean()).abs().mean(), nan_ok=True
        )
    well_sampled = metrics[metrics["train_samples"] >= 50]
    assert (
        len(well_sampled) >= 10
        and (well_sampled["test_mae"] < well_sampled["mean_mae"]).mean() >= 0.9
    )


def test_distributed_and_single_task_training_produce_same_personal_model(
    examples, personal
):
    row_counts = frame(examples.rows.groupBy("athlete_id").count()).nlargest(2, "count")
    subset = Examples.of(
        examples.rows.where(F.col("athlete_id").isin(*row_counts["athlete_id"]))
    )
    distributed = materialize(
        fit_personal_models(
            subset, max_rows_in_task=int(row_counts["count"].iloc[0] * 0.8)
        )
    )
    single_task = semi_join(personal[1], distributed, ["athlete_id"])
    expected, actual = (
        collect_dicts(df.orderBy("athlete_id")) for df in (single_task, distributed)
    )
    assert (
        max(row["train_samples"] for row in actual) > row_counts["count"].iloc[0] * 0.8
    )
    assert [row["trees"] for row in actual] == [row["trees"] for row in expected]
    expected_mae = {
        row["athlete_id"]: pytest.approx(row["test_mae"], rel=1e-12) for row in expected
    }
    assert {row["athlete_id"]: row["test_mae"] for row in actual} == expected_mae

    with_cutoff = subset.rows.join(
        distributed.select("athlete_id", "cutoff_date"), "athlete_id"
    )
    scored = score_with_personal_models(
        with_cutoff.where("workout_date > cutoff_date"),
        distributed,
        max_rows_in_task=10,
    )
    assert (
        dict(
            collect_tuples(
                scored.groupBy("athlete_id").agg(error_metrics(PREDICTION)["mae"])
            )
        )
        == expected_mae
    )


def test_single_task_training_matches_distributed_without_shuffling_forests(
    table, rules
):
    sessions = table(
        "exercise_sessions",
        make_regular_sessions() + make_regular_sessions(days=20, athlete_id=2),
    )
    features = compute_session_features(sessions, rules)
    duplicated = Examples.of(features.union(features), stored=False)
    settings = ForestSettings(5, max_depth=2, max_bins=8)
    single_task = fit_personal_models(duplicated, settings)
    downstream_plan, fit_operator, _ = get_query_plan(single_task).partition(
        "FlatMapCoGroupsInArrow"
    )
    assert (
        fit_operator
        and "Exchange" not in downstream_plan
        and "Join" not in downstream_plan
    )
    distributed = fit_personal_models(duplicated, settings, max_rows_in_task=25)
    assert_same_rows(single_task.drop("encoding"), distributed.drop("encoding"))


def test_scoring_shuffles_forests_once_into_enough_partitions(spark, personal, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    requests = (
        spark.range(100_000)
        .toDF("athlete_id")
        .withColumns(dict.fromkeys(FEATURES, F.lit(1)))
    )
    plan = get_query_plan(score_with_personal_models(requests, personal[1]))
    partition_counts = [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\),", plan)
    ]
    assert len(partition_counts) == 2 and min(partition_counts) >= 200


def test_every_request_gets_a_personal_prediction_or_an_error(
    spark, personal, trained, data_dir, tmp_path
):
    model_dir, saved_models = personal
    requests_path = table_path(data_dir, "prediction_requests")
    responses = frame(
        predict_personally(
            spark, requests_path, trained.features, model_dir, tmp_path
        ).rows
    ).set_index("request_id")
    assert sorted(responses.index) == sorted(
        pd.read_parquet(requests_path)["request_id"]
    )
    baseline = run_sql_to_pandas(
        serving_sql.BASELINE_PRESCRIPTIONS, data_dir
    ).set_index("request_id")
    has_model = baseline["athlete_id"].isin(
        frame(saved_models.where("status = 'ok'").select("athlete_id"))["athlete_id"]
    )
    assert sorted(responses.index[responses["status"] == "ok"]) == sorted(
        baseline.index[has_model]
    )
    assert (
        sorted(responses.index[responses["status"] == "no_model"])
        == sorted(baseline.index[~has_model])
        != []
    )
    assert (responses["error"].isna() == responses["predicted_volume_kg"].notna()).all()
    assert responses["predicted_volume_kg"].corr(baseline["predicted_volume_kg"]) > 0.8


def test_personal_trees_fit_step_function_and_attribute_it_only_to_its_feature(
    examples,
):
    step_label = F.when(F.col("hour_of_day") > 12, 100.0).otherwise(20.0)
    synthetic = Examples.of(
        examples.rows.withColumns(
            {"athlete_id": F.lit(1).cast("long"), LABEL: step_label}
        )
    )
    (fitted,) = (
        fit_personal_models(synthetic, replace(SMALL_FOREST, max_depth=2))
        .toArrow()
        .to_struct_array()
    )
    encoding = FeatureEncoding.from_dict(json.loads(fitted["encoding"].as_py()))
    trees = Trees.from_arrow(fitted["trees"])
    train_pdf = frame(synthetic.rows)
    inputs = encoding.unscaled(train_pdf)
    labels = train_pdf[LABEL].to_numpy()
    assert np.allclose(trees.predict(inputs), labels)
    expected_contributions = np.outer(
        labels - trees.base, np.equal(encoding.names, "hour_of_day")
    )
    assert np.allclose(trees.contributions(inputs), expected_contributions)


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("length", [2088, 5000])
def test_exponential_smoothing_across_chunks_matches_recurrence(table, length):
    volumes = np.random.default_rng(length).integers(0, 300_000, length) / 100
    level, total_abs_error = volumes[0], 0.0
    for volume in volumes[1:]:
        total_abs_error += abs(volume - level)
        level += 0.3 * (volume - level)
    sessions = table(
        "exercise_sessions",
        [
            make_session(day(offset), BENCH, volume)
            for offset, volume in enumerate(volumes)
        ],
    )
    expected = [
        pytest.approx(value, rel=1e-12)
        for value in (level, total_abs_error / (length - 1))
    ]
    assert collect_tuples(smoothed_volume(sessions)) == [(1, BENCH, length, *expected)]


def test_cold_start_forecasts_beat_mean_baseline(spark, large_data_dir):
    sessions = run_sql_to_pandas(
        f"WITH {DATED_CTE} FROM dated WHERE exercise_name <> ''", large_data_dir
    )
    is_train = sessions["workout_date"] <= sessions["workout_date"].max() - timedelta(
        days=30
    )
    first_sessions = sessions[~is_train & (sessions["session_no"] == 1)]
    expected = first_sessions.assign(
        seen=first_sessions["exercise_name"].isin(
            sessions.loc[is_train, "exercise_name"]
        )
    )
    expected = expected[[*HISTORY_KEY, "workout_date", "seen", LABEL]]
    actual = frame(models.cold_start_volume(spark, large_data_dir))
    assert sorted(actual.iloc[:, :5].values.tolist()) == sorted(
        expected.values.tolist()
    )
    seen = actual[actual["name_seen"]]
    baseline_mae = (
        (seen["actual_volume_kg"] - sessions.loc[is_train, LABEL].mean()).abs().mean()
    )
    assert np.isfinite(actual["predicted_volume_kg"]).all()
    assert (
        seen["actual_volume_kg"] - seen["predicted_volume_kg"]
    ).abs().mean() < 0.8 * baseline_mae


def test_cold_start_forecasts_do_not_leak_labels_after_cutoff(table, rules):
    def get_forecasts(history, volume):
        first_sessions = [
            make_session(day(60), name, volume, athlete_id=2)
            for name in (BENCH, "Never seen")
        ]
        return collect_tuples(
            forecast_first_sessions(
                table("exercise_sessions", history + first_sessions), rules
            ),
            "predicted_volume_kg",
        )

    assert get_forecasts(make_regular_sessions(days=10), 1) == get_forecasts(
        make_regular_sessions(days=10), 9000
    )
    assert get_forecasts([], 9000) == [(0,), (0,)]


def test_muscle_classifier_agrees_with_rules_for_most_exercises(spark, data_dir):
    predictions = frame(models.learn_muscle_groups(spark, data_dir))
    labelled = predictions.dropna(subset="rule_group")
    assert (
        predictions["exercise_name"].is_unique
        and predictions["confidence"].between(0, 1).all()
    )
    assert set(predictions["predicted_group"]) <= set(labelled["rule_group"])
    assert (labelled["predicted_group"] == labelled["rule_group"]).mean() > 0.75


def test_muscle_classifier_predicts_each_exercise_without_its_own_label(table, rules):
    def predict_groups(*names):
        sessions = table(
            "exercise_sessions", [make_session(None, name) for name in names]
        )
        return dict(
            collect_tuples(
                predict_muscle_groups(sessions, rules),
                "exercise_name",
                "predicted_group",
            )
        )

    assert predict_groups("Spider Curl", "???") == {
        "Spider Curl": None,
        "???": "Biceps",
    }
    assert predict_groups("Spider Curl", "Box Squat", "Box Jump") == {
        "Spider Curl": "Legs",
        "Box Squat": "Biceps",
        "Box Jump": "Legs",
    }
