"""Tests for the volume model, the model registry and the training jobs."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from liftcast.models.encoding import INPUT_VECTOR, FeatureEncoding
from liftcast.models.examples import Examples, NotEnoughHistory
from liftcast.models.forest import (
    PREDICTION,
    ForestSettings,
    VolumeModel,
    repartition_deterministically,
)
from liftcast.models.metrics import holdout_metric_aggregates
from liftcast.models.registry import ModelRegistry, NotAVolumeModel
from liftcast.models.validation import holdout_predictions, predictions_match
from liftcast.plans import training as jobs
from liftcast.plans.daily import daily_update
from liftcast.plans.features import publish_features
from liftcast.queries.training_sql import TRAINING_SET
from liftcast.schemas import FEATURES, LABEL, SESSION_KEY
from liftcast.sources.versions import (
    COMMIT_MARKER,
    VersionNotFoundError,
    VersionedTable,
    get_feature_store,
)
from tests import golden
from tests.compare import frame, collect_dicts, run_sql_to_pandas, collect_tuples
from tests.rows import (
    BENCH,
    day,
    make_document,
    entry,
    page,
    make_regular_sessions,
    write_rows,
)
from tests.stops import StagedStop, stopping_before

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, max_depth=3)


@pytest.fixture
def store_of(spark, rules, tmp_path):
    """Return a helper that publishes features for the given sessions and returns the feature store path."""

    def populate_store(sessions):
        publish_features(
            spark,
            write_rows(tmp_path / "log", "exercise_sessions", sessions),
            tmp_path / "store",
            rules,
        )
        return tmp_path / "store"

    return populate_store


def test_run_metadata_records_split_and_holdout_metrics(
    spark, trained, model, examples, data_dir
):
    examples_pdf = run_sql_to_pandas(TRAINING_SET, data_dir)
    train = examples_pdf[examples_pdf["split"] == "train"]
    test = examples_pdf[examples_pdf["split"] == "test"]
    scored_pdf = frame(holdout_predictions(examples.split()[1], model))
    errors = scored_pdf["predicted_volume_kg"] - scored_pdf[LABEL]

    (run,) = collect_dicts(ModelRegistry(spark, trained.models).runs())
    for name, split_pdf in {"train": train, "test": test}.items():
        split_stats = (
            run[f"{name}_samples"],
            run[f"{name}_start_date"],
            run[f"{name}_end_date"],
        )
        assert split_stats == (
            len(split_pdf),
            split_pdf["workout_date"].min(),
            split_pdf["workout_date"].max(),
        )
    assert len(scored_pdf) == len(test)
    assert run["test_mae"] == round(errors.abs().mean(), 4)
    assert run["test_rmse"] == round(np.sqrt((errors**2).mean()), 4)
    assert run["test_r2"] == round(
        1 - (errors**2).mean() / scored_pdf[LABEL].var(ddof=0), 4
    )
    assert run["test_mae"] < 0.6 * (test[LABEL] - train[LABEL].mean()).abs().mean()
    unclamped = frame(
        model.pipeline.transform(examples.split()[1].rows).select(PREDICTION)
    )[PREDICTION]
    assert unclamped.between(train[LABEL].min(), train[LABEL].max()).all()
    forest = model.forest
    assert (
        forest.getNumTrees,
        forest.getSeed(),
        forest.getFeatureSubsetStrategy(),
    ) == (100, 42, "all")


def test_training_job_saves_artifacts_and_warns_on_small_test_set(
    spark, store_of, tmp_path, caplog
):
    store_path = store_of(make_regular_sessions()[:-1])
    report = jobs.train_model(
        spark,
        store_path,
        tmp_path / "models",
        SMALL_FOREST_SETTINGS,
        source_commit="abc123",
    ).report
    assert "only 29 test rows from 15 dates" in caplog.text
    model_dir = tmp_path / "models" / report["model_version"]
    assert (
        json.loads((model_dir / "metrics.json").read_text())["test_mae"]
        == report["test_mae"]
    )
    (run,) = collect_dicts(ModelRegistry(spark, tmp_path / "models").runs())
    assert (run["source_commit"], run["snapshot"]) == (
        "abc123",
        get_feature_store(spark, store_path).version().name,
    )
    assert all(name in run["input_schema"] for name in FEATURES)
    assert len(report["top_features"]) == 10


def test_no_model_is_published_without_training_rows_or_snapshot(
    spark, store_of, tmp_path
):
    with pytest.raises(VersionNotFoundError):
        jobs.train_model(spark, tmp_path / "absent", tmp_path / "models")
    with pytest.raises(NotEnoughHistory):
        jobs.train_model(
            spark, store_of(make_regular_sessions(days=20)), tmp_path / "models"
        )
    assert not (tmp_path / "models").exists()


def test_each_run_registers_version_loadable_by_name(spark, store_of, tmp_path):
    runs_df = jobs.backfill_models(
        spark,
        store_of(make_regular_sessions()),
        tmp_path / "models",
        [0, 7],
        SMALL_FOREST_SETTINGS,
    ).rows
    assert collect_tuples(
        runs_df,
        "run_no",
        "is_latest",
        "reloads_equal",
        "train_end_date",
        "test_end_date",
    ) == [
        (1, False, True, day(60).date(), day(90).date()),
        (2, True, True, day(68).date(), day(98).date()),
    ]
    (_, first_version), (_, second_version) = collect_tuples(
        runs_df, "run_no", "model_version"
    )
    registry = ModelRegistry(spark, tmp_path / "models")
    assert first_version < second_version
    assert (registry.load(first_version).version, registry.load().version) == (
        first_version,
        second_version,
    )


def test_registry_rejects_non_model_artifacts(spark, model, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    not_a_model = VersionedTable(spark, tmp_path, "model").publish(spark.range(1))
    encoder_only = registry.create(
        lambda path: model.encoding.pipeline().save(f"{path}/pipeline")
        or {"encoding": model.encoding.to_dict()}
    )
    for version in (not_a_model, encoder_only):
        with pytest.raises(NotAVolumeModel):
            registry.load(version.name)


def test_only_best_candidate_is_registered(spark, store_of, tmp_path):
    result = jobs.select_model(
        spark,
        store_of(make_regular_sessions()),
        tmp_path / "models",
        SMALL_FOREST_SETTINGS,
    )
    best, *others = sorted(
        collect_dicts(result.rows),
        key=lambda row: (row["validation_rmse"], row["max_depth"]),
    )
    assert (
        best["chosen"]
        and [(row["chosen"], row["test_mae"]) for row in others] == [(False, None)] * 2
    )
    assert collect_tuples(
        result.rows, "max_depth", "fit_samples", "validation_samples"
    ) == [(n, 36, 30) for n in (3, 6, 9)]
    (version,) = ModelRegistry(spark, tmp_path / "models").versions()
    assert version.facts["settings"]["max_depth"] == best["max_depth"]
    assert version.facts["run"]["test_mae"] == round(best["test_mae"], 4)


@pytest.mark.parametrize("partitions", [2, 3, 4])
def test_training_is_deterministic_regardless_of_partitioning(
    examples, setting, partitions
):
    train, test = examples.split()
    expected = VolumeModel.fit(train, SMALL_FOREST_SETTINGS)
    setting("spark.sql.shuffle.partitions", partitions)
    assert predictions_match(
        VolumeModel.fit(
            replace(train, rows=train.rows.repartition(7)), SMALL_FOREST_SETTINGS
        ),
        expected,
        test,
    )


def test_repartition_preserves_duplicates_and_spreads_them_across_partitions(examples):
    duplicates_df = (
        examples.rows.orderBy(*SESSION_KEY)
        .limit(1)
        .withColumn(LABEL, F.explode(F.lit([7.0] * 1000)))
    )
    partition_sizes = [
        size
        for _, size in repartition_deterministically(Examples.of(duplicates_df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1000 and len(partition_sizes) > 1


def test_large_input_is_range_partitioned_by_recent_volume_evenly_and_deterministically(
    spark,
):
    def get_partition_stats(num_partitions):
        volume = F.greatest(F.col("id") - 60_000, F.lit(0)).cast("double")
        df = spark.range(240_000, numPartitions=num_partitions).withColumns(
            dict.fromkeys([*FEATURES, LABEL], volume)
        )
        by_partition = repartition_deterministically(
            Examples(df, {day(0).date(): 240_000})
        ).groupBy(F.spark_partition_id())
        return collect_tuples(
            by_partition.agg(F.count("*"), F.min(LABEL), F.max(LABEL), F.sum(LABEL))
        )

    stats = get_partition_stats(3)
    _, partition_sizes, min_volumes, max_volumes, _ = np.array(stats).T
    assert partition_sizes.sum() == 240_000 and list(partition_sizes) == pytest.approx(
        [20_000] * 12, rel=0.15
    )
    assert (max_volumes[:-1] <= min_volumes[1:] * 1.02).all()
    assert get_partition_stats(5) == stats


def test_duplicate_rows_retain_their_training_weight(spark, examples):
    single_row_df = examples.rows.orderBy(*SESSION_KEY).limit(1)
    train_df = single_row_df.withColumn(
        LABEL, F.explode(F.lit([0.0] * 100 + [1000.0] * 900))
    )
    fitted_model = VolumeModel.fit(Examples.of(train_df), SMALL_FOREST_SETTINGS)
    assert fitted_model.score(single_row_df).first()[PREDICTION] == pytest.approx(
        900, abs=30
    )


def test_holdout_length_is_configurable(spark, store_of, tmp_path):
    report = jobs.train_model(
        spark,
        store_of(golden.SESSIONS),
        tmp_path,
        SMALL_FOREST_SETTINGS,
        holdout_days=21,
    ).report
    assert (
        report["train_samples"],
        report["test_samples"],
        report["train_end_date"],
    ) == (2, 3, "2024-01-14")


def test_unseen_categories_encode_as_zeros_and_numpy_encoding_matches_pipeline(
    examples,
):
    is_known = (F.col("muscle_group") != "Legs") & (F.col("day_of_week") != 0)
    encoding = FeatureEncoding.fit(
        replace(examples, rows=examples.rows.where(is_known))
    )
    encoded_df = encoding.pipeline().transform(examples.rows)
    encoded_pdf = frame(
        encoded_df.select(
            *FEATURES, vector_to_array(F.col(INPUT_VECTOR)).alias("inputs")
        )
    )
    inputs = np.stack(encoded_pdf["inputs"])
    assert np.array_equal(inputs, encoding.matrix(encoded_pdf))
    assert (
        encoding.names[:2] == ["muscle_group=Back", "muscle_group=Biceps"]
        and len(encoding.names) == 6 + 6 + 14
    )
    assert np.array_equal(
        inputs[:, :6].sum(axis=1), encoded_pdf["muscle_group"] != "Legs"
    )
    assert np.array_equal(inputs[:, 6:12].sum(axis=1), encoded_pdf["day_of_week"] != 0)


@pytest.mark.parametrize(
    ("labels", "forecasts", "expected"),
    [
        ([100, 200, 300], [110, 190, 300], (8.165, 6.6667, 0.99)),
        ([100], [110], (10, 10, None)),
        ([0.1] * 3, [0.1] * 3, (0, 0, 1)),
        ([100, 100], [100, 102], (1.4142, 1, 0)),
    ],
)
def test_metrics(spark, labels, forecasts, expected):
    df = spark.createDataFrame(
        zip(map(float, labels), map(float, forecasts)),
        f"{LABEL} double, forecast double",
    )
    assert tuple(
        df.agg(*holdout_metric_aggregates("forecast").values()).first()
    ) == pytest.approx(expected, abs=5e-5)


def test_interrupted_daily_run_resumes_and_publishes_each_output_once(
    spark, rules, tmp_path, monkeypatch
):
    workouts = [
        make_document(f"w{n}", day(n), entry(BENCH, (50 + n, 10)), entry("Yoga"))
        for n in range(0, 80, 2)
    ]
    pages_path = write_rows(
        tmp_path / "pages", "workout_pages", [page(day(80), 1, 1, *workouts)]
    )
    output = tmp_path / "out"

    def list_committed_outputs():
        return sorted(
            marker.parent.name[: -len("_YYYYMMDD_HHMMSS")]
            for marker in Path(output).rglob(COMMIT_MARKER)
        )

    stages = [
        ["incomplete_exports", "workouts"],
        ["sessions_csv", "undated_sessions"],
        ["features"],
        ["model"],
    ]
    for num_completed, fail_before in enumerate(
        ["sessions_csv", "features", "model", "forecasts"], start=1
    ):
        with stopping_before(monkeypatch, fail_before), pytest.raises(StagedStop):
            daily_update(spark, pages_path, output, rules, SMALL_FOREST_SETTINGS)
        assert list_committed_outputs() == sorted(sum(stages[:num_completed], []))

    for _ in range(2):
        forecasts_df = daily_update(
            spark, pages_path, output, rules, SMALL_FOREST_SETTINGS
        ).rows
        assert list_committed_outputs() == sorted(sum(stages, ["forecasts"]))
    volume_28d = sum(10 * (50 + n) for n in range(54, 80, 2))
    columns = [
        "exercise_name",
        "sessions",
        "rolling_3s_avg_volume",
        "rolling_28d_total_volume",
        "status",
    ]
    assert collect_tuples(forecasts_df, *columns) == [
        (BENCH, 40, 1260, volume_28d, "ok"),
        ("Yoga", 40, 0, volume_28d, "missing_features"),
    ]
