"""Jobs that fit models on the latest feature snapshot and publish them."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from liftcast.models.examples import HOLDOUT_DAYS, MIN_TEST_SAMPLES, Examples
from liftcast.models.explanation import TOP_IMPORTANCES
from liftcast.models.forest import ForestSettings, VolumeModel
from liftcast.models.personal import fit_personal_models, personal_model_table
from liftcast.models.registry import ModelRegistry, compute_run_results
from liftcast.models.validation import predictions_match, rank_depths
from liftcast.operators.reports import records_to_df
from liftcast.plans.outputs import (
    JobResult,
    log,
    publish,
    build_published_result,
    build_job_result,
)
from liftcast.runtime import run_concurrently
from liftcast.schemas import DOUBLE, FLAG, INT, LONG, TEXT, build_struct
from liftcast.sources.versions import get_feature_store

_CANDIDATES_SCHEMA = build_struct(
    max_depth=INT,
    fit_samples=LONG,
    validation_samples=LONG,
    validation_rmse=DOUBLE,
    chosen=FLAG,
    test_mae=DOUBLE,
)
_RELOAD_CHECKS_SCHEMA = build_struct(run_no=INT, model_version=TEXT, reloads_equal=FLAG)


def train_model(
    spark: SparkSession,
    store: str,
    models: str,
    settings: ForestSettings = ForestSettings(),
    source_commit: str | None = None,
    run_id: str | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    snapshot: str | None = None,
) -> JobResult:
    """Train the random forest volume model, evaluate it on the holdout period and register it.

    The holdout defaults to the last 30 days. The model is registered even if it does not outperform earlier versions.
    If the training or test set is empty, the job fails and publishes nothing.
    """
    registry = ModelRegistry(spark, models)
    version = registry.version_of_run(run_id)
    if version is None:
        snapshot, train, test = _load_train_test_split(
            spark, store, holdout_days, snapshot
        )
        model = VolumeModel.fit(train, settings)
        version = registry.register(
            model,
            settings,
            compute_run_results(model, train, test),
            snapshot,
            source_commit,
            run_id,
        )
    run_df = registry.runs([version])
    return build_job_result(
        run_df,
        **version.facts["run"],
        top_features=dict(version.facts["importances"][:TOP_IMPORTANCES])
    )


def backfill_models(
    spark: SparkSession,
    store: str,
    models: str,
    days_ago: Sequence[int],
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Train and register a model as of each ``days_ago`` offset from the latest session, oldest first.

    Features depend only on past data, so filtering the snapshot by date reproduces each historical run's input.
    Each saved model is reloaded and its predictions are compared with the in-memory model's on that run's test set.
    """
    registry = ModelRegistry(spark, models)
    feature_store = get_feature_store(spark, store)
    snapshot = feature_store.version().name
    examples = Examples.of(feature_store.read(snapshot)).required("train on")
    last_date = feature_store.read(snapshot).agg(F.max("workout_date")).first()[0]
    examples_per_run = [
        examples.split_at(last_date - timedelta(days=days))[0]
        for days in sorted(days_ago, reverse=True)
    ]
    splits = [run_examples.split() for run_examples in examples_per_run]
    fitted_models = run_concurrently(
        spark, lambda split: VolumeModel.fit(split[0], settings), splits
    )

    reload_checks = []
    for run_no, (model, (train, test)) in enumerate(
        zip(fitted_models, splits), start=1
    ):
        version_name = registry.register(
            model, settings, compute_run_results(model, train, test), snapshot
        ).name
        is_equal = predictions_match(model, registry.load(version_name), test)
        reload_checks.append(
            {"run_no": run_no, "model_version": version_name, "reloads_equal": is_equal}
        )
    runs_df = registry.runs().join(
        records_to_df(spark, reload_checks, _RELOAD_CHECKS_SCHEMA), "model_version"
    )
    return build_job_result(
        runs_df.withColumn(
            "is_latest", F.col("model_version") == registry.version().name
        ),
        runs=reload_checks,
    )


def select_model(
    spark: SparkSession,
    store: str,
    models: str,
    settings: ForestSettings = ForestSettings(),
    source_commit: str | None = None,
) -> JobResult:
    """Tune ``max_depth`` on a validation period, publish every candidate's metrics and register only the best model.

    The test set is not used for model selection.
    """
    snapshot, train, test = _load_train_test_split(spark, store)
    best_candidate, *other_candidates = rank_depths(train, settings)
    best_settings = replace(settings, max_depth=best_candidate.max_depth)
    model = VolumeModel.fit(train, best_settings)
    results = compute_run_results(model, train, test)
    version = ModelRegistry(spark, models).register(
        model, best_settings, results, snapshot, source_commit
    )
    records = [dict(asdict(best_candidate), chosen=True, test_mae=results["test_mae"])]
    records += [dict(asdict(candidate), chosen=False) for candidate in other_candidates]
    return publish(
        records_to_df(spark, records, _CANDIDATES_SCHEMA),
        models,
        "candidates",
        model_version=version.name,
    )


def train_personal_models(
    spark: SparkSession,
    store: str,
    models: str,
    settings: ForestSettings = ForestSettings(),
) -> JobResult:
    """Train and evaluate one random forest per athlete, and publish the models and their metrics as one table."""
    examples = Examples.of(get_feature_store(spark, store).read())
    table = personal_model_table(spark, models)
    return build_published_result(
        table, table.publish(fit_personal_models(examples, settings))
    )


def _load_train_test_split(
    spark: SparkSession,
    store: str,
    holdout_days: int = HOLDOUT_DAYS,
    snapshot: str | None = None,
) -> tuple[str, Examples, Examples]:
    """Return the name, training set and test set of the given snapshot (the latest by default)."""
    feature_store = get_feature_store(spark, store)
    snapshot = feature_store.version(snapshot).name
    train, test = Examples.of(feature_store.read(snapshot)).split(holdout_days)
    if test.samples < MIN_TEST_SAMPLES:
        log.warning(
            "The metrics rest on only %d test rows from %d dates",
            test.samples,
            len(test.per_date),
        )
    return snapshot, train.required("train on"), test.required("test on")
