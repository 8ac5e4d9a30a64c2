"""Model evaluation: holdout predictions, errors by segment, walk-forward validation and depth tuning."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import TOLERANCE
from liftcast.models.examples import HOLDOUT_DAYS, Examples
from liftcast.models.forest import PREDICTION, ForestSettings, VolumeModel
from liftcast.models.metrics import NAIVE_FORECAST, error_metrics
from liftcast.operators.reports import records_to_df
from liftcast.runtime import run_concurrently
from liftcast.schemas import DATE, DOUBLE, INT, LABEL, LONG, SESSION_KEY, build_struct

LONG_BREAK_DAYS = 14
CANDIDATE_DEPTHS = (3, 6, 9)

_FOLD_SCHEMA = build_struct(
    fold=INT,
    cutoff_date=DATE,
    train_samples=LONG,
    test_samples=LONG,
    baseline_mae=DOUBLE,
    mean_mae=DOUBLE,
    test_rmse=DOUBLE,
    test_mae=DOUBLE,
)


@dataclass(frozen=True)
class DepthCandidate:
    """Validation result for a forest trained with one ``max_depth``."""

    max_depth: int
    fit_samples: int
    validation_samples: int
    validation_rmse: float


def holdout_predictions(test: Examples, model: VolumeModel) -> DataFrame:
    """Return each test row with its label, the naive baseline forecast and the model's prediction."""
    return model.score(test.rows).select(
        *SESSION_KEY,
        "exercise_name",
        "workout_date",
        LABEL,
        F.col(NAIVE_FORECAST).alias("baseline_kg"),
        F.col(PREDICTION).alias("predicted_volume_kg"),
    )


def predictions_match(
    model_a: VolumeModel, model_b: VolumeModel, examples: Examples
) -> bool:
    """Return whether two models' predictions agree within ``TOLERANCE`` on every example."""
    scored_df = model_b.score(
        model_a.score(examples.rows).withColumnRenamed(PREDICTION, "first")
    )
    return (
        scored_df.agg(
            F.count_if(F.abs(F.col(PREDICTION) - F.col("first")) > TOLERANCE)
        ).first()[0]
        == 0
    )


def errors_by_segment(test: Examples, model: VolumeModel) -> DataFrame:
    """Compute error metrics overall and by muscle group, day of week and break length."""
    segments = {
        "all": F.lit("all"),
        "muscle_group": F.col("muscle_group"),
        "day_of_week": F.col("day_of_week").cast("string"),
        "break": F.when(
            F.col("days_since_last_exercise") < LONG_BREAK_DAYS, "short"
        ).otherwise("long"),
    }
    segment_map = F.map_from_arrays(F.lit(list(segments)), F.array(*segments.values()))
    metrics = error_metrics(PREDICTION)
    return (
        model.score(test.rows)
        .select("*", F.explode(segment_map).alias("dimension", "segment"))
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("samples"),
            F.avg(LABEL).alias("mean_volume_kg"),
            error_metrics(NAIVE_FORECAST)["mae"].alias("baseline_mae"),
            *[metrics[name].alias(name) for name in ("bias", "mae", "rmse")],
        )
    )


def walk_forward_validate(
    examples: Examples,
    settings: ForestSettings = ForestSettings(),
    num_folds: int = 3,
    fold_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Evaluate each of the last ``num_folds`` periods with a model trained only on earlier data."""
    spark = examples.rows.sparkSession

    def evaluate_fold(fold: int) -> dict[str, Any]:
        cutoff = examples.cutoff(fold_days * fold)
        fold_examples, _ = examples.split(fold_days * (fold - 1))
        train, test = fold_examples.split_at(cutoff)
        if train.samples and test.samples:
            metrics = VolumeModel.fit(train, settings).evaluate(test)
        else:
            metrics = (
                test.rows.agg(
                    error_metrics(NAIVE_FORECAST)["mae"].alias("baseline_mae")
                )
                .first()
                .asDict()
            )
        return dict(
            metrics,
            fold=fold,
            cutoff_date=cutoff,
            train_samples=train.samples,
            test_samples=test.samples,
        )

    return records_to_df(
        spark,
        run_concurrently(spark, evaluate_fold, range(1, num_folds + 1)),
        _FOLD_SCHEMA,
    )


def rank_depths(
    train: Examples,
    settings: ForestSettings = ForestSettings(),
    depths: Sequence[int] = CANDIDATE_DEPTHS,
) -> list[DepthCandidate]:
    """Rank depths by validation RMSE on the last 30 days of ``train``, best first. Ties go to the smaller depth."""
    fit_set, validation_set = train.split()

    def evaluate_depth(depth: int) -> DepthCandidate:
        metrics = VolumeModel.fit(fit_set, replace(settings, max_depth=depth)).evaluate(
            validation_set
        )
        return DepthCandidate(
            depth, fit_set.samples, validation_set.samples, metrics["test_rmse"]
        )

    candidates = run_concurrently(train.rows.sparkSession, evaluate_depth, depths)
    return sorted(
        candidates,
        key=lambda candidate: (candidate.validation_rmse, candidate.max_depth),
    )
