"""Run every model-fitting query end to end and check its output schema and key uniqueness."""

import pytest
from pyspark.sql.types import StructType

from liftcast.queries import models, serving, streams
from tests.compare import collect_tuples
from tests.rows import (
    BENCH,
    day,
    make_document,
    entry,
    page,
    make_request,
    make_session,
    write_tables,
)

SESSION_KEY_DDL = "athlete_id bigint, workout_id string, exercise_pos int"
HISTORY_KEY_DDL = "athlete_id bigint, exercise_name string"
TRAINING_RUN_DDL = """train_samples bigint, test_samples bigint, train_start_date date, train_end_date date, test_start_date date,
    test_end_date date, test_rmse double, test_mae double, test_r2 double"""
RESPONSE_DDL = """predicted_volume_kg double, estimated_weight_kg double, estimated_sets bigint,
    estimated_reps_per_set double, last_session_date string, last_session_volume_kg double, model_version string"""
SPLIT_DDL = "cutoff_date date, train_samples bigint, test_samples bigint"
ERROR_METRICS_DDL = "mean_mae double, test_rmse double, test_mae double"
PREDICTION_OUTPUT_SPEC = (
    f"request_id bigint, {HISTORY_KEY_DDL}, status string, error string, {RESPONSE_DDL}",
    1,
    3,
)

# Per query: (schema DDL, number of leading key columns, expected row count for the tiny_dir fixture).
OUTPUT_SPECS = {
    models.train_volume_model: (f"model_version string, {TRAINING_RUN_DDL}", 1, 1),
    models.model_registry: (
        f"run_no int, model_version string, is_latest boolean, reloads_equal boolean, {TRAINING_RUN_DDL}",
        1,
        2,
    ),
    models.select_best_model: (
        """max_depth int, fit_samples bigint, validation_samples bigint, validation_rmse double, chosen boolean,
        test_mae double""",
        1,
        3,
    ),
    models.per_athlete_models: (
        f"athlete_id bigint, status string, {SPLIT_DDL}, {ERROR_METRICS_DDL}",
        1,
        1,
    ),
    models.holdout_predictions: (
        f"""{SESSION_KEY_DDL}, exercise_name string, workout_date date, total_volume_kg double, baseline_kg double,
        predicted_volume_kg double""",
        3,
        3,
    ),
    models.holdout_error_by_segment: (
        """dimension string, segment string, samples bigint, mean_volume_kg double, baseline_mae double, bias double,
        mae double, rmse double""",
        2,
        6,
    ),
    models.walk_forward_backtest: (
        f"fold int, {SPLIT_DDL}, baseline_mae double, {ERROR_METRICS_DDL}",
        1,
        3,
    ),
    models.top_importances: ("place int, feature string, importance double", 1, 10),
    models.permutation_importance: (
        "feature string, samples bigint, base_mae double, permuted_mae double, increase double",
        1,
        16,
    ),
    models.prediction_intervals: (
        f"""{SESSION_KEY_DDL}, total_volume_kg double, predicted_volume_kg double, lower_kg double, upper_kg double,
        covered boolean""",
        3,
        3,
    ),
    models.ridge_volume_model: ("term string, coefficient double", 1, 23),
    serving.predict_requests: PREDICTION_OUTPUT_SPEC,
    serving.personal_predictions: PREDICTION_OUTPUT_SPEC,
    streams.stream_predictions: PREDICTION_OUTPUT_SPEC,
    serving.explain_predictions: (
        f"""request_id bigint, {HISTORY_KEY_DDL}, place int, feature string, feature_value string, contribution_kg double,
        base_kg double, predicted_volume_kg double""",
        4,
        16,
    ),
    serving.predict_batches: (
        f"batch_id bigint, item_pos int, {HISTORY_KEY_DDL}, {RESPONSE_DDL}",
        2,
        2,
    ),
    serving.forecast_recent_exercises: (
        f"{HISTORY_KEY_DDL}, recency int, status string, {RESPONSE_DDL}",
        2,
        1,
    ),
    serving.daily_update_run: (
        f"""{HISTORY_KEY_DDL}, sessions bigint, rolling_3s_avg_volume double, rolling_28d_total_volume double, status string,
        {RESPONSE_DDL}""",
        2,
        1,
    ),
    serving.deploy_serving_release: (
        """athlete_id bigint, histories bigint, training_dates bigint, muscle_dates bigint, volume_kg double,
        requests bigint, answered bigint, served_previous_kg double, served_muscle_7d_kg double,
        served_total_28d_kg double, predicted_volume_kg double, release_name string, model_version string""",
        1,
        2,
    ),
    serving.multi_step_forecast: (
        f"""{HISTORY_KEY_DDL}, step int, planned_at timestamp, prev_session_volume double, rolling_3s_avg_volume double,
        rolling_28d_total_volume double, predicted_volume_kg double""",
        3,
        4,
    ),
    serving.served_forecast_accuracy: (
        "week_start date, answered bigint, followed bigint, bias double, mae double, rmse double, baseline_mae double",
        1,
        1,
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write twelve sessions of one exercise, ten days apart, as both a session table and an export."""
    days = range(0, 120, 10)
    requests = [
        make_request(1, BENCH, day(99)),
        make_request(2, None, day(99)),
        make_request(3, BENCH, day(99), athlete_id=2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        exercise_sessions=[make_session(day(n), BENCH, 1000 + n) for n in days],
        workout_pages=[
            page(
                day(120),
                1,
                1,
                *(
                    make_document(f"w{n}", day(n), entry(BENCH, (50 + n, 10)))
                    for n in days
                ),
            )
        ],
        prediction_requests=requests,
        batch_requests=[
            {
                "batch_id": 1,
                "athlete_id": 1,
                "received_at": day(120),
                "exercises": [BENCH, BENCH],
            }
        ],
        exercise_muscles=[{"exercise_name": BENCH, "muscle_group": "Chest"}],
    )


@pytest.mark.parametrize("query", OUTPUT_SPECS)
def test_output_schema_and_key_uniqueness(spark, tiny_dir, query):
    (schema_ddl, num_key_columns, expected_count), result_df = OUTPUT_SPECS[
        query
    ], query(spark, tiny_dir)
    assert (
        result_df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    )
    rows = collect_tuples(result_df)
    assert len(rows) == len({row[:num_key_columns] for row in rows}) == expected_count
