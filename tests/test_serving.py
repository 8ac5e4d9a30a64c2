"""Tests for planned-session features, prescriptions and the jobs that serve prediction requests."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftcast.features.definitions import get_dated_sessions
from liftcast.features.sessions import compute_session_features
from liftcast.functions.numbers import round_exact
from liftcast.models.forest import PREDICTION
from liftcast.models.metrics import BASELINES
from liftcast.operators.joins import (
    DEFAULT_MAX_BROADCAST_BYTES,
    MAX_BROADCAST_BYTES_SETTING,
)
from liftcast.plans import prediction as jobs
from liftcast.queries import inputs, serving, serving_sql
from liftcast.runtime import materialize
from liftcast.schemas import FEATURES, HISTORY_KEY, REQUEST_ID_COLUMNS
from liftcast.serving.answers import (
    PRESCRIPTION_COLUMNS,
    predict_responses,
    with_prescription,
)
from liftcast.serving.audit import backtest_requests
from liftcast.serving.batches import ITEM_ID_COLUMNS
from liftcast.serving.features import ServingIndex, compute_features_as_of
from liftcast.serving.planning import forecast_ahead, forecast_recent
from liftcast.serving.requests import is_ok, with_planned_at
from liftcast.sources.tables import read_input, read_table, table_path
from liftcast.sources.versions import VersionNotFoundError, get_feature_store
from tests import golden
from tests.compare import (
    assert_same_rows,
    edit_distance,
    frame,
    get_query_plan,
    collect_dicts,
    run_sql,
    read_quarantined_rows,
    collect_tuples,
)
from tests.rows import BENCH, parse_utc, day, make_request, make_session, write_tables


@pytest.fixture
def golden_log(table, rules):
    return rules.classify(
        get_dated_sessions(table("exercise_sessions", golden.SESSIONS))
    )


@pytest.fixture(scope="module")
def answered(spark, data_dir, trained, tmp_path_factory):
    requests_path = table_path(data_dir, "prediction_requests")
    output_dir = tmp_path_factory.mktemp("answers")
    return jobs.predict_requests(
        spark, requests_path, trained.features, trained.models, output_dir
    ).rows


def test_planned_features_match_hand_computed_values(table, golden_log):
    calendar_features = (1910, 6260, 1, 3, 0, 9)
    null_features = (None,) * 12
    bench_features = (1910, 23 / 24, 1910, 4460 / 3, 1492, 110 / 3, *calendar_features)
    cases = [
        (BENCH, None, ("ok", None, *bench_features)),
        (BENCH, "2024-02-05T09:00:00+02:00", ("ok", None, *bench_features)),
        (
            golden.PULL_UP,
            None,
            ("ok", None, 0, 527 / 24, 0, 0, 0, 0, *calendar_features),
        ),
        (
            golden.CROSSOVER,
            None,
            (
                "missing_features",
                "volume_trend",
                1910,
                33.625,
                400,
                400,
                400,
                None,
                *calendar_features,
            ),
        ),
        (
            golden.CARRY,
            None,
            (
                "missing_features",
                "muscle_group",
                0,
                659 / 24,
                350,
                325,
                325,
                50,
                *calendar_features,
            ),
        ),
        (
            BENCH,
            "2024-01-10 10:00:00",
            (
                "ok",
                None,
                2850,
                -25,
                1910,
                4460 / 3,
                1492,
                110 / 3,
                3200,
                5400,
                1,
                3,
                2,
                10,
            ),
        ),
        ("Plank", None, ("no_history", None, *null_features)),
        (BENCH, "tomorrow", ("invalid", None, *null_features)),
        (None, None, ("invalid", None, *null_features)),
    ]
    requests = [
        make_request(n, name, parse_utc("02-05 09:00"), planned_time=time)
        for n, (name, time, _) in enumerate(cases)
    ]
    planned = ServingIndex.of(golden_log).features(
        with_planned_at(table("prediction_requests", requests))
    )
    actual = [
        row[1:]
        for row in collect_tuples(
            planned, "request_id", "status", "missing", *golden.CHECKED_FEATURES
        )
    ]
    assert actual == [pytest.approx(expected) for *_, expected in cases]


def test_backdated_request_features_exclude_future_sessions(table, golden_log):
    planned = compute_features_as_of(
        with_planned_at(table("prediction_requests", [make_request(1, BENCH, day(9))])),
        golden_log,
    )
    assert collect_tuples(planned, *golden.CHECKED_FEATURES) == [
        (2850, 1.5, 1200, 1450, 1450, -150, 3200, 5400, 1, 3, 2, 10)
    ]


def test_training_and_serving_derive_the_same_features(spark, awkward_dir):
    first_per_start_time = inputs.features(spark, awkward_dir).where(
        F.col("days_since_last_exercise") > 0
    )
    training_features = materialize(
        first_per_start_time.withColumnRenamed("start_time", "planned_at")
    )
    key_columns = [*HISTORY_KEY, "planned_at"]
    serving_features = compute_features_as_of(
        training_features.select(*key_columns),
        inputs.load_classified_sessions(spark, awkward_dir),
    )
    assert collect_tuples(serving_features, *key_columns, *FEATURES) == collect_tuples(
        training_features, *key_columns, *FEATURES
    )


def test_prescriptions_handle_rounding_and_zero_values(spark):
    cases = [
        ((1832.2, 4, 31), (1832.2, 59.1, 4, 7.8)),
        ((1450.0, 4, 29), (1450.0, 50.0, 4, 7.2)),
        ((0.0, 2, 18), (0.0, None, 2, 9.0)),
        ((0.04, 2, 18), (0.0, 0.0, 2, 9.0)),
        ((100.0, 1, 0), (100.0, None, 1, None)),
        ((-100.0, 0, 8), (-100.0, -12.5, 0, None)),
    ]
    schema = "place int, forecast double, prev_session_total_sets long, prev_session_total_reps long"
    planned = spark.createDataFrame(
        [(index, *values) for index, (values, _) in enumerate(cases)], schema
    ).withColumns(
        {
            "status": F.lit("ok"),
            "prev_session_start_time": F.lit(day(0)),
            "prev_session_volume": F.lit(1910.25),
        }
    )
    actual = collect_tuples(
        with_prescription(planned, "forecast"), "place", *PRESCRIPTION_COLUMNS
    )
    assert actual == [
        (index, *expected, "2024-01-01", 1910.2)
        for index, (_, expected) in enumerate(cases)
    ]


def test_every_request_gets_a_prediction_or_an_error(answered, model, data_dir):
    expected = run_sql(serving_sql.NEXT_SESSION_FEATURES, data_dir)
    assert_same_rows(
        answered.select(*REQUEST_ID_COLUMNS, "status"),
        expected.select([*REQUEST_ID_COLUMNS, "status"]),
    )
    expected_features = {
        row["request_id"]: {name: row[name] for name in FEATURES}
        for row in collect_dicts(expected)
    }
    for row in collect_dicts(answered):
        if row["status"] == "ok":
            assert (row["error"], row["model_version"]) == (None, model.version)
            assert row["features_used"] == pytest.approx(
                expected_features[row["request_id"]]
            )
        else:
            assert row["error"] and {
                row[name]
                for name in [*PRESCRIPTION_COLUMNS, "model_version", "features_used"]
            } == {None}


def test_responses_are_derived_from_unrounded_prediction(answered, model, data_dir):
    ok_responses = answered.where(is_ok())
    for row in collect_dicts(
        model.score(ok_responses.select(*PRESCRIPTION_COLUMNS, "features_used.*"))
    ):
        forecast = row[PREDICTION]
        reps = row["prev_session_total_reps"]
        assert row["predicted_volume_kg"] == round(forecast, 1)
        assert row["estimated_weight_kg"] == (
            round(forecast / reps, 1) if reps > 0 and forecast else None
        )
    history_columns = ["request_id", *PRESCRIPTION_COLUMNS[2:]]
    baseline = run_sql(serving_sql.BASELINE_PRESCRIPTIONS, data_dir)
    assert_same_rows(
        ok_responses.select(*history_columns), baseline.select(history_columns)
    )


def test_feature_contributions_sum_to_served_forecast(
    spark, answered, model, data_dir, trained, tmp_path
):
    requests_path = table_path(data_dir, "prediction_requests")
    contributions = frame(
        jobs.explain_requests(
            spark, requests_path, trained.features, trained.models, tmp_path
        ).rows
    )
    forecasts = frame(
        model.score(answered.where(is_ok()).select("request_id", "features_used.*"))
    )
    by_request = contributions.sort_values("place").groupby("request_id")
    totals = by_request["contribution_kg"].sum() + by_request["base_kg"].first()
    assert totals.to_dict() == pytest.approx(
        forecasts.set_index("request_id")[PREDICTION].to_dict()
    )
    assert set(by_request["feature"].agg(frozenset)) == {frozenset(FEATURES)}
    assert (
        by_request["contribution_kg"]
        .agg(lambda values: values.abs().is_monotonic_decreasing)
        .all()
    )
    assert (
        contributions.loc[contributions["place"] == 1, "feature"].mode()[0] in BASELINES
    )


def test_batches_match_single_requests_or_are_quarantined(
    spark, awkward_dir, trained, model, tmp_path
):
    features_dir = inputs.create_workspace_with_features(spark, awkward_dir).features
    batches_path = table_path(awkward_dir, "batch_requests")
    responses = jobs.predict_batches(
        spark, batches_path, features_dir, trained.models, tmp_path
    ).rows
    expected = {
        row["batch_id"]: row
        for row in collect_dicts(run_sql(serving_sql.BATCH_OUTCOMES, awkward_dir))
    }
    assert len({row["outcome"] for row in expected.values()}) == 6
    assert dict(responses.groupBy("batch_id").count().collect()) == {
        batch_id: row["answered"]
        for batch_id, row in expected.items()
        if row["answered"]
    }
    quarantined = collect_dicts(
        read_quarantined_rows(spark, tmp_path, "unanswered_batches")
    )
    assert {row["batch_id"] for row in quarantined} == {
        batch_id for batch_id, row in expected.items() if not row["answered"]
    }
    assert all(
        row["at_fault"] in row["reason"]
        for row in quarantined
        if row["outcome"] == "no_history"
    )
    assert all(
        "Missing features" in row["reason"]
        for row in quarantined
        if row["outcome"] == "all_skipped"
    )

    items = with_planned_at(read_input(spark, batches_path, "batch_requests")).select(
        "batch_id",
        "athlete_id",
        "planned_at",
        F.posexplode("exercises").alias("item_pos", "exercise_name"),
    )
    single_responses = predict_responses(
        ServingIndex.of(get_feature_store(spark, features_dir).read()).features(items),
        model,
        *ITEM_ID_COLUMNS,
    )
    assert_same_rows(
        responses,
        single_responses.join(responses, ["batch_id", "item_pos"], "left_semi").select(
            *responses.columns
        ),
    )


def test_recent_exercise_forecasts_match_equivalent_requests(
    spark, table, rules, model
):
    sessions = [
        make_session(day(n + 50 * occurrence), f"Curl {n}")
        for n in range(34)
        for occurrence in range(n == 33, 2)
    ]
    classified = rules.classify(
        get_dated_sessions(table("exercise_sessions", sessions))
    )
    forecasts = forecast_recent(classified, model, day(90))
    requests = table(
        "prediction_requests",
        [make_request(34 - n, f"Curl {n}", day(90)) for n in range(4, 34)],
    )
    planned = with_planned_at(requests).withColumn(
        "recency", F.col("request_id").cast("int")
    )
    assert_same_rows(
        forecasts,
        predict_responses(
            ServingIndex.of(classified).features(planned),
            model,
            *HISTORY_KEY,
            "recency",
        ),
    )
    assert Counter(collect_tuples(forecasts, "status")) == {
        ("ok",): 29,
        ("missing_features",): 1,
    }


def test_multi_step_forecast_treats_earlier_steps_as_logged_sessions(
    table, rules, golden_log, model
):
    forecasts = forecast_ahead(golden_log, model, parse_utc("02-05 09:00"))
    last_totals = {
        BENCH: dict(total_sets=4, total_reps=31),
        golden.PULL_UP: dict(total_sets=2, total_reps=18),
    }
    simulated_sessions = []
    for name, step, volume in collect_tuples(
        forecasts, "exercise_name", "step", "predicted_volume_kg"
    ):
        start = parse_utc("02-05 09:00") + timedelta(weeks=step - 1)
        totals = last_totals[name]
        simulated_sessions.append(
            make_session(
                start,
                name,
                volume,
                **totals,
                avg_weight_kg=volume / totals["total_reps"],
            )
        )
    assert len(simulated_sessions) == 2 * 4

    features = compute_session_features(
        table("exercise_sessions", golden.SESSIONS + simulated_sessions), rules
    )
    scored = model.score(
        features.where(F.col("start_time") >= parse_utc("02-05 09:00"))
    ).withColumns(
        {
            "planned_at": F.col("start_time"),
            "predicted_volume_kg": round_exact(F.col(PREDICTION), 2),
        }
    )
    assert_same_rows(
        forecasts.drop("step"), scored.select(*forecasts.drop("step").columns)
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_unknown_requests_match_brute_force_reference(
    spark, data_dir, awkward_dir, folder
):
    tables_dir = {"data_dir": data_dir, "awkward_dir": awkward_dir}[folder]
    logged_names = defaultdict(set)
    for athlete_id, name in collect_tuples(
        get_dated_sessions(inputs.sessions(spark, tables_dir)), *HISTORY_KEY
    ):
        logged_names[athlete_id].add(name)
    single_counts = Counter(
        collect_tuples(
            read_table(spark, tables_dir, "prediction_requests"), *HISTORY_KEY
        )
    )
    batches = collect_tuples(
        read_table(spark, tables_dir, "batch_requests"), "athlete_id", "exercises"
    )
    batch_counts = Counter(
        (athlete_id, name) for athlete_id, names in batches for name in names or []
    )

    expected = []
    for athlete_id, name in single_counts | batch_counts:
        if name is not None and name not in logged_names[athlete_id]:
            candidates = [
                other
                for other in logged_names[athlete_id]
                if other and abs(len(other) - len(name)) <= 3
            ]
            matches = [
                (distance, other)
                for other in candidates
                if (distance := edit_distance(name, other)) <= 3
            ]
            distance, nearest = min(matches, default=(None, None))
            request_counts = (
                single_counts[athlete_id, name],
                batch_counts[athlete_id, name],
            )
            expected.append(
                (
                    athlete_id,
                    name,
                    *request_counts,
                    bool(logged_names[athlete_id]),
                    nearest,
                    distance,
                )
            )
    assert collect_tuples(serving.unknown_requests(spark, tables_dir)) == sorted(
        expected
    )


def test_backtest_compares_each_request_with_next_session(table, golden_log, model):
    times = ["01-03 08:00", "01-10 08:00", "01-14 10:00", "01-15 08:00", "01-30 08:00"]
    requests = with_planned_at(
        table(
            "prediction_requests",
            [make_request(n, BENCH, parse_utc(time)) for n, time in enumerate(times)],
        )
    )
    forecasts = dict(
        collect_tuples(
            model.score(compute_features_as_of(requests, golden_log)),
            "request_id",
            PREDICTION,
        )
    )
    abs_errors = np.abs([forecasts[1] - 1800, forecasts[2] - 1800, forecasts[4] - 1910])
    weekly_metrics = backtest_requests(
        requests, golden_log, model, trained_through=day(0).date()
    )
    assert collect_tuples(
        weekly_metrics, "week_start", "answered", "followed", "mae", "baseline_mae"
    ) == [
        (day(7).date(), 2, 2, pytest.approx(abs_errors[:2].mean()), 350),
        (day(14).date(), 1, 0, None, None),
        (day(28).date(), 1, 1, pytest.approx(abs_errors[2]), 460),
    ]


def test_backtest_evaluates_each_session_once(spark, table, golden_log, model):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_evaluations(name):
        evaluation_count.add(1)
        return name

    requests = with_planned_at(
        table("prediction_requests", [make_request(1, BENCH, day(30))])
    )
    sessions = golden_log.withColumn(
        "exercise_name", count_evaluations("exercise_name")
    )
    assert collect_tuples(
        backtest_requests(requests, sessions, model, trained_through=day(0).date()),
        "answered",
    ) == [(1,)]
    assert evaluation_count.value == golden_log.count()


def test_pruning_calendar_to_lookback_window_preserves_features(table, rules):
    sessions = rules.classify(
        get_dated_sessions(
            table(
                "exercise_sessions", [make_session(day(n), volume=n) for n in range(70)]
            )
        )
    )
    requests = with_planned_at(
        table(
            "prediction_requests",
            [make_request(n, BENCH, day(n)) for n in (61, 62, 90)],
        )
    )
    actual = compute_features_as_of(requests, sessions, planned_after=day(60).date())
    assert collect_tuples(actual, "request_id", "workouts_last_28d") == [
        (61, 27),
        (62, 27),
        (90, 7),
    ]
    assert_same_rows(actual, compute_features_as_of(requests, sessions))


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_MAX_BROADCAST_BYTES, -1])
def test_both_sides_of_skew_report_share_one_calendar_shuffle(
    spark, data_dir, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(MAX_BROADCAST_BYTES_SETTING, broadcast_bytes)
    report = serving.serving_skew(spark, data_dir)
    report.collect()
    final_plan = get_query_plan(report).split("== Initial Plan ==")[0]
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(athlete_id#\w+, workout_date", final_plan
            )
        )
        == 1
    )


def test_skew_report_joins_duplicate_ids_and_excludes_null_keys(spark, tmp_path):
    sessions = [
        make_session(day(n), volume=100 * n, athlete_id=athlete_id)
        for n in (1, 2, 3)
        for athlete_id in (1, None)
    ]
    sessions += [make_session(None), make_session(day(1), None)]
    requests = [
        make_request(1, BENCH, day(2.5)),
        make_request(1, BENCH, day(4)),
        make_request(None, BENCH, day(4)),
    ]
    requests += [
        make_request(2, None, day(4)),
        make_request(3, BENCH, None),
        make_request(4, BENCH, day(4), athlete_id=None),
    ]
    muscles = [{"exercise_name": BENCH, "muscle_group": "chest"}]
    tables_dir = write_tables(
        tmp_path,
        exercise_sessions=sessions,
        prediction_requests=requests,
        exercise_muscles=muscles,
    )
    skews = {
        feature: metrics
        for feature, *metrics in collect_tuples(serving.serving_skew(spark, tables_dir))
    }
    assert skews["prev_session_volume"] == [4, 2, 50, 100] and skews[
        "rolling_7d_total_volume"
    ] == [4, 2, 250, 500]


def test_prediction_requires_model_and_feature_snapshot(
    spark, data_dir, trained, tmp_path
):
    requests_path = table_path(data_dir, "prediction_requests")
    with pytest.raises(VersionNotFoundError, match="model"):
        jobs.predict_requests(
            spark, requests_path, trained.features, tmp_path, tmp_path
        )
    with pytest.raises(VersionNotFoundError, match="features"):
        jobs.predict_requests(spark, requests_path, tmp_path, trained.models, tmp_path)
    assert not list(tmp_path.iterdir())
