"""Test report queries on a small dataset against hand-calculated expected values."""

from datetime import date

import pytest
from pytest import approx

from liftcast.queries import features, ingest, insights, serving, training
from tests.compare import collect_tuples
from tests.rows import (
    BENCH,
    day,
    make_document,
    entry,
    make_fetched_workout,
    make_webhook,
    page,
    make_request,
    make_session,
    write_tables,
)

ROW = "Narrow Row"


def day_as_date(number):
    return day(number).date()


def day_as_naive_datetime(number):
    return day(number).replace(tzinfo=None)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the test tables and collects selected columns (all by default)."""
    bench_sessions = [
        make_session(day(number), BENCH, volume)
        for number, volume in [(0, 100), (1, 200), (2, 300), (7, 600)]
    ]
    sessions = [
        *bench_sessions,
        make_session(day(40), BENCH, 400),
        make_session(day(1.25), ROW, 50),
        make_session(day(2.25), "Yoga", 0),
    ]
    sessions += [make_session(None, BENCH), make_session(None, None, athlete_id=2)]

    light_entry = entry(BENCH, (10, 5))
    heavy_entry = entry(BENCH, (20, 5), (None, 3))
    cardio_sets = [
        dict(distance_meters=1000, duration_seconds=400),
        dict(distance_meters=-5, duration_seconds=60, rpe=11),
    ]
    workouts = [
        make_fetched_workout(
            make_document(
                "a",
                day(0),
                light_entry,
                updated_at="first",
                end_time=day(0).isoformat(),
            ),
            day(1),
        ),
        make_fetched_workout(
            make_document(
                "a",
                day(0),
                light_entry,
                updated_at="first",
                end_time=day(-1).isoformat(),
            ),
            day(2),
        ),
        make_fetched_workout(
            make_document(
                "a",
                day(3),
                heavy_entry,
                {"title": "Run", "sets": cardio_sets},
                updated_at="second",
            ),
            day(4),
        ),
        make_fetched_workout(make_document("b", day(0), start_time="soon"), day(5)),
    ]
    pages = [
        page(
            day(10),
            1,
            1,
            make_document("a", day(0), light_entry),
            make_document("b", day(1), light_entry),
        ),
        page(
            day(11),
            1,
            2,
            make_document("a", day(0), heavy_entry, updated_at="later"),
            make_document("c", day(2)),
        ),
        page(day(11), 2, 2, make_document("c", day(2))),
        page(day(12), 1, 3, make_document("d", day(3))),
        page(day(12), 2, 3, http_status=429),
    ]
    keyword_rules = [
        (1, "row", "Back"),
        (2, "narrow", "Triceps"),
        (3, "press", "Shoulders"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        exercise_sessions=sessions,
        workouts=workouts,
        workout_pages=pages,
        workout_webhooks=[
            make_webhook(1, "a", day(0)),
            make_webhook(2, "A", day(0)),
            make_webhook(3, "a", day(0), payload="["),
        ],
        prediction_requests=[
            make_request(1, BENCH, day(41)),
            make_request(2, BENCH, day(8)),
            make_request(3, ROW.lower(), day(41)),
        ],
        exercise_muscles=[{"exercise_name": BENCH, "muscle_group": "Chest"}],
        muscle_keywords=[
            dict(zip(("priority", "keyword", "muscle_group"), rule))
            for rule in keyword_rules
        ],
    )
    return lambda query, *columns, where="true": collect_tuples(
        query(spark, data_dir).where(where), *columns
    )


def test_export_completeness(run):
    assert run(ingest.export_completeness) == [
        (1, day_as_naive_datetime(10), 1, 1, 0, None, True, 2, 2, False),
        (1, day_as_naive_datetime(11), 2, 2, 0, None, True, 3, 2, True),
        (1, day_as_naive_datetime(12), 3, 1, 1, 2, False, 1, 1, False),
    ]


def test_export_changes(run):
    assert run(ingest.export_changes) == [
        (1, day_as_naive_datetime(10), "a", "added", None, None, 1),
        (1, day_as_naive_datetime(10), "b", "added", None, None, 1),
        (1, day_as_naive_datetime(11), "a", "edited", day_as_naive_datetime(10), 1, 2),
        (
            1,
            day_as_naive_datetime(11),
            "b",
            "deleted",
            day_as_naive_datetime(10),
            1,
            None,
        ),
        (
            1,
            day_as_naive_datetime(11),
            "c",
            "added",
            day_as_naive_datetime(10),
            None,
            0,
        ),
    ]


def test_validate_workouts(run):
    assert run(ingest.validate_workouts, "fetched_at", "rule_name", "violations") == [
        (day_as_naive_datetime(2), "end_before_start", 1),
        *[
            (day_as_naive_datetime(4), rule, 1)
            for rule in ("bad_end", "negative_value", "rpe_out_of_range")
        ],
        *[
            (day_as_naive_datetime(5), rule, 1)
            for rule in ("bad_end", "bad_start", "no_exercises")
        ],
    ]


def test_ingest_stats(run):
    assert run(ingest.ingest_stats) == [
        (1, 4, 2, 1, 1, 4, 2, day_as_naive_datetime(0), day_as_naive_datetime(3))
    ]


def test_workouts_by_id(run):
    assert run(ingest.workouts_by_id) == [
        (
            1,
            1,
            "a",
            "found",
            "Workout",
            day_as_naive_datetime(3),
            2,
            day_as_naive_datetime(4),
        ),
        (2, 1, "A", "not_found", None, None, None, None),
        (3, 1, None, "bad_payload", None, None, None, None),
    ]


def test_workout_version_history(run):
    assert run(ingest.workout_version_history) == [
        (
            1,
            "a",
            1,
            day_as_naive_datetime(1),
            day_as_naive_datetime(4),
            2,
            "Workout",
            day_as_naive_datetime(0),
            1,
        ),
        (
            1,
            "a",
            2,
            day_as_naive_datetime(4),
            None,
            1,
            "Workout",
            day_as_naive_datetime(3),
            4,
        ),
        (1, "b", 1, day_as_naive_datetime(5), None, 1, "Workout", None, 0),
    ]


def test_set_log(run):
    assert run(
        ingest.set_log,
        "exercise_pos",
        "set_pos",
        "set_type",
        "weight_kg",
        "reps",
        "set_volume_kg",
        "rpe",
    ) == [
        (0, 0, "normal", 20, 5, 100, None),
        (0, 1, "normal", 0, 3, 0, None),
        (1, 0, "", 0, 0, 0, None),
        (1, 1, "", 0, 0, 0, 11),
    ]


def test_cardio_totals(run):
    assert run(insights.cardio_totals) == [
        (1, date(2024, 1, 1), "Run", 2, 1000, 460, 2.5)
    ]


def test_muscle_rule_usage(run):
    assert run(features.muscle_rule_usage) == [
        (1, "row", "Back", 1, 1, 1, 0, None),
        (2, "narrow", "Triceps", 1, 0, 0, 1, 1),
        (3, "press", "Shoulders", 1, 0, 0, 1, None),
    ]


def test_daily_workload(run):
    assert run(features.daily_workload) == [
        (1, day_as_date(0), 1, 100, 0, 0, 0, 0, None),
        (1, day_as_date(1), 2, 250, 100, 100, 1, 1, approx(4.5)),
        (1, day_as_date(2), 2, 300, 350, 350, 2, 2, approx(4.5)),
        (1, day_as_date(7), 1, 600, 550, 650, 2, 3, approx(4.5 * 550 / 650)),
        (1, day_as_date(40), 1, 400, 0, 0, 0, 0, None),
    ]


def test_daily_muscle_volume(run):
    assert run(features.daily_muscle_volume) == [
        (1, day_as_date(0), "Chest", 1, 100, 0),
        (1, day_as_date(1), "Back", 1, 50, 0),
        (1, day_as_date(1), "Chest", 1, 200, 100),
        (1, day_as_date(2), "Chest", 1, 300, 300),
        (1, day_as_date(7), "Chest", 1, 600, 500),
        (1, day_as_date(40), "Chest", 1, 400, 0),
    ]


def test_feature_coverage(run):
    assert run(features.feature_coverage) == [
        (1, 7, 1, 2, 1, 3, 4, 3),
        (2, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_chronological_preview(run):
    assert run(features.chronological_preview, where="place IN (1, 3, 6)") == [
        (1, 1, BENCH, day_as_naive_datetime(0), 100, 0, None, None, None, 0, 0),
        (1, 3, ROW, day_as_naive_datetime(1.25), 50, 0, None, None, None, 100, 1),
        (1, 6, BENCH, day_as_naive_datetime(7), 600, 500, 5, 300, 200, 550, 2),
    ]


def test_split_summary(run):
    assert run(training.split_summary) == [
        ("test", 1, 1, 1, day_as_date(40), day_as_date(40), True),
        ("train", 2, 1, 2, day_as_date(2), day_as_date(7), False),
    ]


def test_feature_drift(run):
    feature_filter = (
        "feature IN ('hour_of_day', 'prev_session_volume', 'total_volume_kg')"
    )
    assert run(training.feature_drift, where=feature_filter) == [
        ("hour_of_day", 10, 10, 0, 0, 0),
        ("prev_session_volume", 250, 600, 50, 0, 1),
        ("total_volume_kg", 450, 400, 150, 0, 0.5),
    ]


def test_feature_correlations(run):
    correlations = {
        (feature_a, feature_b): stats
        for feature_a, feature_b, *stats in run(training.feature_correlations)
    }
    assert len(correlations) == 105 and correlations[
        "hour_of_day", "total_volume_kg"
    ] == [2, None]
    assert correlations["prev_session_volume", "total_volume_kg"] == [2, approx(1)]


def test_serving_skew(run):
    skew_by_feature = {feature: stats for feature, *stats in run(serving.serving_skew)}
    assert skew_by_feature["prev_session_volume"] == [
        2,
        1,
        100,
        200,
    ] and skew_by_feature["rolling_7d_total_volume"] == [2, 0, 0, 0]
    assert skew_by_feature["days_since_last_exercise"] == [2, 1, 16.5, 33]


def test_requested_exercise_history(run):
    history = run(
        serving.requested_exercise_history,
        "exercise_name",
        "session_no",
        "total_volume_kg",
        "is_last",
    )
    assert history == [
        (BENCH, session_no, volume_kg, session_no == 5)
        for session_no, volume_kg in enumerate([100, 200, 300, 600, 400], start=1)
    ]


def test_top_exercises(run):
    assert run(insights.top_exercises) == [
        (1, 1, BENCH, 6),
        (1, 2, ROW, 1),
        (1, 3, "Yoga", 1),
        (2, 1, "", 1),
    ]


def test_approx_frequent_exercises(run):
    assert run(insights.approx_frequent_exercises) == [
        ("", 1, 9),
        (BENCH, 6, 9),
        (ROW, 1, 9),
        ("Yoga", 1, 9),
    ]


def test_progress_trends(run):
    assert run(insights.progress_trends)[:2] == [
        (
            1,
            BENCH,
            5,
            day_as_date(0),
            day_as_date(40),
            approx(7 * 5000 / 1154),
            600,
            day_as_date(7),
            1,
        ),
        (1, ROW, 1, day_as_date(1), day_as_date(1), None, 50, day_as_date(1), 0),
    ]


def test_weekly_muscle_balance(run):
    assert run(insights.weekly_muscle_balance, where="muscle_group < 'S'") == [
        (1, day_as_date(0), "Back", 2, 50, 0.25, 50),
        (1, day_as_date(0), "Chest", 6, 600, 0.75, 600),
        (1, day_as_date(7), "Back", 0, 0, 0, -50),
        (1, day_as_date(7), "Chest", 2, 600, 1, 0),
        (1, day_as_date(35), "Back", 0, 0, 0, 0),
        (1, day_as_date(35), "Chest", 2, 400, 1, 400),
    ]
