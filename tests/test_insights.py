"""Boundary-case tests for the insight reports."""

from liftcast.insights.exercises import (
    resolve_exercise_aliases,
    compute_exercise_transitions,
)
from liftcast.insights.habits import find_overlapping_workouts, find_training_streaks
from liftcast.insights.progress import find_personal_records, find_weight_outliers
from tests.compare import collect_tuples
from tests.rows import day, make_session


def test_personal_records_skip_malformed_sets_and_keep_valid_ones(table):
    # Synthetic data with intentionally malformed sets.
    set_details = [
        '[7, "set", [], {"weight_kg": "heavy", "reps": 1}, {"weight_kg": 60, "reps": 5.0, "set_type": 3}]',
        '{"weight_kg": 900, "reps": 1}',
        '[{"weight_kg": 900, "reps": 1, "set_type": "warmup"}, {"weight_kg": 60, "reps": 9}]',
        '[{"weight_kg": 61.23456789012345, "reps": 2}, {"weight_kg": 61.23456789012345, "reps": 3}]',
    ]
    sessions_df = table(
        "exercise_sessions",
        [
            make_session(day(n), set_details=sets_json)
            for n, sets_json in enumerate(set_details)
        ],
    )
    actual = collect_tuples(
        find_personal_records(sessions_df), "weight_kg", "reps", "previous_record_kg"
    )
    assert actual == [(60, 5, None), (61.23456789012345, 3, 60)]


def test_exactly_twice_the_median_is_not_an_outlier(table):
    weights = [10.0, 10.0, 10.1, 10.2, 20.3, 20.31]
    sessions_df = table(
        "exercise_sessions",
        [
            make_session(day(n), avg_weight_kg=weight)
            for n, weight in enumerate(weights)
        ],
    )
    assert collect_tuples(
        find_weight_outliers(sessions_df),
        "avg_weight_kg",
        "median_weight_kg",
        "sessions",
    ) == [(20.31, 10.15, 6)]


def test_streak_ends_after_six_rest_days_but_not_five(table):
    sessions_df = table("exercise_sessions", [make_session(day(n)) for n in (0, 6, 13)])
    assert collect_tuples(
        find_training_streaks(sessions_df), "training_dates", "layoff_days"
    ) == [(1, 6), (2, None)]


def test_overlap_clusters_are_transitive_and_exclude_adjacent_intervals(table):
    intervals = {"long": (0, 5), "inside": (1, 2), "late": (4, 6), "touching": (6, 7)}
    sessions = [
        make_session(day(start), end_time=day(end), workout_id=name)
        for name, (start, end) in intervals.items()
    ]
    actual = collect_tuples(
        find_overlapping_workouts(table("exercise_sessions", sessions)),
        "workout_id",
        "cluster_size",
    )
    assert actual == [("inside", 3), ("late", 3), ("long", 3)]


def test_aliases_resolve_transitively_by_template_id_and_normalized_name(table):
    name_template_pairs = [
        ("Row", "a"),
        ("Pull", "a"),
        (" PULL", "b"),
        ("Tug", "b"),
        ("Tug", ""),
        ("Dip", ""),
        ("\tRow", None),
    ]
    sessions_df = table(
        "exercise_sessions",
        [
            make_session(None, name, exercise_template_id=template_id)
            for name, template_id in name_template_pairs
        ],
    )
    canonical_names = dict(
        collect_tuples(
            resolve_exercise_aliases(sessions_df), "exercise_name", "canonical_name"
        )
    )
    assert canonical_names == dict.fromkeys(["Row", "Pull", " PULL", "Tug"], "Tug") | {
        "Dip": "Dip",
        "\tRow": "\tRow",
    }


def test_transitions_count_consecutive_exercises_and_ignore_duplicates(table):
    names = ["Squat", None, "Lunge", "Squat", "Plank"]
    sessions = [
        make_session(day(0), name, workout_id="w", exercise_pos=position)
        for position, name in enumerate(names)
    ] * 2
    actual = collect_tuples(
        compute_exercise_transitions(table("exercise_sessions", sessions)),
        "exercise_name",
        "next_name",
        "moves",
        "share",
    )
    assert actual == [
        ("Lunge", "Squat", 1, 1),
        ("Squat", "Lunge", 1, 0.5),
        ("Squat", "Plank", 1, 0.5),
    ]
