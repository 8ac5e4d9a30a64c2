"""Tests for muscle group classification, the 16 session features and the feature publishing jobs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from liftcast.features.muscles import MuscleRules
from liftcast.features.sessions import (
    SESSIONS_PER_TASK_SETTING,
    compute_session_features,
)
from liftcast.operators.skew import MIN_BLOCK_ROWS_SETTING
from liftcast.plans import features as jobs
from liftcast.queries.features import refresh_features_after_merge
from liftcast.sources.tables import read_rules, table_path
from liftcast.sources.versions import get_feature_store
from tests import golden
from tests.compare import assert_same_rows, read_quarantined_rows, collect_tuples
from tests.rows import (
    BENCH,
    parse_utc,
    day,
    make_document,
    entry,
    make_fetched_workout,
    make_session,
    write_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "inline_limit", [1000, 0], ids=["as an expression", "as joins"]
)
def test_classifies_by_exact_name_then_keyword_priority(table, rules, inline_limit):
    expected = {
        "Bench Press (Barbell)": "Chest",
        "Leg Press (Machine)": "Legs",
        "Rear Delt Fly (Cable)": "Shoulders",
        "Close Grip Bench Press (Barbell)": "Triceps",
        "Russian Twist": "Core",
        "Cable Chest Crossover": "Chest",
        "SPIDER CURL": "Biceps",
        "Single Leg Press": "Shoulders",
        "Narrow Squat": "Back",
        "romanian deadlift (barbell)": "Back",
        "Farmer Carry": None,
        "": None,
        None: None,
    }
    sessions_df = table(
        "exercise_sessions", [make_session(day(0), name) for name in expected]
    )
    classified_df = replace(rules, inline_limit=inline_limit).classify(sessions_df)
    assert (
        dict(collect_tuples(classified_df, "exercise_name", "muscle_group")) == expected
    )


@pytest.mark.parametrize(
    "inline_limit", [1000, 0], ids=["as an expression", "as joins"]
)
def test_keywords_match_literally_in_unicode_and_long_names(table, inline_limit):
    keywords = [".*", "🏋", "a\nb", "é ", "q"]
    keyword_rows = [
        dict(priority=priority, keyword=keyword, muscle_group=keyword)
        for priority, keyword in enumerate(keywords)
    ]
    edge_case_rules = MuscleRules(
        table("exercise_muscles", []),
        table("muscle_keywords", keyword_rows),
        inline_limit,
    )
    expected = {
        "x.*": ".*",
        "🏃🏋🏃": "🏋",
        "A\nB": "a\nb",
        "CAFÉ Q": "é ",
        "é": None,
        "x" * 50_000 + "Q": "q",
    }
    classified_df = edge_case_rules.classify(
        table("exercise_sessions", [make_session(None, name) for name in expected])
    )
    assert (
        dict(collect_tuples(classified_df, "exercise_name", "muscle_group")) == expected
    )


@pytest.mark.parametrize(
    "is_hot", [False, True], ids=["ordinary account", "hot account"]
)
def test_features_match_golden_values(request, table, rules, is_hot):
    if is_hot:
        request.getfixturevalue("tiny_blocks")
    features_df = compute_session_features(
        table("exercise_sessions", golden.SESSIONS), rules
    )
    actual = [
        row[2:]
        for row in collect_tuples(
            features_df, "workout_id", "exercise_pos", *golden.CHECKED_FEATURES
        )
    ]
    assert actual == [pytest.approx(row) for row in golden.EXPECTED_FEATURES]


def test_features_match_for_joined_and_inlined_rules(table, rules):
    sessions_df = table("exercise_sessions", golden.SESSIONS)
    assert_same_rows(
        compute_session_features(sessions_df, replace(rules, inline_limit=0)),
        compute_session_features(sessions_df, rules),
    )


def test_features_ignore_future_sessions_other_athletes_and_row_order(table, rules):
    other_athlete_rows = [
        row | {"athlete_id": 2, "total_volume_kg": 7.0} for row in golden.SESSIONS
    ]
    extended_rows = [
        make_session(parse_utc("02-04 10:01")),
        make_session(parse_utc("02-05 10:00")),
        make_session(None),
        *other_athlete_rows,
        *golden.SESSIONS[::-1],
    ]
    features_df = compute_session_features(
        table("exercise_sessions", extended_rows).repartition(5), rules
    )
    actual_df = features_df.where(
        (F.col("athlete_id") == 1) & (F.col("start_time") <= parse_utc("02-04 10:00"))
    )
    assert_same_rows(
        actual_df,
        compute_session_features(table("exercise_sessions", golden.SESSIONS), rules),
    )


@pytest.mark.parametrize(
    ("athletes", "names"),
    [(200, 1), (1, 200), (1, 1)],
    ids=["ordinary accounts", "hot account", "hot history"],
)
def test_partition_count_scales_to_bound_partition_size(
    table, rules, setting, athletes, names
):
    rows = [
        make_session(day(n / 10), f"Curl {n % names}", n, athlete_id=n % athletes)
        for n in range(1000)
    ]
    sessions_df = table("exercise_sessions", rows)
    expected = compute_session_features(sessions_df, rules).toArrow()
    setting("spark.sql.shuffle.partitions", 2)
    setting(MIN_BLOCK_ROWS_SETTING, 20)
    setting(SESSIONS_PER_TASK_SETTING, 40)
    actual = (
        compute_session_features(sessions_df, rules)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert actual["task"].to_pandas().value_counts().max() <= 200
    assert_same_rows(actual.drop_columns("task"), expected)


def test_publish_reports_metrics_quarantines_rows_and_retains_snapshots(
    spark, rules, tmp_path
):
    sessions_path = write_rows(
        tmp_path / "sessions",
        "exercise_sessions",
        [*golden.SESSIONS, make_session(None)],
    )
    store_path = tmp_path / "store"
    previous_report, report = (
        jobs.publish_features(spark, sessions_path, store_path, rules).report
        for _ in range(2)
    )
    metrics = [
        "rows_written",
        "columns",
        "muscle_groups",
        "unmapped_rows",
        "undated_sessions",
    ]
    assert [report[name] for name in metrics] == [12, 32, 2, 2, 1]
    assert collect_tuples(
        read_quarantined_rows(spark, store_path, "undated_sessions"), "start_time"
    ) == [(None,)]
    assert [
        version.name for version in get_feature_store(spark, store_path).versions()
    ] == [report["version"], previous_report["version"]]
    assert_same_rows(
        jobs.export_features(spark, store_path, tmp_path / "csv").rows,
        get_feature_store(spark, store_path).read(),
    )


def test_publish_fails_when_session_table_is_missing(spark, rules, tmp_path):
    with pytest.raises(FileNotFoundError, match="exercise_sessions"):
        jobs.publish_features(spark, tmp_path / "absent", tmp_path / "store", rules)
    (tmp_path / "hollow" / "set_aside").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="exercise_sessions"):
        jobs.publish_features(spark, tmp_path / "hollow", tmp_path / "store", rules)
    assert not (tmp_path / "store").exists()


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    rules = read_rules(spark, awkward_dir)
    jobs.publish_features(
        spark, table_path(awkward_dir, "exercise_sessions"), tmp_path, rules
    )
    first_run, second_run = (
        jobs.refresh_features(
            spark, table_path(awkward_dir, "workouts"), tmp_path, rules
        )
        for _ in range(2)
    )
    assert_same_rows(second_run.rows, first_run.rows)
    assert len(list(get_feature_store(spark, tmp_path).versions())) == 3


def test_flagging_affected_athletes_avoids_partition_skew(spark, setting, tmp_path):
    sessions = [make_session(day(n), athlete_id=1 if n % 10 else 2) for n in range(400)]
    late_workout = make_fetched_workout(
        make_document("late", day(3.5), entry(BENCH, (50.0, 10))), day(400)
    )
    input_dir = write_tables(
        tmp_path, exercise_sessions=sessions, workouts=[late_workout, late_workout]
    )
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(MIN_BLOCK_ROWS_SETTING, 20)
    actual = (
        refresh_features_after_merge(spark, input_dir)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert actual.value_counts(["athlete_id", "touched"]).to_dict() == {
        (1, True): 361,
        (2, False): 40,
    }
    assert actual["task"].value_counts().max() <= 200
