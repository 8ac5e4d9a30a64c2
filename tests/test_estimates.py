"""Validate approximate and iterative algorithms against exact results."""

import numpy as np
import pandas as pd
import pytest

from liftcast.insights.population import estimate_active_athletes
from liftcast.insights.segments import cluster_athletes
from liftcast.queries import insights, training
from liftcast.queries.features_sql import SESSION_FEATURES
from liftcast.queries.shared_sql import DATED_CTE, muscle_group
from liftcast.sources.tables import read_rules, read_table
from tests.compare import assert_same_rows, frame, run_sql_to_pandas, collect_tuples
from tests.rows import make_session

WEIGHTED_SESSIONS_SQL = (
    "FROM exercise_sessions WHERE exercise_name <> '' AND avg_weight_kg > 0"
)


def assert_ranks_hold(values, estimates, allowed):
    """Assert that ``estimates``, indexed by percentile, have a rank error of at most ``allowed``."""
    assert estimates.sort_index().is_monotonic_increasing
    for percentile, estimate in estimates.items():
        is_equal = np.isclose(values, estimate, rtol=1e-12, atol=1e-9)
        assert is_equal.any()
        assert ((values < estimate) & ~is_equal).mean() <= percentile / 100 + allowed
        assert ((values < estimate) | is_equal).mean() >= percentile / 100 - allowed


def test_feature_quantiles(spark, data_dir):
    features = run_sql_to_pandas(SESSION_FEATURES, data_dir)
    actual = frame(training.approx_feature_quantiles(spark, data_dir)).set_index(
        "percentile"
    )
    assert len(actual) == 15 * 7
    for (name, value_count, null_count), rows in actual.groupby(
        ["feature", "value_count", "null_count"]
    ):
        values = features[name].dropna().to_numpy(float)
        assert (value_count, null_count) == (len(values), len(features) - len(values))
        assert_ranks_hold(values, rows["estimate"], allowed=0.005)


def test_weight_percentiles(spark, large_data_dir):
    weights = run_sql_to_pandas(
        f"SELECT exercise_name, avg_weight_kg {WEIGHTED_SESSIONS_SQL}", large_data_dir
    ).groupby("exercise_name")
    actual = frame(insights.approx_weight_percentiles(spark, large_data_dir)).set_index(
        "percentile"
    )
    assert len(actual) == 4 * weights.ngroups
    for (name, session_count), rows in actual.groupby(["exercise_name", "sessions"]):
        values = weights.get_group(name)["avg_weight_kg"].to_numpy()
        assert session_count == len(values)
        assert_ranks_hold(values, rows["weight_kg"], allowed=0.01)


def test_distinct_counts(spark, large_data_dir):
    exact_sql = f"""
        WITH {DATED_CTE}
        SELECT period, segment, count(*) AS sessions, count(DISTINCT athlete_id) AS athletes,
               count(DISTINCT (athlete_id, workout_id)) AS workouts
        FROM dated, unnest([strftime(workout_date, '%Y-%m'), 'all']) p(period),
             unnest([coalesce(muscle_group, 'unmapped'), 'all']) s(segment)
        GROUP BY ALL"""
    results = run_sql_to_pandas(exact_sql, large_data_dir), frame(
        insights.approx_active_athletes(spark, large_data_dir)
    )
    expected, actual = (
        pdf.set_index(["period", "segment"]).sort_index() for pdf in results
    )
    assert actual["sessions"].equals(expected["sessions"])
    assert ((actual - expected).abs() <= np.maximum(2, 0.05 * expected)).all(axis=None)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_data_dir):
    sessions_df = read_table(spark, large_data_dir, "exercise_sessions")
    muscle_rules = read_rules(spark, large_data_dir)
    baseline_df = estimate_active_athletes(sessions_df, muscle_rules)
    actual_df = estimate_active_athletes(
        sessions_df.union(sessions_df).repartition(5), muscle_rules
    )
    assert_same_rows(
        actual_df, baseline_df.withColumn("sessions", 2 * baseline_df["sessions"])
    )


def test_athlete_profile_clustering_converges(spark, large_data_dir):
    muscle_sql = f"SELECT athlete_id, {muscle_group('s.exercise_name')} AS muscle FROM exercise_sessions s"
    mapped_sessions = run_sql_to_pandas(muscle_sql, large_data_dir).dropna()
    counts = pd.crosstab(mapped_sessions["athlete_id"], mapped_sessions["muscle"])
    actual = (
        frame(insights.athlete_segments(spark, large_data_dir))
        .set_index("athlete_id")
        .sort_index()
    )
    assert actual["mapped_sessions"].to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual["segment"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual["segment"]]
    )
    assert (distances.argmin(axis=1) == actual["segment"]).mean() >= 0.98
    assert (actual["distance"] ** 2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_share_one_segment(table, rules):
    sessions = [
        make_session(None, athlete_id=athlete_id) for athlete_id in (1, 2, 2)
    ] + [make_session(None, "Yoga", athlete_id=3)]
    assert collect_tuples(
        cluster_athletes(table("exercise_sessions", sessions), rules)
    ) == [(1, 1, 0, 0), (2, 2, 0, 0)]


def test_strength_scores_match_closed_form_ridge_solution(spark, large_data_dir):
    log_weight_sql = f"SELECT athlete_id, exercise_name, ln(avg(avg_weight_kg)) AS level {WEIGHTED_SESSIONS_SQL} GROUP BY ALL"
    pairs = run_sql_to_pandas(log_weight_sql, large_data_dir)
    athlete_dummies = pd.get_dummies(pairs["athlete_id"], dtype=float)
    design = np.hstack(
        [athlete_dummies, pd.get_dummies(pairs["exercise_name"], dtype=float)]
    )
    centered_levels = (pairs["level"] - pairs["level"].mean()).to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ centered_levels
    )
    athlete_ids, exercise_counts, scores = zip(
        *collect_tuples(insights.athlete_strength_scores(spark, large_data_dir))
    )
    assert dict(zip(athlete_ids, exercise_counts)) == athlete_dummies.sum().to_dict()
    assert scores == pytest.approx(np.exp(effects[: len(athlete_ids)]), rel=1e-8)
