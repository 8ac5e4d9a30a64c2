"""Scalability checks on Spark physical plans."""

import re

import pytest

from liftcast.ingest.documents import flatten
from liftcast.queries import features, ingest, inputs, insights, models, serving
from liftcast.sources.tables import read_table
from tests.compare import get_query_plan

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "SinglePartition",
    "EvalPython",
]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        ingest.workouts_by_id,
        ingest.export_changes,
        features.daily_workload,
        features.muscle_rule_usage,
        serving.next_session_features_as_of,
        serving.baseline_prescriptions,
        serving.batch_outcomes,
        serving.unknown_requests,
        serving.request_outcomes,
        models.smoothed_volume,
        insights.weight_outliers,
        insights.overlapping_workouts,
        insights.weekly_muscle_balance,
    ],
)
def test_plans_for_large_inputs_avoid_unscalable_operators(spark, data_dir, query):
    plan = get_query_plan(query(spark, data_dir))
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_all_features_share_one_shuffle(spark, data_dir):
    assert get_query_plan(inputs.features(spark, data_dir)).count("Exchange") == 1


def test_flatten_avoids_shuffle_and_prunes_description_column(spark, data_dir):
    plan = get_query_plan(flatten(read_table(spark, data_dir, "workouts")))
    assert "Exchange" not in plan and "description" not in plan


def test_rollups_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_query_plan(features.daily_workload(spark, data_dir))
    assert (
        "ReadSchema: struct<athlete_id:bigint,start_time:timestamp,total_volume_kg:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(start_time)]" in plan


def test_window_group_limit_truncates_histories_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_query_plan(serving.baseline_prescriptions(spark, data_dir)),
    )


def test_muscle_group_filter_does_not_duplicate_rule_evaluation(spark, data_dir):
    assert (
        get_query_plan(features.daily_muscle_volume(spark, data_dir)).count("lower(")
        == 1
    )
