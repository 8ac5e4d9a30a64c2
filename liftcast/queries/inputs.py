"""Shared query inputs: tables loaded from a data directory and scratch workspaces built from them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from liftcast.features.definitions import get_dated_sessions
from liftcast.features.sessions import compute_session_features
from liftcast.models.examples import Examples
from liftcast.plans.features import publish_features
from liftcast.plans.outputs import Workspace
from liftcast.plans.training import train_model
from liftcast.runtime import new_scratch_dir
from liftcast.serving.requests import with_planned_at
from liftcast.sources.tables import read_rules, read_table, table_path

# Fixed planning timestamp for queries that forecast without a request, so results do not depend on the current time.
PLANNED_AT = datetime(2025, 4, 1, 12, tzinfo=UTC)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exercise_sessions")


def load_classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rules(spark, data_dir).classify(
        get_dated_sessions(sessions(spark, data_dir))
    )


def load_planned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_planned_at(read_table(spark, data_dir, "prediction_requests"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_session_features(
        sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def load_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.of(features(spark, data_dir), stored=False)


def create_workspace_with_features(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace and run the feature job in it."""
    workspace = Workspace(new_scratch_dir(spark, "workspace"))
    publish_features(
        spark,
        table_path(data_dir, "exercise_sessions"),
        workspace.features,
        read_rules(spark, data_dir),
    )
    return workspace


def create_workspace_with_model(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a scratch workspace and run the feature and training jobs in it."""
    workspace = create_workspace_with_features(spark, data_dir)
    train_model(spark, workspace.features, workspace.models)
    return workspace
