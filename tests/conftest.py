"""Shared fixtures: the Spark session, the data directories and a workspace with a trained model."""

import os

import pytest

from liftcast.features.muscles import MuscleRules
from liftcast.models.examples import Examples
from liftcast.models.registry import ModelRegistry
from liftcast.operators.joins import MAX_BROADCAST_BYTES_SETTING
from liftcast.operators.reports import records_to_df
from liftcast.operators.skew import MIN_BLOCK_ROWS_SETTING
from liftcast.queries.inputs import create_workspace_with_model
from liftcast.runtime import create_session_builder
from liftcast.sources.layers import BUCKET_ROWS_SETTING
from liftcast.sources.tables import TABLE_SCHEMAS
from liftcast.sources.versions import get_feature_store
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": False,
    }
    settings[BUCKET_ROWS_SETTING] = 500
    session = (
        create_session_builder("liftcast-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rules(spark):
    return MuscleRules.default(spark)


@pytest.fixture(scope="session")
def trained(spark, data_dir):
    """Return a workspace with the feature snapshot and model built from the sample data. Treat it as read-only."""
    return create_workspace_with_model(spark, data_dir)


@pytest.fixture(scope="session")
def model(spark, trained):
    return ModelRegistry(spark, trained.models).load()


@pytest.fixture(scope="session")
def snapshot(spark, trained):
    return get_feature_store(spark, trained.features).read()


@pytest.fixture(scope="session")
def examples(snapshot):
    return Examples.of(snapshot)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows, using the schema of the named input table."""
    return lambda name, rows: records_to_df(spark, rows, TABLE_SCHEMAS[name])


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(setting):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(MAX_BROADCAST_BYTES_SETTING, -1)


@pytest.fixture
def tiny_blocks(setting):
    """Lower the skew threshold so that keys with only a few rows are treated as hot keys."""
    setting(MIN_BLOCK_ROWS_SETTING, 2)
