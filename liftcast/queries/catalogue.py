"""Registry for running predefined queries by name."""

import inspect

from pyspark.sql import SparkSession

from liftcast.plans.outputs import JobResult, publish
from liftcast.queries import (
    features,
    ingest,
    insights,
    models,
    serving,
    streams,
    training,
)

QUERIES = {
    name: query
    for module in (ingest, features, training, models, serving, streams, insights)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> JobResult:
    """Run the named query on a directory of input tables and publish its result."""
    return publish(QUERIES[name](spark, data_dir), output, name)
