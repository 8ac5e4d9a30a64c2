"""Readers for the input tables, which always use the declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from liftcast import schemas
from liftcast.features.muscles import MuscleRules
from liftcast.runtime import configure
from liftcast.sources.archive import RawArchive
from liftcast.sources.files import HadoopPath
from liftcast.sources.session_csv import get_session_csv_table
from liftcast.sources.versions import AppendLog, VersionedTable, session_table

TABLE_SCHEMAS = {
    "accounts": schemas.ACCOUNTS,
    "exercise_sessions": schemas.SESSIONS,
    "workouts": schemas.WORKOUTS,
    "workout_pages": schemas.PAGES,
    "session_files": schemas.SESSION_FILES,
    "workout_webhooks": schemas.WEBHOOKS,
    "prediction_requests": schemas.REQUESTS,
    "batch_requests": schemas.BATCH_REQUESTS,
    "exercise_muscles": schemas.EXACT_RULES,
    "muscle_keywords": schemas.KEYWORD_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return read_input(spark, table_path(data_dir, name), name)


def read_rules(spark: SparkSession, data_dir: str) -> MuscleRules:
    """Load the muscle rules from the exact-match and keyword rule tables in ``data_dir``."""
    return MuscleRules(
        read_table(spark, data_dir, "exercise_muscles"),
        read_table(spark, data_dir, "muscle_keywords"),
    )


def read_input(
    spark: SparkSession, location: str, name: str, version: str | None = None
) -> DataFrame:
    """Read table ``name`` from ``location``: the given or latest version of a published store, or plain Parquet."""
    schema = TABLE_SCHEMAS[name]
    for store in _get_candidate_stores(configure(spark), location, name):
        if store.exists():
            return store.read(version).select(*schema.fieldNames())
    if not HadoopPath(spark, location).holds_data():
        raise FileNotFoundError(f"No {name} table at {location}")
    return spark.read.schema(schema).parquet(str(location))


def _get_candidate_stores(
    spark: SparkSession, location: str, name: str
) -> list[VersionedTable | AppendLog]:
    """Return the stores that a job may have published table ``name`` to."""
    if name == "exercise_sessions":
        return [session_table(spark, location), get_session_csv_table(spark, location)]
    if name == "workouts":
        return [RawArchive(spark, location)]
    return [AppendLog(spark, location, name)]
