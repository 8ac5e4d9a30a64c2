"""Backfill point-in-time features for every archived export so that past runs can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftcast.features.definitions import has_all_features
from liftcast.features.muscles import MuscleRules
from liftcast.features.sessions import (
    DEFAULT_SESSIONS_PER_TASK,
    compute_session_features,
)
from liftcast.functions.columns import content_digest, alias_columns, coalesce_to_zero
from liftcast.functions.numbers import round_exact
from liftcast.ingest.documents import flatten
from liftcast.ingest.exports import (
    audit_exports,
    incomplete_exports,
    summarize_pages,
    extract_export_workouts,
)
from liftcast.operators.joins import broadcast_if_small, lookup_join
from liftcast.operators.ordered import OrderedGroups, over_preceding, over_following
from liftcast.operators.reports import records_to_df
from liftcast.plans.outputs import JobResult, publish, set_aside
from liftcast.runtime import materialize, get_shuffle_partitions, estimate_task_count
from liftcast.schemas import (
    CATEGORICAL_FEATURES,
    EXPORT_KEY,
    INSTANT,
    LONG,
    SESSION_KEY,
    VARIABLES,
    WORKOUT_KEY,
    build_struct,
)
from liftcast.sources.tables import read_input
from liftcast.sources.versions import VersionedTable

_COMPARISON_DECIMALS = 6
_EXPORT_SCHEMA = build_struct(athlete_id=LONG, exported_at=INSTANT)


def feature_history(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of feature rows for all exports, tagged with ``exported_at`` and bucketed by export."""
    return VersionedTable(spark, output, "feature_history")


def features_as_of_export(
    spark: SparkSession, output: str, athlete_id: int, exported_at: datetime
) -> DataFrame:
    """Return one athlete's feature rows as of the given export."""
    export_key_df = records_to_df(
        spark, [{"athlete_id": athlete_id, "exported_at": exported_at}], _EXPORT_SCHEMA
    )
    return (
        feature_history(spark, output)
        .read_near(export_key_df)
        .join(F.broadcast(export_key_df), EXPORT_KEY, "left_semi")
    )


def backfill_features(
    spark: SparkSession, pages: str, output: str, rules: MuscleRules
) -> JobResult:
    """Compute features for each usable export from its own documents and count the changes between exports.

    Incomplete exports are quarantined with a reason. The job is idempotent: resuming or rerunning it with the same
    pages and rules does not publish duplicate versions.
    """
    pages_df = read_input(spark, pages, "workout_pages")
    run_id = f"{pages_df.agg(content_digest(pages_df.columns)).first()[0]} with {rules.digest()}"
    audit_df = materialize(audit_exports(materialize(summarize_pages(pages_df))))
    incomplete_count = set_aside(
        incomplete_exports(audit_df), output, "incomplete_exports", run_id
    )

    usable_df = audit_df.where("usable").select(*EXPORT_KEY, "expected_pages")
    ordered_exports = OrderedGroups.of(usable_df, ["athlete_id"], ["exported_at"]).scan(
        previous_exported_at=over_preceding(F.max, "exported_at"),
        next_exported_at=over_following(F.min, "exported_at"),
    )
    exports_df = materialize(
        ordered_exports.rows.withColumn("export_id", F.monotonically_increasing_id())
    )
    history_table = feature_history(spark, output)
    version = history_table.version_of_run(run_id) or history_table.publish_bucketed(
        _features_per_export(pages_df, exports_df, rules), EXPORT_KEY, run_id
    )
    row_count = sum(layer["rows"] for layer in version.facts["layers"])
    changes_df = _summarize_changes(
        _session_states(history_table.read(version.name), row_count), exports_df
    )
    return publish(
        changes_df,
        output,
        "feature_changes",
        run_id,
        history=version.name,
        incomplete_exports=incomplete_count,
    )


def _features_per_export(
    pages: DataFrame, exports_df: DataFrame, rules: MuscleRules
) -> DataFrame:
    """Compute features for all exports at once, using ``export_id`` as a surrogate athlete ID.

    Features are independent across athletes, so this keeps the exports isolated from each other.
    """
    export_ids_df = broadcast_if_small(exports_df.select(*EXPORT_KEY, "export_id"))
    documents_df = extract_export_workouts(pages, exports_df).withColumnRenamed(
        "fetched_at", "exported_at"
    )
    documents_df = lookup_join(documents_df, export_ids_df, EXPORT_KEY).withColumn(
        "athlete_id", F.col("export_id")
    )
    features_df = compute_session_features(materialize(flatten(documents_df)), rules)
    keyed_df = lookup_join(
        features_df.withColumnRenamed("athlete_id", "export_id"),
        export_ids_df,
        ["export_id"],
    )
    return keyed_df.select(*features_df.columns, "exported_at")


def _summarize_changes(states_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Count the sessions added, removed and restated by each export.

    A session is ``kept`` if it also appears in the previous export. Any other session in either export counts as
    added or removed.
    """
    is_kept = F.col("last_exported_at") == F.col("previous_exported_at")
    aggregations = {
        name: F.sum(name) for name in ("feature_rows", "complete_rows", "sessions")
    }
    aggregations |= {
        "kept": F.sum(F.when(is_kept, F.col("sessions"))),
        "restated": F.sum(F.when(is_kept, F.col("changed"))),
    }
    joined_df = exports_df.join(_count_sessions(states_df), EXPORT_KEY, "left")
    counts_df = joined_df.groupBy(
        *EXPORT_KEY, "previous_exported_at", "next_exported_at"
    ).agg(*alias_columns(aggregations))
    counts_df = materialize(counts_df.fillna(0))
    previous_counts_df = counts_df.select(
        "athlete_id",
        F.col("next_exported_at").alias("exported_at"),
        F.col("sessions").alias("sessions_before"),
    )
    return counts_df.join(previous_counts_df, EXPORT_KEY, "left").select(
        *EXPORT_KEY,
        "previous_exported_at",
        "feature_rows",
        "complete_rows",
        (F.col("sessions") - F.col("kept")).alias("added"),
        (coalesce_to_zero("sessions_before") - F.col("kept")).alias("removed"),
        "restated",
    )


def _session_states(history: DataFrame, rows: int) -> DataFrame:
    """Compute a ``state`` digest per session and export, with one shuffle that co-locates each workout's exports.

    Only a hash of the compared values is shuffled, so tasks are sized by row count (``rows``) rather than bytes.
    A workout with a null ID cannot be matched across exports, so its rows are also partitioned by export.
    """
    spark = history.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark),
        estimate_task_count(spark, rows, DEFAULT_SESSIONS_PER_TASK),
    )
    compared_columns = [*CATEGORICAL_FEATURES, *VARIABLES]
    rounded_columns = {
        name: round_exact(F.col(name).cast("double"), _COMPARISON_DECIMALS)
        for name in VARIABLES
    }
    hashed_df = history.withColumns(rounded_columns).select(
        *SESSION_KEY,
        "exported_at",
        F.when(F.isnull("workout_id"), F.col("exported_at")).alias("only_in"),
        F.xxhash64(*compared_columns, *map(F.isnull, compared_columns)).alias("values"),
        has_all_features().alias("complete"),
    )
    return (
        hashed_df.repartition(num_partitions, *WORKOUT_KEY, "only_in")
        .groupBy(*SESSION_KEY, "only_in", "exported_at")
        .agg(
            content_digest(["values"]).alias("state"),
            F.count("*").alias("feature_rows"),
            F.count_if("complete").alias("complete_rows"),
        )
    )


def _count_sessions(states_df: DataFrame) -> DataFrame:
    """Count each export's total and changed sessions, grouped by the last earlier export that contained them."""
    session_window = Window.partitionBy(*SESSION_KEY, "only_in").orderBy("exported_at")
    lag_columns = {
        "last_exported_at": F.lag("exported_at").over(session_window),
        "last_state": F.lag("state").over(session_window),
    }
    aggregations = {name: F.sum(name) for name in ("feature_rows", "complete_rows")}
    aggregations |= {
        "sessions": F.count("*"),
        "changed": F.count_if(F.col("state") != F.col("last_state")),
    }
    return (
        states_df.withColumns(lag_columns)
        .groupBy(*EXPORT_KEY, "last_exported_at")
        .agg(*alias_columns(aggregations))
    )
