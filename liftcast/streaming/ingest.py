"""Streaming ingestion of webhook notifications and workout documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftcast.functions.columns import coalesce_to_empty_string, coalesce_to_empty_array
from liftcast.functions.numbers import round_exact, sum_kg, to_hundredths, to_kg
from liftcast.functions.times import parse_instant, utc_date
from liftcast.ingest.documents import (
    get_latest_documents,
    count_exercises,
    flatten,
    get_newer_documents,
    compute_unrounded_volume,
)
from liftcast.ingest.notices import fetch_delays, with_workout_id
from liftcast.operators.joins import semi_join, lookup_join
from liftcast.runtime import materialize, new_scratch_dir
from liftcast.schemas import (
    DAY_KEY,
    DOCUMENT_KEY,
    DOUBLE,
    INSTANT,
    LONG,
    TEXT,
    WORKOUT_KEY,
    build_struct,
)
from liftcast.sources.tables import read_input
from liftcast.sources.versions import VersionedTable, session_table
from liftcast.streaming.batches import for_each_batch, get_state_dir

FETCH_DELAYS_SCHEMA = build_struct(
    delivery_id=LONG,
    athlete_id=LONG,
    workout_id=TEXT,
    received_at=INSTANT,
    fetched_at=INSTANT,
    delay_seconds=DOUBLE,
)


def get_webhook_quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/set_aside", "notices")


def get_daily_volume_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, output, "daily_volume")


def get_fetch_delay_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, output, "fetch_delays")


def stream_webhook_ingest(
    notices: DataFrame, workouts: str, output: str, keep_running: bool = False
) -> StreamingQuery:
    """Look up the workout for each incoming notification, flatten it and upsert it into the session table.

    A stateful aggregation counts the deliveries of each notification. Invalid payloads and unknown IDs are quarantined
    once each, with their delivery count. The latest documents in ``workouts`` are bucketed on every start, so that a
    micro-batch reads only the buckets that its notifications need.
    """
    latest_documents = get_latest_documents(
        read_input(notices.sparkSession, workouts, "workouts")
    )
    lookup_table = VersionedTable(
        notices.sparkSession,
        new_scratch_dir(notices.sparkSession, "lookup"),
        "documents",
    )
    lookup_table.publish_bucketed(
        latest_documents.withColumn("workout_id", F.col("id")), WORKOUT_KEY
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        spark = batch_df.sparkSession
        batch_notices = materialize(batch_df)
        documents = materialize(
            batch_notices.join(lookup_table.read_near(batch_notices), WORKOUT_KEY)
        )
        reason = (
            F.when(F.isnotnull("workout_id"), "unknown workout")
            .otherwise("bad payload")
            .alias("reason")
        )
        unmatched_df = lookup_join(batch_notices, documents, WORKOUT_KEY, "left_anti")
        unmatched_df = unmatched_df.select(
            "athlete_id", "subject", "first_notice_at", "deliveries", reason
        )
        get_webhook_quarantine_table(spark, output).upsert(
            unmatched_df, ["athlete_id", "reason", "subject"], run_id
        )
        session_table(spark, output).upsert(
            flatten(documents, "first_notice_at"), WORKOUT_KEY, run_id, documents
        )

    subject = coalesce_to_empty_string(F.coalesce("workout_id", "payload")).alias(
        "subject"
    )
    agg_exprs = F.min("received_at").alias("first_notice_at"), F.count("*").alias(
        "deliveries"
    )
    delivery_counts = (
        with_workout_id(notices).groupBy(*WORKOUT_KEY, subject).agg(*agg_exprs)
    )
    return for_each_batch(
        delivery_counts,
        process_batch,
        get_state_dir(output, "webhook_ingest"),
        keep_running,
    )


def stream_daily_volume(
    documents: DataFrame, output: str, keep_running: bool = False
) -> StreamingQuery:
    """Incrementally update daily volume per athlete, retracting an edited or moved workout's previous contribution."""
    state_dir = get_state_dir(output, "daily_volume")

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        spark = batch_df.sparkSession
        incoming_df = materialize(batch_df)
        state_table = VersionedTable(spark, state_dir, "counted_workouts")
        daily_table = get_daily_volume_table(spark, output)
        newer_df = materialize(
            get_newer_documents(
                incoming_df, state_table.read_near(incoming_df, incoming_df.schema)
            )
        )
        changes = newer_df.select(
            "athlete_id",
            F.inline(
                F.array(
                    _apply_sign(F.col("share"), 1),
                    _apply_sign(F.col("before.share"), -1),
                )
            ),
        ).where(F.isnotnull("workout_date"))
        daily_table.update(
            changes,
            DAY_KEY,
            _merge_daily_totals,
            run_id,
            remove_if=F.col("workouts") == 0,
        )
        state_table.upsert(newer_df.drop("before"), DOCUMENT_KEY, run_id)

    contributions = documents.select(
        *DOCUMENT_KEY, "fetched_at", _daily_contribution().alias("share")
    )
    return for_each_batch(contributions, process_batch, state_dir, keep_running)


def stream_fetch_delays(
    notices: DataFrame, documents: DataFrame, output: str, keep_running: bool = False
) -> StreamingQuery:
    """Join notifications to fetched documents in either arrival order, keeping one row per notification.

    Each notification's row is written immediately and updated if a matching fetch arrives later.
    """
    state_dir = get_state_dir(output, "fetch_delays")
    notice_columns = ["delivery_id", *WORKOUT_KEY, "received_at"]
    fetch_key = [*WORKOUT_KEY, "fetched_at"]

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        spark = batch_df.sparkSession
        events = materialize(batch_df)
        fetch_table = VersionedTable(spark, state_dir, "fetches")
        delay_table = get_fetch_delay_table(spark, output)
        new_fetches = (
            events.where(F.isnotnull("fetched_at")).select(*fetch_key).distinct()
        )
        fetch_table.upsert(new_fetches, fetch_key, run_id, bucket_by=WORKOUT_KEY)

        affected_delays = semi_join(
            delay_table.read_near(new_fetches, FETCH_DELAYS_SCHEMA),
            new_fetches,
            WORKOUT_KEY,
        )
        new_notices = events.where(F.isnull("fetched_at")).select(*notice_columns)
        pending_notices = materialize(
            new_notices.union(affected_delays.select(*notice_columns))
        )
        matching_fetches = materialize(
            semi_join(
                fetch_table.read_near(pending_notices), pending_notices, WORKOUT_KEY
            )
        )
        delays = fetch_delays(pending_notices, matching_fetches)
        delay_table.upsert(
            delays, [*WORKOUT_KEY, "delivery_id"], run_id, bucket_by=WORKOUT_KEY
        )

    notice_events = (
        with_workout_id(notices)
        .where(F.isnotnull("workout_id"))
        .select(*notice_columns)
    )
    fetch_events = documents.withColumnRenamed("id", "workout_id").select(*fetch_key)
    return for_each_batch(
        notice_events.unionByName(fetch_events, allowMissingColumns=True),
        process_batch,
        state_dir,
        keep_running,
    )


def _merge_daily_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.union(changes)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("workouts").alias("workouts"),
            F.sum("sessions").alias("sessions"),
            sum_kg("volume_kg").alias("volume_kg"),
        )
    )


def _daily_contribution() -> Column:
    """Return a document's contribution to daily totals. The date is null without exercises or a valid start time."""
    exercise_volumes = F.transform(
        coalesce_to_empty_array("exercises"),
        lambda exercise: compute_unrounded_volume(exercise["sets"]),
    )
    hundredths = F.aggregate(
        exercise_volumes,
        F.lit(0.0),
        lambda acc, kg: acc + to_hundredths(round_exact(kg, 2)),
    )
    return F.struct(
        F.when(count_exercises() > 0, utc_date(parse_instant("start_time"))).alias(
            "workout_date"
        ),
        F.lit(1).cast("long").alias("workouts"),
        count_exercises().alias("sessions"),
        to_kg(hundredths).alias("volume_kg"),
    )


def _apply_sign(contribution: Column, sign: int) -> Column:
    signed_metrics = [
        (sign * contribution[name]).alias(name)
        for name in ("workouts", "sessions", "volume_kg")
    ]
    return F.struct(contribution["workout_date"].alias("workout_date"), *signed_metrics)
