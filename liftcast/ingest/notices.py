"""Matching of workout-created webhook notices to the documents they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from liftcast.functions.text import with_parsed_json
from liftcast.functions.times import hours_interval, parse_instant, seconds_between
from liftcast.ingest.documents import get_latest_documents, count_exercises
from liftcast.operators.joins import lookup_join
from liftcast.operators.ordered import OrderedGroups, over_following
from liftcast.schemas import WORKOUT_KEY, build_struct

# A fetch matches a notice if it falls within this window around the time the notice was received.
HOURS_BEFORE_NOTICE, HOURS_AFTER_NOTICE = 1, 24


def with_workout_id(notices: DataFrame) -> DataFrame:
    """Add ``workout_id``, which is null unless the payload is a JSON object with a string ``workoutId``."""
    raw_id = F.col("notice.workoutId")
    return (
        with_parsed_json(
            notices, "notice", "payload", build_struct(workoutId=VariantType())
        )
        .withColumn(
            "workout_id",
            F.when(F.schema_of_variant(raw_id) == "STRING", raw_id.cast("string")),
        )
        .drop("notice")
    )


def resolve_notices(notices: DataFrame, workouts: DataFrame) -> DataFrame:
    """Join each notice to a summary of its workout's latest document. ``status`` explains unmatched notices."""
    summaries = workouts.select(
        "athlete_id",
        "id",
        "title",
        "start_time",
        count_exercises().alias("exercise_count"),
        "fetched_at",
    )
    documents = get_latest_documents(summaries).withColumnRenamed("id", "workout_id")
    status = (
        F.when(F.col("workout_id").isNull(), "bad_payload")
        .when(F.col("fetched_at").isNull(), "not_found")
        .otherwise("found")
    )
    return lookup_join(with_workout_id(notices), documents, WORKOUT_KEY).select(
        "delivery_id",
        *WORKOUT_KEY,
        status.alias("status"),
        "title",
        parse_instant("start_time").alias("start_time"),
        "exercise_count",
        "fetched_at",
    )


def fetch_delays(notices: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the earliest matching fetch and its delay for each notice with a ``workout_id``.

    Notices and fetches are unioned into one timeline per workout to avoid a many-to-many join.
    """
    received_at = F.col("received_at")
    notice_events = notices.select("delivery_id", *WORKOUT_KEY, received_at).withColumn(
        "moment", received_at - hours_interval(HOURS_BEFORE_NOTICE)
    )
    fetch_events = fetches.select(
        *WORKOUT_KEY, "fetched_at", F.col("fetched_at").alias("moment")
    )
    timeline = notice_events.unionByName(fetch_events, allowMissingColumns=True)
    # On equal timestamps a notice precedes a fetch, because its null fetched_at sorts first.
    matched = OrderedGroups.of(timeline, WORKOUT_KEY, ["moment", "fetched_at"]).scan(
        answer=over_following(F.min, "fetched_at")
    )
    matched_fetch_time = F.when(
        F.col("answer") <= received_at + hours_interval(HOURS_AFTER_NOTICE),
        F.col("answer"),
    )
    return matched.rows.where(F.col("fetched_at").isNull()).select(
        "delivery_id",
        *WORKOUT_KEY,
        received_at,
        matched_fetch_time.alias("fetched_at"),
        seconds_between(received_at, matched_fetch_time).alias("delay_seconds"),
    )
