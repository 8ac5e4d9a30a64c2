"""Transformations from nested workout documents (workout, exercises, sets) to flat tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import (
    coalesce_to_empty_string,
    coalesce_to_empty_array,
    coalesce_to_zero,
)
from liftcast.functions.numbers import round_exact
from liftcast.functions.times import parse_instant
from liftcast.operators.joins import semi_join, anti_join, lookup_join
from liftcast.operators.ordered import (
    OrderedGroups,
    over_preceding,
    top_n_per_group,
    over_following,
    so_far,
)
from liftcast.schemas import DOCUMENT_KEY, SESSIONS, WORKOUT_KEY


def sum_array(array: Column | str, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements of an array as a long. Returns 0 for a null array."""
    return F.aggregate(
        coalesce_to_empty_array(array),
        F.lit(0).cast("long"),
        lambda acc, item: acc + value_fn(item),
    )


def count_exercises(exercises: Column | str = "exercises") -> Column:
    return coalesce_to_zero(F.array_size(exercises)).cast("long")


def count_sets(exercises: Column | str = "exercises") -> Column:
    return sum_array(
        exercises, lambda exercise: coalesce_to_zero(F.array_size(exercise["sets"]))
    )


def normal_set(logged: Column) -> Column:
    """Normalize a set for the session table: null weight and reps default to 0, and a null RPE stays null."""
    return F.struct(
        coalesce_to_empty_string(logged["type"]).alias("set_type"),
        coalesce_to_zero(logged["weight_kg"]).alias("weight_kg"),
        coalesce_to_zero(logged["reps"]).alias("reps"),
        logged["rpe"].alias("rpe"),
    )


def compute_unrounded_volume(sets: Column | str) -> Column:
    """Sum weight times reps in set order, including warm-up sets."""
    return F.aggregate(
        coalesce_to_empty_array(sets),
        F.lit(0.0),
        lambda acc, logged: acc
        + coalesce_to_zero(logged["weight_kg"] * logged["reps"]),
    )


def get_latest_documents(workouts: DataFrame) -> DataFrame:
    """Deduplicate workouts, keeping the latest fetch of each."""
    return top_n_per_group(workouts, DOCUMENT_KEY, [F.desc("fetched_at")])


def get_newer_documents(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest incoming fetch of each workout that is new or more recent than its ``existing`` row.

    The existing row, if any, is added as the ``before`` column.
    """
    previous = semi_join(existing, incoming, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.struct("*").alias("before")
    )
    is_newer = F.isnull("before") | (F.col("fetched_at") > F.col("before.fetched_at"))
    return lookup_join(get_latest_documents(incoming), previous, DOCUMENT_KEY).where(
        is_newer
    )


def summarize_documents(workouts: DataFrame) -> DataFrame:
    """Summarize each document with its raw string fields, exercise and set counts, and maximum weight."""
    max_weights = F.transform(
        "exercises", lambda exercise: F.array_max(exercise["sets"]["weight_kg"])
    )
    return workouts.select(
        *DOCUMENT_KEY,
        "fetched_at",
        "title",
        "description",
        "start_time",
        "updated_at",
        F.array_size("exercises").cast("long").alias("exercise_count"),
        count_sets().alias("set_count"),
        F.array_max(max_weights).alias("max_weight_kg"),
    )


def flatten(workouts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one session row per exercise entry, with its totals and any ``passthrough_cols``. Does not shuffle."""
    headers = workouts.select(
        "athlete_id",
        F.col("id").alias("workout_id"),
        coalesce_to_empty_string("title").alias("workout_title"),
        parse_instant("start_time").alias("start_time"),
        parse_instant("end_time").alias("end_time"),
        "exercises",
        *passthrough_cols,
    )
    entries = headers.select(
        "*", F.posexplode("exercises").alias("exercise_pos", "entry")
    )
    sets = coalesce_to_empty_array("entry.sets")
    volume = F.col("volume")
    reps = F.col("total_reps")
    return (
        entries.withColumns(
            {
                "exercise_name": coalesce_to_empty_string("entry.title"),
                "exercise_template_id": coalesce_to_empty_string(
                    "entry.exercise_template_id"
                ),
                "superset_id": F.col("entry.superset_id"),
                "total_sets": F.array_size(sets).cast("long"),
                "total_reps": sum_array(
                    sets, lambda logged: coalesce_to_zero(logged["reps"])
                ),
                "volume": compute_unrounded_volume(sets),
                "set_details": F.to_json(
                    F.transform(sets, normal_set), {"ignoreNullFields": "false"}
                ),
            }
        )
        .withColumn("weight", F.when(reps > 0, volume / reps).otherwise(0.0))
        .withColumns(
            {
                "total_volume_kg": round_exact(volume, 2),
                "avg_weight_kg": round_exact(F.col("weight"), 2),
            }
        )
        .select(*SESSIONS.fieldNames(), *passthrough_cols)
    )


def explode_sets(workouts: DataFrame) -> DataFrame:
    """Explode each workout's latest document into one row per set, with the set's volume."""
    documents = get_latest_documents(workouts).select(
        "athlete_id",
        F.col("id").alias("workout_id"),
        parse_instant("start_time").alias("start_time"),
        "exercises",
    )
    sets = (
        documents.select("*", F.posexplode("exercises").alias("exercise_pos", "entry"))
        .select("*", F.posexplode("entry.sets").alias("set_pos", "logged"))
        .withColumn("logged", normal_set(F.col("logged")))
    )
    return sets.select(
        *WORKOUT_KEY,
        "exercise_pos",
        "set_pos",
        "start_time",
        coalesce_to_empty_string("entry.title").alias("exercise_name"),
        "logged.set_type",
        "logged.weight_kg",
        "logged.reps",
        (F.col("logged.weight_kg") * F.col("logged.reps")).alias("set_volume_kg"),
        "logged.rpe",
    )


def merge_into_sessions(sessions: DataFrame, workouts: DataFrame) -> DataFrame:
    """Upsert the latest documents into ``sessions``, replacing whole workouts. ``origin`` marks each row's source."""
    fetched_ids = workouts.select("athlete_id", F.col("id").alias("workout_id"))
    unchanged = anti_join(sessions, fetched_ids, WORKOUT_KEY).select(
        *SESSIONS.fieldNames()
    )
    fetched = flatten(get_latest_documents(workouts))
    return unchanged.withColumn("origin", F.lit("stored")).unionByName(
        fetched.withColumn("origin", F.lit("fetched"))
    )


def build_version_history(workouts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each workout, with validity intervals based on fetch time.

    A fetch starts a new version when its raw ``updated_at`` string differs from that of the previous fetch.
    """
    all_fetches = workouts.select(
        "athlete_id",
        F.col("id").alias("workout_id"),
        "fetched_at",
        "updated_at",
        "title",
        parse_instant("start_time").alias("start_time"),
        count_sets().alias("set_count"),
    )
    is_new_version = F.col("previous").isNull() | ~F.col(
        "previous.updated_at"
    ).eqNullSafe(F.col("updated_at"))
    fetches = (
        OrderedGroups.of(
            all_fetches.distinct(),
            WORKOUT_KEY,
            ["fetched_at"],
            derived_from=all_fetches,
        )
        .scan(previous=over_preceding(F.max, F.struct("fetched_at", "updated_at")))
        .scan(
            version_no=so_far(F.sum, is_new_version.cast("int")),
            valid_to=over_following(F.min, F.when(is_new_version, F.col("fetched_at"))),
        )
        .rows
    )
    return fetches.groupBy(
        *WORKOUT_KEY, F.col("version_no").cast("int").alias("version_no")
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.min("valid_to").alias("valid_to"),
        F.count("*").alias("fetches"),
        *[
            F.min_by(name, "fetched_at").alias(name)
            for name in ("title", "start_time", "set_count")
        ],
    )
