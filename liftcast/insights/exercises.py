"""Exercise reports: frequency, recency, transitions and name aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import get_dated_sessions, filter_named_sessions
from liftcast.features.muscles import count_sessions_by_name
from liftcast.functions.text import normalize_name
from liftcast.functions.times import utc_date
from liftcast.operators.components import connected_components
from liftcast.operators.joins import lookup_join
from liftcast.operators.ordered import OrderedGroups, top_n_per_group
from liftcast.runtime import materialize
from liftcast.schemas import HISTORY_KEY, SESSION_KEY, WORKOUT_KEY

DEFAULT_TOP_EXERCISES = 5


def top_exercises(sessions: DataFrame, top_n: int = DEFAULT_TOP_EXERCISES) -> DataFrame:
    """Return each athlete's ``top_n`` most frequent exercises."""
    order_by = [F.desc("sessions"), "exercise_name"]
    ranked = top_n_per_group(
        count_sessions_by_name(sessions, "athlete_id"),
        ["athlete_id"],
        order_by,
        top_n,
        place="place",
    )
    return ranked.select("athlete_id", "place", "exercise_name", "sessions")


def rank_exercises_by_recency(sessions: DataFrame) -> DataFrame:
    """Rank each athlete's exercises by ``recency``, most recently trained first."""
    dated = get_dated_sessions(sessions)
    latest = dated.groupBy(*HISTORY_KEY).agg(
        utc_date(F.max("start_time")).alias("last_trained"),
        (-F.unix_micros(F.max("start_time"))).alias("age"),
    )
    by_athlete = OrderedGroups.of(
        latest, ["athlete_id"], ["age", "exercise_name"], derived_from=dated
    )
    return by_athlete.numbered("recency").rows.select(
        *HISTORY_KEY, "last_trained", F.col("recency").cast("int")
    )


def compute_exercise_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions between consecutive exercises in a workout, to suggest exercises to request together.

    ``share`` is the fraction of transitions from ``exercise_name`` that lead to ``next_name``. Each entry is
    paired only with its predecessor, so the cost is linear in the input rather than quadratic in workout size.
    """
    entry = F.struct(
        "exercise_name", F.nullif(F.col("superset_id"), F.lit("")).alias("superset_id")
    )
    entries = filter_named_sessions(sessions).select(*SESSION_KEY, entry.alias("entry"))
    lagged = OrderedGroups.of(entries, WORKOUT_KEY, ["exercise_pos"]).look_back(
        "entry", 1, into="before"
    )
    previous = F.get("before", 0)
    current = F.col("entry")
    transitions = materialize(
        lagged.where(previous["exercise_name"] != current["exercise_name"])
        .groupBy(
            previous["exercise_name"].alias("exercise_name"),
            current["exercise_name"].alias("next_name"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.count_if(previous["superset_id"] == current["superset_id"]).alias(
                "in_superset"
            ),
        )
    )
    outgoing_totals = transitions.groupBy("exercise_name").agg(
        F.sum("moves").alias("departures")
    )
    share = F.col("moves") / F.col("departures")
    return lookup_join(transitions, outgoing_totals, ["exercise_name"]).select(
        *transitions.columns, share.alias("share")
    )


def resolve_exercise_aliases(sessions: DataFrame) -> DataFrame:
    """Map each exercise name to the most frequent name in its *family*, and add the family size.

    Names are linked if they share a template or differ only in case and surrounding spaces. A family is a
    connected component of the resulting graph.
    """
    usage_counts = materialize(
        count_sessions_by_name(
            filter_named_sessions(sessions), "exercise_template_id"
        ).withColumn("spelling", normalize_name("exercise_name"))
    )
    # Linking each spelling to its template's minimum spelling gives the same components as linking all pairs.
    with_template = usage_counts.where(F.col("exercise_template_id") != "")
    min_spellings = with_template.groupBy("exercise_template_id").agg(
        F.min("spelling").alias("lowest")
    )
    edges = lookup_join(with_template, min_spellings, ["exercise_template_id"]).select(
        "spelling", "lowest"
    )
    components = connected_components(edges).withColumnRenamed("node", "spelling")

    name_counts = usage_counts.groupBy("exercise_name", "spelling").agg(
        F.sum("sessions").alias("sessions")
    )
    members = lookup_join(name_counts, components, ["spelling"]).withColumn(
        "family", F.coalesce("root", "spelling")
    )
    families = members.groupBy("family").agg(
        F.min(F.struct(-F.col("sessions"), "exercise_name"))["exercise_name"].alias(
            "canonical_name"
        ),
        F.count("*").alias("family_size"),
    )
    return lookup_join(members, families, ["family"]).select(
        "exercise_name", "sessions", "canonical_name", "family_size"
    )
