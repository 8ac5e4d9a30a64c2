"""Progress reports per athlete and exercise: personal records, long-term trends and weight outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from liftcast.features.definitions import (
    get_dated_sessions,
    filter_named_sessions,
    filter_weighted_sessions,
)
from liftcast.functions.columns import coalesce_to_zero
from liftcast.functions.numbers import snap_to_zero, to_hundredths, to_kg
from liftcast.functions.text import with_parsed_json
from liftcast.functions.times import DAYS_PER_WEEK
from liftcast.operators.joins import lookup_join
from liftcast.operators.ordered import OrderedGroups, over_preceding, over_group
from liftcast.schemas import (
    DOUBLE,
    HISTORY_KEY,
    HISTORY_ORDER,
    SESSION_KEY,
    TEXT,
    build_struct,
)

OUTLIER_MIN_SESSIONS = 5
OUTLIER_FACTOR = 2
# Parse sets as variants so each is cast separately and one malformed set does not invalidate the others.
_SET_DETAILS_SCHEMA = ArrayType(VariantType())


def find_personal_records(sessions: DataFrame) -> DataFrame:
    """Return the sessions whose heaviest working set exceeds the athlete's previous best for that exercise."""

    def is_working_set(logged_set: Column) -> Column:
        return (
            (logged_set["weight_kg"] > 0)
            & (logged_set["reps"] > 0)
            & ~logged_set["set_type"].eqNullSafe("warmup")
        )

    typed_sets = F.col("sets").try_cast(
        ArrayType(build_struct(set_type=TEXT, weight_kg=DOUBLE, reps=DOUBLE))
    )
    working_sets = F.transform(
        F.filter(typed_sets, is_working_set),
        lambda logged_set: logged_set.dropFields("set_type"),
    )
    dated = get_dated_sessions(filter_named_sessions(sessions))
    best_sets = with_parsed_json(
        dated, "sets", "set_details", _SET_DETAILS_SCHEMA
    ).select(*HISTORY_KEY, *HISTORY_ORDER, F.inline(F.array(F.array_max(working_sets))))
    histories = OrderedGroups.of(
        best_sets.where(F.isnotnull("weight_kg")), HISTORY_KEY, HISTORY_ORDER, dated
    )
    return (
        histories.scan(previous_record_kg=over_preceding(F.max, "weight_kg"))
        .rows.where(F.col("weight_kg") > coalesce_to_zero("previous_record_kg"))
        .withColumn("reps", F.col("reps").try_cast("int"))
        .select(
            *SESSION_KEY,
            "exercise_name",
            "start_time",
            "weight_kg",
            "reps",
            "previous_record_kg"
        )
    )


def compute_progress_trends(sessions: DataFrame) -> DataFrame:
    """Compute the least-squares volume slope, peak volume and sessions since the peak per athlete and exercise.

    Sessions are pre-aggregated by date, which bounds each window partition to one row per day.
    """
    daily_totals = (
        get_dated_sessions(sessions)
        .groupBy(*HISTORY_KEY, "workout_date")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(to_hundredths("total_volume_kg")).alias("hundredths"),
            F.max("total_volume_kg").alias("top_kg"),
        )
    )
    history_window = Window.partitionBy(*HISTORY_KEY)
    epoch_day = F.unix_date("workout_date")
    session_count = F.col("sessions")

    def mean_per_session(total: Column) -> Column:
        return F.sum(total).over(history_window) / F.sum(session_count).over(
            history_window
        )

    centered = daily_totals.withColumns(
        {
            "day_offset": epoch_day - mean_per_session(session_count * epoch_day),
            "excess": F.col("hundredths")
            - session_count * mean_per_session(F.col("hundredths")),
            "peak_date": F.first("workout_date").over(
                history_window.orderBy(F.desc("top_kg"), "workout_date")
            ),
        }
    )
    day_offset = F.col("day_offset")
    slope = F.try_divide(
        F.sum(day_offset * F.col("excess")),
        F.sum(session_count * day_offset * day_offset),
    )
    return centered.groupBy(*HISTORY_KEY).agg(
        F.sum(session_count).alias("sessions"),
        F.min("workout_date").alias("first_date"),
        F.max("workout_date").alias("last_date"),
        snap_to_zero(to_kg(slope) * DAYS_PER_WEEK).alias("slope_kg_per_week"),
        F.max("top_kg").alias("peak_volume_kg"),
        F.max("peak_date").alias("peak_date"),
        coalesce_to_zero(
            F.sum(F.when(F.col("workout_date") > F.col("peak_date"), session_count))
        ).alias("sessions_since_peak"),
    )


def find_weight_outliers(sessions: DataFrame) -> DataFrame:
    """Return the sessions whose average weight is more than twice the exact median for that athlete and exercise."""
    weighted_sessions = filter_weighted_sessions(sessions).select(
        *SESSION_KEY, "exercise_name", "avg_weight_kg"
    )
    weight = to_hundredths("avg_weight_kg")
    weight_counts = weighted_sessions.groupBy(
        *HISTORY_KEY, weight.alias("weight")
    ).count()
    cumulative_counts = OrderedGroups.of(
        weight_counts, HISTORY_KEY, ["weight"], derived_from=weighted_sessions
    ).scan(lighter=over_preceding(F.sum, "count"), sessions=over_group(F.sum, "count"))
    # A median weight has at most half of the sessions on either side. With an even count, two weights can qualify.
    heavier_count = F.col("sessions") - coalesce_to_zero("lighter") - F.col("count")
    is_median = 2 * F.greatest("lighter", heavier_count) <= F.col("sessions")
    histories_with_outliers = (
        cumulative_counts.rows.where(F.col("sessions") >= OUTLIER_MIN_SESSIONS)
        .groupBy(*HISTORY_KEY, "sessions")
        .agg(
            F.avg(F.when(is_median, F.col("weight"))).alias("median"),
            F.max("weight").alias("heaviest"),
        )
        .where(F.col("heaviest") > OUTLIER_FACTOR * F.col("median"))
    )
    return (
        lookup_join(weighted_sessions, histories_with_outliers, HISTORY_KEY, "inner")
        .where(weight > OUTLIER_FACTOR * F.col("median"))
        .select(
            *weighted_sessions.columns,
            to_kg("median").alias("median_weight_kg"),
            "sessions"
        )
        .distinct()
    )
