"""DuckDB SQL fragments shared across this package. Timestamps are timezone-naive and in UTC."""

from liftcast.schemas import FEATURES

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_local_time_sql(text: str) -> str:
    local_time = rf"regexp_extract({text}, '^.{{19}}(\.\d+)?')"
    is_valid = (
        f"regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_valid} THEN try_cast({local_time} AS TIMESTAMP) END"


def parse_timestamp_sql(text: str) -> str:
    offset_minutes = f"if({text}[-6] = '-', -1, 1) * (try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT))"
    return rf"({parse_local_time_sql(text)} - to_minutes(if(regexp_matches({text}, '[+-]\d\d:\d\d$'), {offset_minutes}, 0)))"


def to_hundredths_sql(kg: str) -> str:
    return f"round({kg} * 100)::HUGEINT"


def exact_sum_sql(kg: str) -> str:
    return f"(sum({to_hundredths_sql(kg)})::DOUBLE / 100)"


def round_sql(value: str, places: int) -> str:
    """Build SQL that rounds with ``printf``, which rounds the exact binary value half to even."""
    return f"printf('%.{places}f', ({value})::DOUBLE)::DOUBLE"


def muscle_group(name: str) -> str:
    return f"""coalesce(
        (SELECT e.muscle_group FROM exercise_muscles e WHERE e.exercise_name = {name}),
        (SELECT arg_min(k.muscle_group, k.priority) FROM muscle_keywords k WHERE contains(lower({name}), k.keyword))
    )"""


def calendar_features_sql(row_alias: str, as_of_date: str) -> str:
    """Build the calendar features of ``row_alias`` on ``as_of_date`` as correlated subqueries over ``dated``."""

    def rolling_agg_sql(
        agg_expr: str, window_days: int, condition: str = "true"
    ) -> str:
        return f"""(SELECT coalesce({agg_expr}, 0) FROM dated d WHERE d.athlete_id = {row_alias}.athlete_id AND {condition}
                    AND d.workout_date > {as_of_date} - {window_days} AND d.workout_date < {as_of_date})"""

    volume_sum = exact_sum_sql("d.total_volume_kg")
    date_count = "count(DISTINCT d.workout_date)"
    return f"""
        {rolling_agg_sql(volume_sum, 7, f"d.muscle_group = {row_alias}.muscle_group")} AS rolling_7d_volume_same_muscle,
        {rolling_agg_sql(volume_sum, 7)} AS rolling_7d_total_volume,
        {rolling_agg_sql(volume_sum, 28)} AS rolling_28d_total_volume,
        {rolling_agg_sql(date_count, 7)} AS workouts_last_7d,
        {rolling_agg_sql(date_count, 28)} AS workouts_last_28d"""


def build_dated_cte(sessions: str) -> str:
    """Build the ``dated`` CTE: sessions with a start time, classified and numbered within each history.

    Also builds ``states``, which adds the rolling statistics used as features for the next session.
    """
    return f"""
    dated AS (
        SELECT *, start_time::DATE AS workout_date, {muscle_group("s.exercise_name")} AS muscle_group,
               row_number() OVER (history ORDER BY start_time, workout_id, exercise_pos) AS session_no,
               count(*) OVER history AS sessions
        FROM (
            SELECT * REPLACE (coalesce(exercise_name, '') AS exercise_name,
                              {to_utc_sql("start_time")} AS start_time, {to_utc_sql("end_time")} AS end_time)
            FROM {sessions} WHERE start_time IS NOT NULL
        ) s
        WINDOW history AS (PARTITION BY athlete_id, exercise_name)
    ), states AS (
        SELECT * EXCLUDE (exact, change),
               sum(exact) OVER three::DOUBLE / 100 / count(*) OVER three AS mean_last_3,
               sum(exact) OVER five::DOUBLE / 100 / count(*) OVER five AS mean_last_5,
               sum(change) OVER three::DOUBLE / 100 / count(change) OVER three AS volume_trend
        FROM (
            SELECT *, {to_hundredths_sql("total_volume_kg")} AS exact,
                   exact - lag(exact) OVER (PARTITION BY athlete_id, exercise_name ORDER BY session_no) AS change
            FROM dated
        )
        WINDOW three AS (PARTITION BY athlete_id, exercise_name ORDER BY session_no ROWS 2 PRECEDING),
               five AS (PARTITION BY athlete_id, exercise_name ORDER BY session_no ROWS 4 PRECEDING)
    )"""


def history_features_sql(prev_state: str, start_time: str) -> str:
    """Build the history and time features of a session at ``start_time`` that follows ``prev_state``."""
    return f"""
        (epoch_us({start_time}) - epoch_us({prev_state}.start_time)) / 86400e6 AS days_since_last_exercise,
        {prev_state}.start_time AS prev_session_start_time,
        {prev_state}.total_volume_kg AS prev_session_volume, {prev_state}.avg_weight_kg AS prev_session_avg_weight,
        {prev_state}.total_sets AS prev_session_total_sets, {prev_state}.total_reps AS prev_session_total_reps,
        {prev_state}.mean_last_3 AS rolling_3s_avg_volume, {prev_state}.mean_last_5 AS rolling_5s_avg_volume,
        {prev_state}.volume_trend, (isodow({start_time}) - 1)::INT AS day_of_week, hour({start_time})::INT AS hour_of_day"""


def build_features_cte(sessions: str) -> str:
    """Build the ``features`` CTE: the feature table computed from ``sessions``."""
    return f"""{build_dated_cte(sessions)},
    features AS (
        SELECT s.*, {history_features_sql("p", "s.start_time")}, {calendar_features_sql("s", "s.workout_date")}
        FROM dated s LEFT JOIN states p
            ON (p.athlete_id, p.exercise_name, p.session_no + 1) = (s.athlete_id, s.exercise_name, s.session_no)
    )"""


DATED_CTE = build_dated_cte("exercise_sessions")
FEATURES_CTE = build_features_cte("exercise_sessions")
FEATURE_LIST = ", ".join(FEATURES)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
