"""DuckDB SQL equivalents of the serving queries that need no trained model."""

from liftcast.queries.shared_sql import (
    DATED_CTE,
    FEATURE_LIST,
    calendar_features_sql,
    history_features_sql,
    round_sql,
    to_utc_sql,
    parse_local_time_sql,
)
from liftcast.schemas import NUMERIC_FEATURES

REQUESTS_CTE = f"""{DATED_CTE},
requests AS (
    SELECT request_id, athlete_id, exercise_name, {to_utc_sql("received_at")} AS received_at,
           if(planned_time IS NULL, {to_utc_sql("received_at")}, {parse_local_time_sql("planned_time")}) AS planned_at
    FROM prediction_requests
)"""


def planned_features_sql(state_filter: str) -> str:
    """Build SQL for the status and features of each request ``r``, from the latest state ``p`` matching ``state_filter``."""
    return f"""(
        SELECT *,
               CASE WHEN exercise_name IS NULL OR planned_at IS NULL THEN 'invalid'
                    WHEN hour_of_day IS NULL THEN 'no_history'
                    WHEN missing NOTNULL THEN 'missing_features' ELSE 'ok' END AS status
        FROM requests LEFT JOIN (
            SELECT * EXCLUDE (athlete_id, planned_at), {calendar_features_sql("f", "f.planned_at::DATE")},
                   nullif(concat_ws(', ', if(muscle_group IS NULL, 'muscle_group', NULL),
                                    if(volume_trend IS NULL, 'volume_trend', NULL)), '') AS missing
            FROM (
                SELECT request_id, athlete_id, planned_at, muscle_group, {history_features_sql("p", "planned_at")}
                FROM requests r JOIN states p USING (athlete_id, exercise_name) WHERE planned_at NOTNULL AND {state_filter}
                QUALIFY session_no = max(session_no) OVER (PARTITION BY request_id)
            ) f
        ) USING (request_id)
    )"""


FULL_HISTORY_FEATURES = planned_features_sql("p.session_no = p.sessions")
_POINT_IN_TIME_FEATURES = planned_features_sql("p.start_time < r.planned_at")

SERVING_STATE = f"""
WITH {DATED_CTE}
SELECT athlete_id, exercise_name, muscle_group, sessions, workout_id AS last_workout_id, start_time AS last_start_time,
       total_sets AS last_sets, total_reps AS last_reps, total_volume_kg AS last_volume_kg,
       avg_weight_kg AS last_avg_weight_kg, mean_last_3, mean_last_5, volume_trend
FROM states WHERE session_no = sessions
"""

NEXT_SESSION_FEATURES = f"""
WITH {REQUESTS_CTE}
SELECT request_id, athlete_id, exercise_name, planned_at, status, missing, {FEATURE_LIST} FROM {FULL_HISTORY_FEATURES}
"""

FEATURES_AS_OF = f"""
WITH {REQUESTS_CTE}
SELECT request_id, athlete_id, exercise_name, planned_at, status, {FEATURE_LIST} FROM {_POINT_IN_TIME_FEATURES}
"""

SERVING_SKEW = f"""
WITH {REQUESTS_CTE}, gaps AS (
    SELECT unnest({NUMERIC_FEATURES}) AS feature,
           unnest([{", ".join(f"abs(a.{name} - b.{name})::DOUBLE" for name in NUMERIC_FEATURES)}]) AS gap
    FROM {FULL_HISTORY_FEATURES} a JOIN {_POINT_IN_TIME_FEATURES} b USING (request_id, status) WHERE status = 'ok'
)
SELECT feature, count(gap) AS compared, count(*) FILTER (gap > 1e-9) AS differing,
       avg(gap * (gap > 1e-9)::INT) AS mean_abs_difference, max(gap * (gap > 1e-9)::INT) AS max_abs_difference
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature
"""

BASELINE_PRESCRIPTIONS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, athlete_id, exercise_name, {round_sql("mean_last_3", 1)} AS predicted_volume_kg,
       if(total_reps > 0 AND mean_last_3 <> 0, {round_sql("mean_last_3 / total_reps", 1)}, NULL) AS estimated_weight_kg,
       total_sets AS estimated_sets,
       if(total_reps > 0 AND total_sets > 0, {round_sql("total_reps / total_sets", 1)}, NULL) AS estimated_reps_per_set,
       strftime(start_time, '%Y-%m-%d') AS last_session_date, {round_sql("total_volume_kg", 1)} AS last_session_volume_kg
FROM requests JOIN states USING (athlete_id, exercise_name)
WHERE planned_at NOTNULL AND muscle_group NOTNULL AND sessions >= 2 AND session_no = sessions
"""

BATCH_OUTCOMES = f"""
WITH {DATED_CTE}, items AS (
    SELECT batch_id, athlete_id, unnest(exercises) AS exercise_name, generate_subscripts(exercises, 1) AS item_no
    FROM batch_requests
), judged AS (
    SELECT batch_id, count(*) > count(exercise_name) AS has_null,
           string_agg(exercise_name, ', ' ORDER BY item_no) FILTER (sessions IS NULL) AS unknown_names,
           string_agg(exercise_name, ', ' ORDER BY item_no) FILTER (sessions < 2 OR muscle_group IS NULL) AS skipped,
           count(*) FILTER (sessions >= 2 AND muscle_group NOTNULL) AS answerable
    FROM items LEFT JOIN (FROM dated WHERE session_no = 1) USING (athlete_id, exercise_name) GROUP BY batch_id
)
SELECT batch_id, athlete_id,
       CASE WHEN exercises IS NULL OR has_null
                 OR (planned_time NOTNULL AND {parse_local_time_sql("planned_time")} IS NULL) THEN 'invalid'
            WHEN len(exercises) = 0 THEN 'empty' WHEN unknown_names NOTNULL THEN 'no_history'
            WHEN answerable = 0 THEN 'all_skipped' WHEN skipped NOTNULL THEN 'partial' ELSE 'ok' END AS outcome,
       coalesce(len(exercises), 0)::INT AS asked, if(outcome IN ('partial', 'ok'), answerable, 0)::INT AS answered,
       if(outcome = 'invalid', NULL, coalesce(unknown_names, skipped)) AS at_fault
FROM batch_requests LEFT JOIN judged USING (batch_id)
"""

REQUESTED_HISTORIES = f"""
WITH {DATED_CTE}
SELECT athlete_id, exercise_name, session_no, workout_id, exercise_pos, start_time, total_sets, total_reps,
       total_volume_kg, avg_weight_kg, session_no = sessions AS is_last
FROM dated SEMI JOIN prediction_requests USING (athlete_id, exercise_name)
"""

REQUEST_OUTCOMES = f"""
WITH {REQUESTS_CTE}, paired AS (
    SELECT *, start_time >= received_at AND start_time < received_at + INTERVAL 168 HOURS AS follows
    FROM requests LEFT JOIN dated USING (athlete_id, exercise_name)
)
SELECT request_id, athlete_id, exercise_name, arg_min(workout_id, session_no) FILTER (follows) AS workout_id,
       min(start_time) FILTER (follows) AS start_time,
       arg_min(total_volume_kg, session_no) FILTER (follows) AS actual_volume_kg,
       arg_max(total_volume_kg, session_no) FILTER (start_time < received_at) AS previous_volume_kg
FROM paired GROUP BY request_id, athlete_id, exercise_name
"""
