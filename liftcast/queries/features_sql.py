"""DuckDB SQL equivalents of the queries on muscle groups, daily workload and the feature table."""

from liftcast.queries.ingest_sql import (
    EXPORTS_CTE,
    MERGED_SESSIONS,
    flatten_documents_sql,
)
from liftcast.queries.shared_sql import (
    DATED_CTE,
    FEATURE_LIST,
    FEATURES_CTE,
    IS_COMPLETE,
    calendar_features_sql,
    exact_sum_sql,
    build_features_cte,
    muscle_group,
    round_sql,
)
from liftcast.schemas import (
    CATEGORICAL_FEATURES,
    FEATURE_TABLE,
    SESSION_SUMMARY_COLUMNS,
    VARIABLES,
)

_NAMES_CTE = f"""
names AS (
    SELECT *, {muscle_group("n.exercise_name")} AS muscle_group,
           exercise_name IN (SELECT exercise_name FROM exercise_muscles) AS is_exact,
           (SELECT min(priority) FROM muscle_keywords WHERE contains(lower(exercise_name), keyword)) AS first_match
    FROM (
        SELECT coalesce(exercise_name, '') AS exercise_name, count(*) AS sessions,
               count(DISTINCT athlete_id) AS athletes
        FROM exercise_sessions GROUP BY 1
    ) n
)"""

CLASSIFIED_NAMES = f"""
WITH {_NAMES_CTE}
SELECT exercise_name, n.muscle_group,
       CASE WHEN is_exact THEN 'exact' WHEN keyword NOTNULL THEN 'keyword' ELSE 'none' END AS matched_by,
       keyword, sessions, athletes
FROM names n LEFT JOIN muscle_keywords ON priority = if(is_exact, NULL, first_match)
"""

KEYWORD_USAGE = f"""
WITH {_NAMES_CTE}
SELECT priority, keyword, k.muscle_group, count(exercise_name) AS names_matched,
       count(*) FILTER (NOT is_exact AND first_match = priority) AS names_won,
       coalesce(sum(sessions) FILTER (NOT is_exact AND first_match = priority), 0)::BIGINT AS sessions_won,
       count(*) FILTER (n.muscle_group <> k.muscle_group) AS names_overruled,
       (SELECT min(o.priority) FROM muscle_keywords o
        WHERE o.priority < k.priority AND contains(k.keyword, o.keyword)) AS shadowed_by
FROM muscle_keywords k LEFT JOIN names n ON contains(lower(exercise_name), keyword)
GROUP BY priority, keyword, k.muscle_group
"""

DAILY_WORKLOAD = f"""
WITH {DATED_CTE}, days AS (
    SELECT athlete_id, workout_date, '' AS muscle_group, count(*) AS sessions,
           {exact_sum_sql("total_volume_kg")} AS volume_kg
    FROM dated GROUP BY athlete_id, workout_date
)
SELECT * EXCLUDE (muscle_group, rolling_7d_volume_same_muscle),
       if(rolling_28d_total_volume > 0, rolling_7d_total_volume / 6 / (rolling_28d_total_volume / 27), NULL)
           AS load_ratio
FROM (SELECT *, {calendar_features_sql("t", "t.workout_date")} FROM days t)
"""

DAILY_MUSCLE_VOLUME = f"""
WITH {FEATURES_CTE}
SELECT athlete_id, workout_date, muscle_group, count(*) AS sessions, {exact_sum_sql("total_volume_kg")} AS volume_kg,
       rolling_7d_volume_same_muscle
FROM features WHERE muscle_group IS NOT NULL GROUP BY ALL
"""

SESSION_FEATURES = (
    f"WITH {FEATURES_CTE} SELECT {', '.join(FEATURE_TABLE.fieldNames())} FROM features"
)

_COMPARED_COLUMNS = ", ".join(
    [*CATEGORICAL_FEATURES, *(f"{round_sql(name, 6)} + 0" for name in VARIABLES)]
)
FEATURE_CHANGES = f"""
WITH {EXPORTS_CTE},
versions AS (
    SELECT *, row_number() OVER (ORDER BY athlete_id, exported_at) AS version,
           lag(exported_at) OVER (PARTITION BY athlete_id ORDER BY exported_at) AS previous_exported_at
    FROM (SELECT DISTINCT athlete_id, exported_at FROM listed)
), apart AS (SELECT listed.* REPLACE (version AS athlete_id) FROM listed JOIN versions USING (athlete_id, exported_at)),
{build_features_cte(flatten_documents_sql("apart"))},
pairs AS (
    SELECT athlete_id AS version, workout_id, exercise_pos, list_sort(list(row({_COMPARED_COLUMNS})::VARCHAR)) AS content,
           count(*) FILTER ({IS_COMPLETE}) AS complete
    FROM features GROUP BY ALL
), earlier AS (SELECT version + 1 AS version, workout_id, exercise_pos, content AS before FROM pairs)
SELECT athlete_id, exported_at, previous_exported_at, coalesce(sum(len(content)), 0)::BIGINT AS feature_rows,
       coalesce(sum(complete), 0)::BIGINT AS complete_rows,
       count(content) FILTER (before IS NULL OR previous_exported_at IS NULL) AS added,
       count(before) FILTER (content IS NULL AND previous_exported_at NOTNULL) AS removed,
       count(previous_exported_at) FILTER (content <> before) AS restated
FROM versions LEFT JOIN (FROM pairs FULL JOIN earlier USING (version, workout_id, exercise_pos)) USING (version)
GROUP BY ALL
"""

REFRESHED_FEATURES = f"""
WITH {build_features_cte(f"({MERGED_SESSIONS})")}
SELECT {", ".join(SESSION_SUMMARY_COLUMNS)}, athlete_id IN (SELECT athlete_id FROM workouts) AS touched, {FEATURE_LIST}
FROM features
"""

FEATURE_COVERAGE = f"""
WITH {FEATURES_CTE}, athletes AS (
    SELECT athlete_id, count(*) - count(start_time) AS undated_rows FROM exercise_sessions GROUP BY athlete_id
)
SELECT athlete_id, count(start_time) AS feature_rows, undated_rows, count(DISTINCT muscle_group) AS muscle_groups,
       count(start_time) - count(muscle_group) AS unmapped_rows,
       count(start_time) - count(prev_session_volume) AS no_previous_rows,
       count(start_time) - count(volume_trend) AS no_trend_rows, count(*) FILTER ({IS_COMPLETE}) AS complete_rows
FROM athletes LEFT JOIN features USING (athlete_id) GROUP BY athlete_id, undated_rows
"""

EARLIEST_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT athlete_id,
       (row_number() OVER (PARTITION BY athlete_id ORDER BY start_time, workout_id, exercise_pos, session_no))::INT
           AS place,
       exercise_name, start_time, total_volume_kg, rolling_7d_volume_same_muscle, days_since_last_exercise,
       prev_session_volume, rolling_3s_avg_volume, rolling_7d_total_volume, workouts_last_7d
FROM features QUALIFY place <= 10
"""
