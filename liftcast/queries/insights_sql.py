"""DuckDB SQL equivalents of the reports on athletes and exercises."""

from liftcast.queries.ingest_sql import CURRENT_DOCUMENTS
from liftcast.queries.shared_sql import (
    DATED_CTE,
    FEATURES_CTE,
    exact_sum_sql,
    to_hundredths_sql,
    parse_timestamp_sql,
    to_utc_sql,
)

TOP_EXERCISES = """
SELECT athlete_id, (row_number() OVER (PARTITION BY athlete_id ORDER BY sessions DESC, exercise_name))::INT AS place,
       exercise_name, sessions
FROM (
    SELECT athlete_id, coalesce(exercise_name, '') AS exercise_name, count(*) AS sessions
    FROM exercise_sessions GROUP BY 1, 2
)
QUALIFY place <= 5
"""

RECENT_EXERCISES = f"""
WITH {DATED_CTE}
SELECT athlete_id, exercise_name, workout_date AS last_trained,
       (row_number() OVER (PARTITION BY athlete_id ORDER BY start_time DESC, exercise_name))::INT AS recency
FROM dated WHERE session_no = sessions
"""

EXERCISE_SEQUENCES = """
WITH entries AS (
    SELECT DISTINCT athlete_id, workout_id, exercise_pos, exercise_name, superset_id
    FROM exercise_sessions WHERE exercise_name <> ''
)
SELECT a.exercise_name, b.exercise_name AS next_name, count(*) AS moves, count(DISTINCT a.athlete_id) AS athletes,
       count(*) FILTER (a.superset_id = b.superset_id AND a.superset_id <> '') AS in_superset,
       count(*) / sum(count(*)) OVER (PARTITION BY a.exercise_name) AS share
FROM entries a ASOF JOIN entries b
    ON a.athlete_id = b.athlete_id AND a.workout_id = b.workout_id AND a.exercise_pos < b.exercise_pos
GROUP BY a.exercise_name, b.exercise_name HAVING min(a.exercise_name) <> min(b.exercise_name)
"""

EXERCISE_ALIASES = """
WITH RECURSIVE uses AS (
    SELECT exercise_name, exercise_template_id, count(*) AS sessions
    FROM exercise_sessions WHERE exercise_name <> '' GROUP BY ALL
), names AS (
    SELECT exercise_name, sum(sessions)::BIGINT AS sessions FROM uses GROUP BY ALL
), links AS (
    SELECT a.exercise_name AS one, b.exercise_name AS other FROM uses a JOIN uses b USING (exercise_template_id)
    WHERE exercise_template_id <> ''
    UNION
    SELECT a.exercise_name, b.exercise_name
    FROM names a JOIN names b ON trim(lower(a.exercise_name), ' ') = trim(lower(b.exercise_name), ' ')
), related AS (
    FROM links UNION SELECT r.one, l.other FROM related r JOIN links l ON l.one = r.other
)
SELECT a.exercise_name, a.sessions, first(b.exercise_name ORDER BY b.sessions DESC, b.exercise_name) AS canonical_name,
       count(*) AS family_size
FROM related JOIN names a ON a.exercise_name = one JOIN names b ON b.exercise_name = other GROUP BY ALL
"""

PERSONAL_RECORDS = f"""
WITH {DATED_CTE}, sets AS (
    SELECT *, unnest(CASE WHEN json_valid(set_details) THEN
        from_json(set_details, '[{{"set_type": "VARCHAR", "weight_kg": "DOUBLE", "reps": "INT"}}]') END, max_depth := 2)
    FROM dated WHERE exercise_name <> ''
), best AS (
    FROM sets WHERE weight_kg > 0 AND reps > 0 AND set_type IS DISTINCT FROM 'warmup'
    QUALIFY row_number() OVER (PARTITION BY athlete_id, exercise_name, session_no
                               ORDER BY weight_kg DESC, reps DESC) = 1
)
SELECT athlete_id, workout_id, exercise_pos, exercise_name, start_time, weight_kg, reps,
       max(weight_kg) OVER (PARTITION BY athlete_id, exercise_name ORDER BY session_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record_kg
FROM best QUALIFY previous_record_kg IS NULL OR weight_kg > previous_record_kg
"""

PROGRESS_TRENDS = f"""
WITH {DATED_CTE}, peaks AS (
    SELECT *, first(workout_date) OVER (PARTITION BY athlete_id, exercise_name
                                        ORDER BY total_volume_kg DESC, workout_date) AS peak_date
    FROM dated
)
SELECT athlete_id, exercise_name, sessions, min(workout_date) AS first_date, max(workout_date) AS last_date,
       if(first_date < last_date, 7 * regr_slope(total_volume_kg, workout_date - peak_date), NULL) AS slope_kg_per_week,
       max(total_volume_kg) AS peak_volume_kg, peak_date,
       count(*) FILTER (workout_date > peak_date) AS sessions_since_peak
FROM peaks GROUP BY athlete_id, exercise_name, sessions, peak_date
"""

WEIGHT_OUTLIERS = f"""
SELECT DISTINCT athlete_id, workout_id, exercise_pos, exercise_name, avg_weight_kg,
       middle / 100 AS median_weight_kg, sessions
FROM (
    SELECT *, median({to_hundredths_sql("avg_weight_kg")}::DOUBLE) OVER history AS middle, count(*) OVER history AS sessions
    FROM exercise_sessions WHERE exercise_name <> '' AND avg_weight_kg > 0
    WINDOW history AS (PARTITION BY athlete_id, exercise_name)
)
WHERE sessions >= 5 AND {to_hundredths_sql("avg_weight_kg")} > 2 * middle
"""

WEEKLY_MUSCLE_BALANCE = f"""
WITH {DATED_CTE}, trained AS (
    SELECT athlete_id, date_trunc('week', workout_date)::DATE AS week_start, muscle_group,
           sum(total_sets)::BIGINT AS sets, sum({to_hundredths_sql("total_volume_kg")}) AS exact
    FROM dated WHERE muscle_group IS NOT NULL GROUP BY ALL
), grid AS (
    FROM (SELECT athlete_id, week_start, sum(sets) AS all_sets FROM trained GROUP BY ALL),
         (SELECT muscle_group FROM exercise_muscles UNION SELECT muscle_group FROM muscle_keywords)
)
SELECT athlete_id, week_start, muscle_group, coalesce(t.sets, 0) AS total_sets,
       coalesce(t.exact, 0)::DOUBLE / 100 AS volume_kg, coalesce(t.sets, 0) / nullif(all_sets, 0) AS set_share,
       (coalesce(t.exact, 0) - coalesce(b.exact, 0))::DOUBLE / 100 AS volume_change_kg
FROM grid LEFT JOIN trained t USING (athlete_id, week_start, muscle_group)
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM trained) b USING (athlete_id, week_start, muscle_group)
"""

TRAINING_STREAKS = f"""
WITH {FEATURES_CTE}, marked AS (
    SELECT *, max(if(workouts_last_7d = 0, workout_date, NULL))
                  OVER (PARTITION BY athlete_id ORDER BY workout_date) AS start_date
    FROM features
)
SELECT athlete_id, start_date, max(workout_date) AS end_date, count(DISTINCT workout_date) AS training_dates,
       {exact_sum_sql("total_volume_kg")} AS volume_kg,
       (start_date - lag(max(workout_date)) OVER (PARTITION BY athlete_id ORDER BY start_date) - 1)::INT AS layoff_days
FROM marked GROUP BY athlete_id, start_date
"""

OVERLAPPING_WORKOUTS = f"""
WITH RECURSIVE spans AS (
    SELECT athlete_id, workout_id, {to_utc_sql("min(start_time)")} AS starts, {to_utc_sql("max(end_time)")} AS ends
    FROM exercise_sessions WHERE end_time > start_time GROUP BY ALL
), links AS (
    SELECT athlete_id, a.workout_id, b.workout_id AS other FROM spans a JOIN spans b USING (athlete_id)
    WHERE a.starts < b.ends AND b.starts < a.ends
), related AS (
    FROM links
    UNION
    SELECT r.athlete_id, r.workout_id, l.other
    FROM related r JOIN links l ON l.athlete_id = r.athlete_id AND l.workout_id = r.other
)
SELECT r.athlete_id, r.workout_id, min(starts) AS cluster_start, max(ends) AS cluster_end, count(*) AS cluster_size
FROM related r JOIN spans s ON s.athlete_id = r.athlete_id AND s.workout_id = r.other
GROUP BY ALL HAVING count(*) > 1
"""

CARDIO_TOTALS = f"""
WITH sets AS (
    SELECT athlete_id, date_trunc('month', {parse_timestamp_sql("start_time")})::DATE AS month_start,
           coalesce(entry.title, '') AS exercise_name, unnest(entry.sets) AS s
    FROM (SELECT *, unnest(exercises) AS entry FROM {CURRENT_DOCUMENTS})
)
SELECT athlete_id, month_start, exercise_name, count(*) AS set_count,
       coalesce(sum(s.distance_meters) FILTER (s.distance_meters > 0), 0) AS distance_meters,
       coalesce(sum(s.duration_seconds) FILTER (s.duration_seconds > 0), 0)::BIGINT AS duration_seconds,
       sum(s.distance_meters) FILTER (s.distance_meters > 0 AND s.duration_seconds > 0)
           / sum(s.duration_seconds) FILTER (s.distance_meters > 0 AND s.duration_seconds > 0) AS meters_per_second
FROM sets WHERE month_start IS NOT NULL AND (s.distance_meters > 0 OR s.duration_seconds > 0) GROUP BY ALL
"""

FREQUENT_EXERCISES = """
SELECT coalesce(exercise_name, '') AS exercise_name, count(*) AS sessions,
       (sum(count(*)) OVER ())::BIGINT AS total_sessions
FROM exercise_sessions GROUP BY 1 QUALIFY sessions >= 0.005 * total_sessions
"""
