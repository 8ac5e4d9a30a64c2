"""DuckDB SQL equivalents of the queries on exports, workout documents and webhook notifications."""

from liftcast.queries.shared_sql import parse_timestamp_sql, round_sql, to_utc_sql
from liftcast.schemas import SESSIONS

_SESSION_COLUMNS_SQL = ", ".join(SESSIONS.fieldNames())
_DOCUMENTS_TYPE = """[{
    "id": "VARCHAR", "title": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR", "updated_at": "VARCHAR",
    "exercises": [{"title": "VARCHAR", "exercise_template_id": "VARCHAR", "superset_id": "VARCHAR",
                   "sets": [{"type": "VARCHAR", "weight_kg": "DOUBLE", "reps": "INT", "rpe": "DOUBLE"}]}]
}]"""
_ALL_SETS = "flatten([coalesce(e.sets, []) FOR e IN coalesce(exercises, [])])"


def flatten_documents_sql(documents: str) -> str:
    """Return a subquery that flattens the ``documents`` relation into session rows."""
    return f"""(
        SELECT athlete_id, id AS workout_id, (pos - 1)::INT AS exercise_pos, coalesce(title, '') AS workout_title,
               {parse_timestamp_sql("start_time")} AS start_time, {parse_timestamp_sql("end_time")} AS end_time,
               coalesce(entry.title, '') AS exercise_name,
               coalesce(entry.exercise_template_id, '') AS exercise_template_id, entry.superset_id,
               len(sets) AS total_sets, reps AS total_reps, {round_sql("volume", 2)} AS total_volume_kg,
               {round_sql("if(reps > 0, volume / reps, 0)", 2)} AS avg_weight_kg, to_json(sets)::VARCHAR AS set_details
        FROM (
            SELECT *, coalesce(list_sum([s.reps FOR s IN sets]), 0)::BIGINT AS reps,
                   list_reduce([0::DOUBLE] || [s.weight_kg * s.reps FOR s IN sets], lambda a, b: a + b) AS volume
            FROM (
                SELECT *, [{{'set_type': coalesce(s.type, ''), 'weight_kg': coalesce(s.weight_kg, 0),
                             'reps': coalesce(s.reps, 0), 'rpe': s.rpe}} FOR s IN coalesce(entry.sets, [])] AS sets
                FROM (SELECT *, unnest(exercises) AS entry, generate_subscripts(exercises, 1) AS pos FROM {documents})
            )
        )
    )"""


CURRENT_DOCUMENTS = """(
    SELECT * FROM workouts QUALIFY row_number() OVER (PARTITION BY athlete_id, id ORDER BY fetched_at DESC) = 1
)"""

NOTICES_CTE = f"""
notices AS (
    SELECT delivery_id, athlete_id, {to_utc_sql("received_at")} AS received_at,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload, '$.workoutId') = 'VARCHAR' THEN payload ->> '$.workoutId' END
           END AS workout_id
    FROM workout_webhooks
)"""

EXPORTS_CTE = f"""
stored_pages AS (
    SELECT DISTINCT athlete_id, {to_utc_sql("exported_at")} AS exported_at, page_no,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN body END
           END AS page
    FROM workout_pages
), on_pages AS (
    SELECT athlete_id, exported_at, page_no, (generate_subscripts(documents, 1) - 1)::INT AS page_pos,
           unnest(documents, max_depth := 2)
    FROM (SELECT *, from_json(json_extract(page, '$.workouts'), '{_DOCUMENTS_TYPE}') AS documents FROM stored_pages)
), exports AS (
    SELECT athlete_id, exported_at, count(page) AS good_pages, count(*) - count(page) AS failed_pages,
           max(greatest((page ->> '$.page_count')::INT, 1)) FILTER (page_no = 1 AND page NOTNULL) AS expected_pages,
           coalesce(list(page_no) FILTER (page NOTNULL), []) AS good_numbers
    FROM stored_pages GROUP BY ALL
), audited AS (
    SELECT *, list_min([n FOR n IN range(1, least(coalesce(expected_pages, 1), good_pages + 1) + 1)
                        IF NOT list_contains(good_numbers, n)])::INT AS first_gap
    FROM exports
), listed AS (
    SELECT d.* FROM on_pages d JOIN audited USING (athlete_id, exported_at)
    WHERE first_gap IS NULL AND page_no BETWEEN 1 AND expected_pages
), in_use AS (
    SELECT * FROM listed QUALIFY exported_at = max(exported_at) OVER (PARTITION BY athlete_id)
)"""

INGESTED_SESSIONS = f"WITH {EXPORTS_CTE} FROM {flatten_documents_sql('in_use')}"

FLATTENED_WORKOUTS = f"FROM {flatten_documents_sql('workouts')}"

LISTED_WORKOUTS = f"""
WITH {EXPORTS_CTE}
SELECT athlete_id, exported_at, page_no, page_pos, id AS workout_id, title, {parse_timestamp_sql("start_time")} AS start_time,
       {parse_timestamp_sql("updated_at")} AS updated_at, coalesce(len(exercises), 0) AS exercise_count,
       len({_ALL_SETS}) AS set_count
FROM on_pages
"""

EXPORT_COMPLETENESS = f"""
WITH {EXPORTS_CTE}
SELECT athlete_id, exported_at, expected_pages, good_pages, failed_pages, first_gap, first_gap IS NULL AS complete,
       count(page_pos) AS documents, count(DISTINCT id) AS distinct_workouts,
       (athlete_id, exported_at) IN (SELECT (athlete_id, exported_at) FROM in_use) AS in_use
FROM audited LEFT JOIN on_pages USING (athlete_id, exported_at)
GROUP BY athlete_id, exported_at, expected_pages, good_pages, failed_pages, first_gap
"""

EXPORT_CHANGES = f"""
WITH {EXPORTS_CTE}, contents AS (
    SELECT DISTINCT athlete_id, exported_at, id, updated_at, len({_ALL_SETS}) AS sets FROM listed
), chain AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY athlete_id ORDER BY exported_at) AS previous_exported_at
    FROM (SELECT DISTINCT athlete_id, exported_at FROM listed)
), earlier AS (
    SELECT c.athlete_id, c.exported_at, id, updated_at, sets
    FROM chain c JOIN contents o ON (o.athlete_id, o.exported_at) = (c.athlete_id, c.previous_exported_at)
)
SELECT athlete_id, exported_at, id AS workout_id,
       CASE WHEN o.sets IS NULL THEN 'added' WHEN n.sets IS NULL THEN 'deleted' ELSE 'edited' END AS change_type,
       previous_exported_at, o.sets AS old_sets, n.sets AS new_sets
FROM contents n FULL JOIN earlier o USING (athlete_id, exported_at, id) JOIN chain USING (athlete_id, exported_at)
WHERE o.sets IS NULL OR n.sets IS NULL OR o.updated_at IS DISTINCT FROM n.updated_at
"""

DOCUMENT_SUMMARIES = f"""
SELECT athlete_id, id, {to_utc_sql("fetched_at")} AS fetched_at, title, description, start_time, updated_at,
       len(exercises) AS exercise_count, len({_ALL_SETS}) AS set_count,
       list_max([s.weight_kg FOR s IN {_ALL_SETS}]) AS max_weight_kg
FROM workouts
"""

VIOLATIONS = f"""
WITH counts AS (
    SELECT DISTINCT athlete_id, id AS workout_id, {to_utc_sql("fetched_at")} AS fetched_at,
        ({parse_timestamp_sql("start_time")} IS NULL)::BIGINT AS bad_start,
        ({parse_timestamp_sql("end_time")} IS NULL)::BIGINT AS bad_end,
        ({parse_timestamp_sql("end_time")} < {parse_timestamp_sql("start_time")})::BIGINT AS end_before_start,
        (coalesce(len(exercises), 0) = 0)::BIGINT AS no_exercises,
        len([e FOR e IN exercises IF coalesce(e.title, '') = '']) AS unnamed_exercise,
        len([e FOR e IN exercises IF coalesce(len(e.sets), 0) = 0]) AS no_sets,
        len([s FOR s IN {_ALL_SETS}
             IF s.weight_kg < 0 OR s.reps < 0 OR s.distance_meters < 0 OR s.duration_seconds < 0]) AS negative_value,
        len([s FOR s IN {_ALL_SETS} IF s.rpe < 1 OR s.rpe > 10]) AS rpe_out_of_range
    FROM workouts
)
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (athlete_id, workout_id, fetched_at)) INTO NAME rule_name VALUE violations)
WHERE violations > 0
"""

INGEST_STATS = f"""
SELECT athlete_id, count(*) AS workouts, count(DISTINCT id) AS distinct_workouts,
       count(*) FILTER (len(titles) = 0) AS empty_workouts, count(*) - count(started) AS undated_workouts,
       sum(len(titles))::BIGINT AS sessions, len(list_distinct(flatten(list(titles)))) AS distinct_exercises,
       min(started) FILTER (len(titles) > 0) AS first_start, max(started) FILTER (len(titles) > 0) AS last_start
FROM (
    SELECT *, {parse_timestamp_sql("start_time")} AS started, [coalesce(e.title, '') FOR e IN coalesce(exercises, [])] AS titles
    FROM workouts
)
GROUP BY athlete_id
"""

WEBHOOK_WORKOUTS = f"""
WITH {NOTICES_CTE}
SELECT delivery_id, n.athlete_id, workout_id,
       CASE WHEN workout_id IS NULL THEN 'bad_payload' WHEN id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       title, {parse_timestamp_sql("start_time")} AS start_time,
       if(id NOTNULL, coalesce(len(exercises), 0), NULL) AS exercise_count, {to_utc_sql("fetched_at")} AS fetched_at
FROM notices n LEFT JOIN {CURRENT_DOCUMENTS} w ON w.athlete_id = n.athlete_id AND w.id = n.workout_id
"""

VERSION_HISTORY = f"""
WITH fetches AS (
    SELECT *, row_number() OVER by_time AS fetch_no, count(*) OVER (PARTITION BY athlete_id, id) AS all_fetches,
           lag(updated_at) OVER by_time AS updated_before
    FROM (SELECT DISTINCT ON (athlete_id, id, fetched_at) * FROM workouts)
    WINDOW by_time AS (PARTITION BY athlete_id, id ORDER BY fetched_at)
)
SELECT athlete_id, id AS workout_id, (row_number() OVER by_time)::INT AS version_no,
       {to_utc_sql("fetched_at")} AS valid_from, {to_utc_sql("lead(fetched_at) OVER by_time")} AS valid_to,
       coalesce(lead(fetch_no) OVER by_time, all_fetches + 1) - fetch_no AS fetches,
       title, {parse_timestamp_sql("start_time")} AS start_time, len({_ALL_SETS}) AS set_count
FROM fetches WHERE fetch_no = 1 OR updated_at IS DISTINCT FROM updated_before
WINDOW by_time AS (PARTITION BY athlete_id, id ORDER BY fetched_at)
"""

SET_LOG = f"""
SELECT athlete_id, id AS workout_id, (entry_no - 1)::INT AS exercise_pos, (set_no - 1)::INT AS set_pos,
       {parse_timestamp_sql("start_time")} AS start_time, coalesce(entry.title, '') AS exercise_name,
       coalesce(s.type, '') AS set_type, coalesce(s.weight_kg, 0) AS weight_kg, coalesce(s.reps, 0) AS reps,
       coalesce(s.weight_kg * s.reps, 0) AS set_volume_kg, s.rpe
FROM (
    SELECT *, unnest(entry.sets) AS s, generate_subscripts(entry.sets, 1) AS set_no
    FROM (SELECT *, unnest(exercises) AS entry, generate_subscripts(exercises, 1) AS entry_no FROM {CURRENT_DOCUMENTS})
)
"""

_STORED_SESSIONS = f"""(
    SELECT * REPLACE ({to_utc_sql("start_time")} AS start_time, {to_utc_sql("end_time")} AS end_time) FROM exercise_sessions
)"""

MERGED_SESSIONS = f"""
SELECT {_SESSION_COLUMNS_SQL}, 'stored' AS origin
FROM {_STORED_SESSIONS} s ANTI JOIN workouts w ON w.athlete_id = s.athlete_id AND w.id = s.workout_id
UNION ALL
SELECT {_SESSION_COLUMNS_SQL}, 'fetched' FROM {flatten_documents_sql(CURRENT_DOCUMENTS)}
"""

SESSIONS_AFTER_CSV = f"""
SELECT * REPLACE (
    nullif(workout_id, '') AS workout_id, nullif(workout_title, '') AS workout_title,
    nullif(exercise_name, '') AS exercise_name, nullif(exercise_template_id, '') AS exercise_template_id,
    nullif(superset_id, '') AS superset_id, nullif(set_details, '') AS set_details
)
FROM (SELECT {_SESSION_COLUMNS_SQL} FROM {_STORED_SESSIONS})
"""
