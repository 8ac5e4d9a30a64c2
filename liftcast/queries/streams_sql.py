"""DuckDB SQL equivalents of the streaming jobs' final outputs, computed over the full tables."""

from liftcast.queries.ingest_sql import (
    CURRENT_DOCUMENTS,
    EXPORTS_CTE,
    NOTICES_CTE,
    flatten_documents_sql,
)
from liftcast.queries.serving_sql import FULL_HISTORY_FEATURES, REQUESTS_CTE
from liftcast.queries.shared_sql import (
    FEATURE_LIST,
    exact_sum_sql,
    build_features_cte,
    to_utc_sql,
)
from liftcast.schemas import SESSION_SUMMARY_COLUMNS

EXPORTED_FEATURES = f"""
WITH {EXPORTS_CTE}, {build_features_cte(flatten_documents_sql("in_use"))}
SELECT {", ".join(SESSION_SUMMARY_COLUMNS)}, {FEATURE_LIST} FROM features
"""

WEBHOOK_SESSIONS = f"""
WITH {NOTICES_CTE}
FROM {flatten_documents_sql(CURRENT_DOCUMENTS)}
JOIN (SELECT athlete_id, workout_id, min(received_at) AS first_notice_at FROM notices GROUP BY ALL)
    USING (athlete_id, workout_id)
"""

DAILY_VOLUME = f"""
SELECT athlete_id, start_time::DATE AS workout_date, count(DISTINCT workout_id) AS workouts, count(*) AS sessions,
       {exact_sum_sql("total_volume_kg")} AS volume_kg
FROM {flatten_documents_sql(CURRENT_DOCUMENTS)} WHERE start_time IS NOT NULL GROUP BY ALL
"""

FETCH_DELAYS = f"""
WITH {NOTICES_CTE}, fetches AS (SELECT athlete_id, id, {to_utc_sql("fetched_at")} AS fetched FROM workouts)
SELECT delivery_id, n.athlete_id, workout_id, received_at, min(fetched) AS fetched_at,
       (epoch_us(min(fetched)) - epoch_us(received_at)) / 1e6 AS delay_seconds
FROM notices n LEFT JOIN fetches f ON f.athlete_id = n.athlete_id AND f.id = n.workout_id
    AND fetched BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 24 HOURS
WHERE workout_id IS NOT NULL GROUP BY delivery_id, n.athlete_id, workout_id, received_at
"""

HOURLY_TRAFFIC = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(DISTINCT athlete_id) AS athletes,
       count(*) FILTER (status = 'invalid') AS invalid, count(*) FILTER (status = 'no_history') AS no_history,
       count(*) FILTER (status = 'missing_features') AS missing_features, count(*) FILTER (status = 'ok') AS ok
FROM {FULL_HISTORY_FEATURES} GROUP BY hour_start
"""
