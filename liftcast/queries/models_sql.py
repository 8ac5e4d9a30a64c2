"""DuckDB SQL equivalents of the model queries that need no training."""

from liftcast.queries.shared_sql import DATED_CTE

SMOOTHED_VOLUME = f"""
WITH {DATED_CTE}, folded AS (
    SELECT athlete_id, exercise_name, sessions,
           list_reduce(
               list({{'level': total_volume_kg, 'missed': 0::DOUBLE}} ORDER BY session_no),
               lambda state, next: {{'level': state.level + 0.3::DOUBLE * (next.level - state.level),
                                     'missed': state.missed + abs(next.level - state.level)}}
           ) AS final
    FROM dated GROUP BY ALL
)
SELECT athlete_id, exercise_name, sessions, final.level AS level_kg, final.missed / nullif(sessions - 1, 0) AS mae_kg
FROM folded
"""
