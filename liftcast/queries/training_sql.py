"""DuckDB SQL equivalents of the training data queries."""

from itertools import combinations

from liftcast.queries.shared_sql import FEATURES_CTE, IS_COMPLETE, round_sql
from liftcast.schemas import FEATURES, NUMERIC_FEATURES, VARIABLES

_INPUTS = ", ".join(
    name if name == "muscle_group" else f"{name}::DOUBLE AS {name}" for name in FEATURES
)

EXAMPLES_CTE = f"""{FEATURES_CTE},
examples AS MATERIALIZED (
    SELECT athlete_id, workout_id, exercise_pos, workout_date,
           if(workout_date <= max(workout_date) OVER () - 30, 'train', 'test') AS split, total_volume_kg, {_INPUTS}
    FROM features WHERE {IS_COMPLETE}
), train AS (FROM examples WHERE split = 'train'), test AS (FROM examples WHERE split = 'test')"""

TRAINING_SET = f"WITH {EXAMPLES_CTE} FROM examples"

SPLIT_SUMMARY = f"""
WITH {EXAMPLES_CTE}
SELECT split, count(athlete_id) AS samples, count(DISTINCT athlete_id) AS athletes,
       count(DISTINCT workout_date) AS distinct_dates, min(workout_date) AS start_date, max(workout_date) AS end_date,
       count(athlete_id) < least_rows AS too_small
FROM (VALUES ('train', 1), ('test', 30)) sides(split, least_rows) LEFT JOIN examples USING (split)
GROUP BY split, least_rows
"""

_Z_SCORES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train) AS z_{name}"""
    for name in NUMERIC_FEATURES
)

ENCODED_FEATURES = f"""
WITH {EXAMPLES_CTE}, seen AS (
    SELECT list_sort(list(DISTINCT muscle_group)) AS muscles, list_sort(list(DISTINCT day_of_week)) AS weekdays
    FROM train HAVING count(*) > 0
)
SELECT athlete_id, workout_id, exercise_pos, split, (list_position(muscles, muscle_group) - 1)::INT AS muscle_slot,
       (len(muscles) + list_position(weekdays, day_of_week) - 1)::INT AS weekday_slot,
       (len(muscles) + len(weekdays) + 14)::INT AS width, {_Z_SCORES}
FROM examples, seen
"""

BASELINE_METRICS = f"""
WITH {EXAMPLES_CTE}, errors AS (
    SELECT baseline, unnest([muscle_group, 'all']) AS segment, total_volume_kg AS label, forecast - label AS error
    FROM (UNPIVOT test ON prev_session_volume, rolling_3s_avg_volume, rolling_5s_avg_volume
          INTO NAME baseline VALUE forecast)
)
SELECT baseline, segment, count(*) AS samples, {round_sql("sqrt(avg(error * error))", 4)} AS test_rmse,
       {round_sql("avg(abs(error))", 4)} AS test_mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(label) = max(label) THEN (max(abs(error)) = 0)::DOUBLE
            ELSE {round_sql("1 - avg(error * error) / var_pop(label)", 4)} END AS test_r2
FROM errors GROUP BY baseline, segment
"""

FEATURE_DRIFT = f"""
WITH {EXAMPLES_CTE}, observed AS (
    SELECT feature, if(split = 'train', value, NULL) AS in_train, if(split = 'test', value, NULL) AS in_test,
           {round_sql("value", 9)} AS tied
    FROM (UNPIVOT examples ON {", ".join(VARIABLES)} INTO NAME feature VALUE value)
), gaps AS (
    SELECT *, count(in_train) OVER up_to / nullif(count(in_train) OVER whole, 0)
              - count(in_test) OVER up_to / nullif(count(in_test) OVER whole, 0) AS gap
    FROM observed WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY tied)
)
SELECT feature, avg(in_train) AS train_mean, avg(in_test) AS test_mean, stddev_pop(in_train) AS train_stddev,
       stddev_pop(in_test) AS test_stddev, max(abs(gap)) AS ks_distance
FROM (SELECT unnest({VARIABLES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature
"""

_PAIR_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS samples,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation FROM train"""
    for a, b in combinations(sorted(VARIABLES), 2)
)

FEATURE_CORRELATIONS = f"WITH {EXAMPLES_CTE} {_PAIR_CORRELATIONS}"
