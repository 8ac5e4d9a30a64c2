"""Golden dataset: a short workout history for one athlete, with hand-computed expected features."""

from tests.rows import BENCH, parse_utc, make_session

PULL_UP = "Pull Up"
CROSSOVER = "Cable Chest Crossover"
CARRY = "Farmer Carry"

SESSIONS = [
    make_session(
        parse_utc(start),
        name,
        volume,
        workout_id=workout_id,
        exercise_pos=position,
        total_sets=sets,
        total_reps=reps,
    )
    for workout_id, position, start, name, sets, reps, volume in [
        ("w1", 0, "01-01 10:00", BENCH, 3, 30, 1500),
        ("w1", 1, "01-01 10:00", PULL_UP, 2, 16, 0),
        ("w2", 0, "01-02 18:00", CROSSOVER, 2, 20, 400),
        ("w2", 1, "01-02 18:00", CARRY, 1, 10, 300),
        ("w3", 0, "01-08 10:00", BENCH, 3, 30, 1650),
        ("w4", 0, "01-08 22:00", BENCH, 2, 20, 1200),
        ("w4", 1, "01-08 22:00", CARRY, 1, 10, 350),
        ("w5", 0, "01-14 10:00", BENCH, 3, 30, 1800),
        ("w5", 1, "01-14 10:00", PULL_UP, 2, 18, 0),
        ("w6", 0, "01-29 10:00", BENCH, 3, 30, 1950),
        ("w6", 1, "01-29 10:00", BENCH, 1, 15, 600),
        ("w7", 0, "02-04 10:00", BENCH, 4, 31, 1910),
    ]
]

CHECKED_FEATURES = [
    "rolling_7d_volume_same_muscle",
    "days_since_last_exercise",
    "prev_session_volume",
    "rolling_3s_avg_volume",
    "rolling_5s_avg_volume",
    "volume_trend",
    "rolling_7d_total_volume",
    "rolling_28d_total_volume",
    "workouts_last_7d",
    "workouts_last_28d",
    "day_of_week",
    "hour_of_day",
]

EXPECTED_FEATURES = [
    (0, None, None, None, None, None, 0, 0, 0, 0, 0, 10),
    (0, None, None, None, None, None, 0, 0, 0, 0, 0, 10),
    (1500, None, None, None, None, None, 1500, 1500, 1, 1, 1, 18),
    (0, None, None, None, None, None, 1500, 1500, 1, 1, 1, 18),
    (400, 7, 1500, 1500, 1500, None, 700, 2200, 1, 2, 0, 10),
    (400, 0.5, 1650, 1575, 1575, 150, 700, 2200, 1, 2, 0, 22),
    (0, 37 / 6, 300, 300, 300, None, 700, 2200, 1, 2, 0, 22),
    (2850, 5.5, 1200, 1450, 1450, -150, 3200, 5400, 1, 3, 6, 10),
    (0, 13, 0, 0, 0, None, 3200, 5400, 1, 3, 6, 10),
    (0, 15, 1800, 1550, 1537.5, 100, 0, 5700, 0, 3, 0, 10),
    (0, 0, 1950, 1650, 1620, 100, 0, 5700, 0, 3, 0, 10),
    (2550, 6, 600, 1450, 1440, -200, 2550, 7550, 1, 3, 6, 10),
]
