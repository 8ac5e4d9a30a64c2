"""Schemas and column lists shared by all jobs.

A *session* is one exercise entry in one workout. A *history* is one athlete's dated sessions for one exact
exercise name. *Volume* is weight times reps, summed over sets.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()
FLAG = BooleanType()


def build_struct(*parents: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parents``, followed by the keyword ``fields``."""
    parent_fields = [field for parent in parents for field in parent.fields]
    return StructType(
        parent_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


SET = build_struct(
    index=INT,
    type=TEXT,
    weight_kg=DOUBLE,
    reps=INT,
    distance_meters=DOUBLE,
    duration_seconds=INT,
    rpe=DOUBLE,
)
EXERCISE = build_struct(
    index=INT,
    title=TEXT,
    notes=TEXT,
    exercise_template_id=TEXT,
    superset_id=TEXT,
    sets=ArrayType(SET),
)
DOCUMENT = build_struct(
    id=TEXT,
    title=TEXT,
    description=TEXT,
    start_time=TEXT,
    end_time=TEXT,
    updated_at=TEXT,
    created_at=TEXT,
    exercises=ArrayType(EXERCISE),
)
WORKOUTS = build_struct(build_struct(athlete_id=LONG), DOCUMENT, fetched_at=INSTANT)
PAGES = build_struct(
    athlete_id=LONG, exported_at=INSTANT, page_no=INT, http_status=INT, body=TEXT
)
ACCOUNTS = build_struct(athlete_id=LONG, api_key=TEXT)
WEBHOOKS = build_struct(
    delivery_id=LONG, athlete_id=LONG, received_at=INSTANT, payload=TEXT
)
SESSION_FILES = build_struct(file_id=LONG, athlete_id=LONG, csv_text=TEXT)
REQUESTS = build_struct(
    request_id=LONG,
    athlete_id=LONG,
    received_at=INSTANT,
    exercise_name=TEXT,
    planned_time=TEXT,
)
BATCH_REQUESTS = build_struct(
    batch_id=LONG,
    athlete_id=LONG,
    received_at=INSTANT,
    exercises=ArrayType(TEXT),
    planned_time=TEXT,
)
EXACT_RULES = build_struct(exercise_name=TEXT, muscle_group=TEXT)
KEYWORD_RULES = build_struct(priority=LONG, keyword=TEXT, muscle_group=TEXT)

SESSIONS = build_struct(
    athlete_id=LONG,
    workout_id=TEXT,
    exercise_pos=INT,
    workout_title=TEXT,
    start_time=INSTANT,
    end_time=INSTANT,
    exercise_name=TEXT,
    exercise_template_id=TEXT,
    superset_id=TEXT,
    total_sets=LONG,
    total_reps=LONG,
    total_volume_kg=DOUBLE,
    avg_weight_kg=DOUBLE,
    set_details=TEXT,
)
MODEL_INPUT = build_struct(
    muscle_group=TEXT,
    rolling_7d_volume_same_muscle=DOUBLE,
    days_since_last_exercise=DOUBLE,
    prev_session_volume=DOUBLE,
    prev_session_avg_weight=DOUBLE,
    prev_session_total_sets=LONG,
    prev_session_total_reps=LONG,
    rolling_3s_avg_volume=DOUBLE,
    rolling_5s_avg_volume=DOUBLE,
    volume_trend=DOUBLE,
    rolling_7d_total_volume=DOUBLE,
    rolling_28d_total_volume=DOUBLE,
    workouts_last_7d=LONG,
    workouts_last_28d=LONG,
    day_of_week=INT,
    hour_of_day=INT,
)
FEATURE_TABLE = build_struct(
    SESSIONS,
    build_struct(workout_date=DATE, prev_session_start_time=INSTANT),
    MODEL_INPUT,
)

LABEL = "total_volume_kg"
FEATURES = MODEL_INPUT.fieldNames()
CATEGORICAL_FEATURES = ["muscle_group", "day_of_week"]
NUMERIC_FEATURES = [name for name in FEATURES if name not in CATEGORICAL_FEATURES]
VARIABLES = [LABEL, *NUMERIC_FEATURES]

DOCUMENT_KEY = ["athlete_id", "id"]
WORKOUT_KEY = ["athlete_id", "workout_id"]
SESSION_KEY = [*WORKOUT_KEY, "exercise_pos"]
SESSION_SUMMARY_COLUMNS = [*SESSION_KEY, "exercise_name", "start_time", LABEL]
HISTORY_KEY = ["athlete_id", "exercise_name"]
HISTORY_ORDER = ["start_time", "workout_id", "exercise_pos"]
DAY_KEY = ["athlete_id", "workout_date"]
REQUEST_ID_COLUMNS = ["request_id", *HISTORY_KEY]
EXPORT_KEY = ["athlete_id", "exported_at"]
PAGE_KEY = [*EXPORT_KEY, "page_no"]
