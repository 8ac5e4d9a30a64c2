"""Builders for test input rows. Unspecified fields get typical default values."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from liftcast.sources.tables import TABLE_SCHEMAS, table_path

Row = dict[str, Any]

BENCH = "Bench Press (Barbell)"


def parse_utc(text: str) -> datetime:
    """Parse ``MM-DD HH:MM`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2024-01-01 10:00 UTC."""
    return parse_utc("01-01 10:00") + timedelta(days=number)


def make_session(
    start: datetime | None,
    name: str | None = BENCH,
    volume: float = 1000.0,
    **other: Any,
) -> Row:
    reps = other.get("total_reps", 20)
    return {
        "athlete_id": 1,
        "workout_id": f"{name} at {start}",
        "exercise_pos": 0,
        "start_time": start,
        "exercise_name": name,
        "total_sets": 2,
        "total_reps": reps,
        "total_volume_kg": float(volume),
        "avg_weight_kg": round(volume / reps, 2) if reps > 0 else 0.0,
        "set_details": "[]",
    } | other


def entry(title: str | None, *sets: tuple[float | None, int | None]) -> Row:
    return {
        "title": title,
        "sets": [
            {"type": "normal", "weight_kg": weight, "reps": reps}
            for weight, reps in sets
        ],
    }


def make_document(
    workout_id: str, start: datetime, *exercises: Row, **other: Any
) -> Row:
    return {
        "id": workout_id,
        "title": "Workout",
        "start_time": start.isoformat(),
        "exercises": list(exercises),
    } | other


def make_fetched_workout(
    workout: Row, fetched_at: datetime, athlete_id: int = 1
) -> Row:
    return workout | {"athlete_id": athlete_id, "fetched_at": fetched_at}


def page(
    exported_at: datetime,
    page_no: int,
    page_count: int | None,
    *documents: Row,
    **other: Any,
) -> Row:
    body = json.dumps(
        {"workouts": documents, "page": page_no, "page_count": page_count}
    )
    return {
        "athlete_id": 1,
        "exported_at": exported_at,
        "page_no": page_no,
        "http_status": 200,
        "body": body,
    } | other


def make_webhook(
    delivery_id: int, workout_id: str, received_at: datetime, **other: Any
) -> Row:
    payload = json.dumps({"workoutId": workout_id})
    return {
        "delivery_id": delivery_id,
        "athlete_id": 1,
        "received_at": received_at,
        "payload": payload,
    } | other


def make_request(
    request_id: int, name: str | None, received_at: datetime, **other: Any
) -> Row:
    return {
        "request_id": request_id,
        "athlete_id": 1,
        "received_at": received_at,
        "exercise_name": name,
    } | other


def write_rows(path: Path | str, table_name: str, rows: Iterable[Row]) -> str:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write every source table to ``folder``. Omitted tables are written with no rows."""
    for name in TABLE_SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def make_regular_sessions(days: int = 100, athlete_id: int = 1) -> list[Row]:
    """Build sessions for two exercises every other day, enough data to train a model."""
    return [
        make_session(day(number), name, volume + 5 * number, athlete_id=athlete_id)
        for number in range(0, days, 2)
        for name, volume in [(BENCH, 1000), ("Spider Curl", 200)]
    ]
