"""Small edge-case tables with many ties, duplicates, nulls and boundary values.

All text here is synthetic test data, and much of it is deliberately malformed.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import Row, day, page, make_session

EXERCISE_NAMES = [
    "Bench",
    "bench ",
    "Benhc",
    "Narrow Squat",
    "Squat",
    "Curl",
    "BANKDRÜCKEN",
    "Тяга",
    "Carry 🏋",
    'It\'s a "dip", 100% \\',
    " ",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    "Push",
    'a,"b"',
    "two\nlines",
    "c\r\nr\rx",
    " padded ",
    "\\",
    '\\"',
    "# note",
    "null",
]
EDGE_CASE_TEXTS += ["\u2028é\t", '"', "", None]
INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2024-02-30T10:00:00Z",
    "2024-01-05",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00:60",
    "2024-01-05T10:00:00.1234567",
    "2024-01-05T10:00:00+0200",
    " 2024-01-05T10:00:00",
    "2024-01-05T10:00:00\n",
    "2024-01-05t10:00:00z",
]
_EXACT_RULES = {
    "Squat": "Legs",
    "Benhc": "Triceps",
    'It\'s a "dip", 100% \\': "Chest",
    "Never logged": "Core",
}
_KEYWORD_RULES = {
    "row": "Back",
    "bench": "Chest",
    "narrow": "Legs",
    "curl": "Biceps",
    "drück": "Chest",
    "тя": "Back",
}
_INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html>",
    '{"workouts": [',
    "{'workouts': []}",
]
_INVALID_BODIES += ["{} {}", "{},{}", "[{}]"]
_INVALID_PAYLOADS = [
    None,
    "",
    "{}",
    '{"workoutId": 7}',
    '{"workoutId": null}',
    '{"workoutId": "w1"',
    '["w1"]',
    "w1",
]
_INVALID_PAYLOADS += [
    '{"workoutid": "w1"}',
    '{"workoutId": {"a": 1}}',
    '{"workoutId": "w1"} x',
    '[{"workoutId": "w1"}]',
]
_ATHLETE_IDS = [1, 1, 1, 2, 3, -4]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    rng = Random(seed)
    return {
        "exercise_sessions": _generate_sessions(rng),
        "workouts": _generate_workouts(rng),
        "workout_pages": _generate_pages(rng),
        "workout_webhooks": _generate_webhooks(rng),
        "prediction_requests": [
            _random_request_fields(rng)
            | {"request_id": i, "exercise_name": _random_requested_name(rng)}
            for i in range(300)
        ],
        "batch_requests": [
            _random_request_fields(rng)
            | {
                "batch_id": i,
                "exercises": _random_list(rng, lambda: _random_requested_name(rng)),
            }
            for i in range(150)
        ],
        "exercise_muscles": [
            {"exercise_name": name, "muscle_group": group}
            for name, group in _EXACT_RULES.items()
        ],
        "muscle_keywords": [
            {"priority": 10 * i - 20, "keyword": keyword, "muscle_group": group}
            for i, (keyword, group) in enumerate(_KEYWORD_RULES.items())
        ],
    }


def _random_timestamp(rng: Random, days: int = 100) -> datetime:
    """Return a random timestamp, biased toward ties and values on either side of midnight."""
    return day(rng.randrange(days)) + rng.choice(
        [timedelta(0), timedelta(hours=14), timedelta(0, 50_400, -1)]
    )


def _random_timestamp_string(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([*INVALID_TIMESTAMPS, None])
    naive_timestamp = (
        _random_timestamp(rng).replace(tzinfo=None).isoformat(rng.choice("T "))
    )
    return naive_timestamp + rng.choice(
        ["", "Z", "+05:30", "-00:30", "-11:00", "+23:59"]
    )


def _random_list(rng: Random, make_item) -> list | None:
    return (
        None if rng.random() < 0.08 else [make_item() for _ in range(rng.randrange(5))]
    )


def _with_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    duplicated_rows = rows + rng.choices(rows, k=len(rows) // 6) + rows[:1] * 25
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _generate_sessions(rng: Random) -> list[Row]:
    rows = [make_session(day(50), "Bench", 800, workout_id="copied often")]
    for i in range(260):
        start = None if rng.random() < 0.04 else _random_timestamp(rng)
        end = start and rng.choice(
            [None, *(start + timedelta(hours=hours) for hours in (-1, 0, 1, 14, 60))]
        )
        workout = {
            "athlete_id": rng.choice(_ATHLETE_IDS),
            "workout_id": f"w{i}",
            "end_time": end,
        }
        for position in rng.sample(range(12), rng.randint(1, 4)):
            name = rng.choice(["Bench"] * 5 + EXERCISE_NAMES)
            volume = rng.choice(
                [
                    0,
                    -120.5,
                    99_999.99,
                    *(rng.randrange(200_000) / 100 for _ in range(9)),
                ]
            )
            details = {
                "exercise_pos": position,
                "workout_title": rng.choice(EDGE_CASE_TEXTS),
                "exercise_template_id": rng.choice(
                    [None, "", f"t{EXERCISE_NAMES.index(name) // 2}"]
                ),
                "superset_id": rng.choice([None, "", "a", "a", "b"]),
                "total_sets": rng.randrange(5),
                "total_reps": rng.choice([0, -3, 8, 29, 31]),
                "set_details": _random_set_details(rng),
            }
            rows.append(make_session(start, name, volume, **workout, **details))
    single_session_rows = [
        make_session(None, athlete_id=5),
        make_session(day(3), "Bench", athlete_id=6),
        make_session(day(-20_000), athlete_id=7),
    ]
    return _with_duplicates(rng, rows) + single_session_rows


def _random_set_details(rng: Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(
            [
                "",
                "null",
                "[null]",
                '[{"weight_kg": 900, "reps": 1}',
                '{"weight_kg": 900, "reps": 1}',
            ]
        )
    sets = [_random_set(rng) or {} for _ in range(rng.randrange(4))]
    return json.dumps(
        [set_record | {"set_type": set_record.get("type")} for set_record in sets]
    )


def _random_set(rng: Random) -> Row | None:
    if rng.random() < 0.05:
        return None
    return {
        "index": rng.randrange(9),
        "type": rng.choice(["normal", "normal", "warmup", "Warmup", "", None]),
        "weight_kg": rng.choice(
            [
                None,
                0.0,
                -20.0,
                2.675,
                0.125,
                1.005,
                100 / 2.20462,
                rng.randrange(800) / 4,
            ]
        ),
        "reps": rng.choice([None, 0, -1, 1, 1, 7, 12]),
        "distance_meters": rng.choice([None, None, 0.0, -5.0, 400.5]),
        "duration_seconds": rng.choice([None, None, 0, -5, 90]),
        "rpe": rng.choice([None, 0.5, 1.0, 10.0, 11.0]),
    }


def _random_exercise(rng: Random) -> Row | None:
    if rng.random() < 0.05:
        return None
    return {
        "index": rng.randrange(9),
        "title": rng.choice(["Bench"] * 5 + EXERCISE_NAMES),
        "notes": rng.choice(EDGE_CASE_TEXTS),
        "exercise_template_id": rng.choice([None, "", "t1"]),
        "superset_id": rng.choice([None, "", "a"]),
        "sets": _random_list(rng, lambda: _random_set(rng)),
    }


def _random_document(rng: Random, workout_id: str) -> Row:
    return {
        "id": workout_id,
        "title": rng.choice(EDGE_CASE_TEXTS),
        "description": rng.choice(EDGE_CASE_TEXTS),
        "start_time": _random_timestamp_string(rng),
        "end_time": _random_timestamp_string(rng),
        "updated_at": rng.choice(
            [None, "2024-05-01T10:00:00Z", "2024-05-01T10:00:00+00:00"]
        ),
        "exercises": _random_list(rng, lambda: _random_exercise(rng)),
    }


def _random_fetch_time(rng: Random) -> datetime:
    return day(110) + timedelta(
        hours=rng.choice([0, 1, 2, 24, 25, 26, *range(0, 400, 9)])
    )


def _generate_workouts(rng: Random) -> list[Row]:
    workout_ids = ["w1"] * 30 + [f"w{i}" for i in range(60)] + [""]
    fetch_keys = dict.fromkeys(
        (rng.choice([1, 1, 2, 8]), rng.choice(workout_ids), _random_fetch_time(rng))
        for _ in range(220)
    )
    rows = [
        _random_document(rng, workout_id)
        | {"athlete_id": athlete_id, "fetched_at": fetched_at}
        for athlete_id, workout_id, fetched_at in fetch_keys
    ]
    return _with_duplicates(rng, rows)


def _generate_pages(rng: Random) -> list[Row]:
    rows = []
    for athlete_id in range(1, 13):
        workouts_by_id = {}
        for exported_at in map(day, range(110, 110 + (14 if athlete_id == 1 else 3))):
            workouts_by_id |= {
                f"w{n}": _random_document(rng, f"w{n}") | {"unknown": [{}]}
                for n in rng.sample(range(30), 9)
            }
            workouts_by_id.pop(rng.choice(list(workouts_by_id)))
            page_count = rng.choice([None, 0, 1, 2, 3, 3])
            for page_no in range(
                rng.choice([0, 1, 1, 1, 1, 2]), rng.choice([3, 4, 4, 5])
            ):
                page_workouts = rng.choices(
                    list(workouts_by_id.values()), k=rng.choice([0, 6, 10])
                )
                faults = [
                    {"http_status": rng.choice([429, None])},
                    {"body": rng.choice(_INVALID_BODIES)},
                ]
                fault = rng.choice(faults)
                valid_page = page(
                    exported_at,
                    page_no,
                    page_count,
                    *page_workouts,
                    athlete_id=athlete_id,
                )
                body_variant = rng.choice(
                    [valid_page["body"]] * 6
                    + [json.dumps(json.loads(valid_page["body"]), indent=1), "{}"]
                )
                rows.append(
                    valid_page
                    | (fault if rng.random() < 0.15 else {"body": body_variant})
                )
    rows += [
        page(day(110), 1, 1, athlete_id=100 + i, body=body)
        for i, body in enumerate(_INVALID_BODIES)
    ]
    return _with_duplicates(rng, rows) + [
        page(day(110), 1, 2**31 - 1, _random_document(rng, "w1"), athlete_id=99)
    ]


def _generate_webhooks(rng: Random) -> list[Row]:
    workout_ids = ["w1"] * 30 + [f"w{i}" for i in range(70)] + ["W1", ""]
    payloads = _INVALID_PAYLOADS * 2 + [
        json.dumps({"workoutId": rng.choice(workout_ids), "x": 1}) for _ in range(200)
    ]
    return [
        dict(
            delivery_id=i,
            athlete_id=rng.choice([1, 1, 2, 3]),
            received_at=_random_fetch_time(rng),
            payload=payload,
        )
        for i, payload in enumerate(payloads)
    ]


def _random_requested_name(rng: Random) -> str | None:
    return rng.choice(
        ["Bench"] * 12
        + EXERCISE_NAMES
        + ["Bnch", "Carry 🏃", "x", "Nothing like the others"]
    )


def _random_request_fields(rng: Random) -> Row:
    return {
        "athlete_id": rng.choice(_ATHLETE_IDS * 2 + [5, 6, 9]),
        "received_at": _random_timestamp(rng, 110),
        "planned_time": rng.choice([None, _random_timestamp_string(rng)]),
    }
