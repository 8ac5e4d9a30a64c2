"""Tests for document flattening and ingest job outputs."""

import json

from liftcast.ingest.documents import flatten
from liftcast.plans import ingest as jobs
from liftcast.sources.tables import read_input, table_path
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    read_quarantined_rows,
    collect_tuples,
)
from tests.rows import (
    BENCH,
    day,
    make_document,
    entry,
    make_fetched_workout,
    page,
    write_rows,
)


def test_flatten_aggregates_set_totals(table):
    cases = [
        ([(80, 10)], (1, 10, 800.0, 80.0)),
        ([(40, 10), (80, 8), (82.5, 5)], (3, 23, 1452.5, 63.15)),
        ([(None, 8), (None, 8)], (2, 16, 0.0, 0.0)),
        ([(None, None)], (1, 0, 0.0, 0.0)),
        ([], (0, 0, 0.0, 0.0)),
        ([(2.675, 1)], (1, 1, 2.67, 2.67)),
        ([(0.125, 1)], (1, 1, 0.12, 0.12)),
        ([(-20, 5)], (1, 5, -100.0, -20.0)),
        ([(1, 2**31 - 1)] * 2, (2, 2**32 - 2, 2**32 - 2, 1.0)),
    ]
    workout = make_fetched_workout(
        make_document("w", day(0), *[entry(BENCH, *sets) for sets, _ in cases]), day(1)
    )
    sessions_df = flatten(
        table(
            "workouts",
            [workout, make_fetched_workout(make_document("empty", day(0)), day(1))],
        )
    )
    actual = collect_tuples(
        sessions_df,
        "exercise_pos",
        "total_sets",
        "total_reps",
        "total_volume_kg",
        "avg_weight_kg",
    )
    assert actual == [(position, *totals) for position, (_, totals) in enumerate(cases)]


def test_flatten_fills_defaults_for_null_array_elements(table):
    workouts_df = table(
        "workouts",
        [
            make_fetched_workout(
                make_document("w", day(0), None, {"sets": [None]}, title=None), day(1)
            )
        ],
    )
    null_exercise_row, null_set_row = sorted(
        collect_dicts(flatten(workouts_df)), key=lambda row: row["exercise_pos"]
    )
    values = [
        null_exercise_row[name]
        for name in ("workout_title", "exercise_name", "superset_id", "set_details")
    ]
    assert values == ["", "", None, "[]"]
    assert json.loads(null_set_row["set_details"]) == [
        {"set_type": "", "weight_kg": 0, "reps": 0, "rpe": None}
    ]


def test_ingest_uses_latest_complete_export_and_reports_metrics(spark, tmp_path):
    deleted, first, second = (
        make_document(f"w{n}", day(n), entry(BENCH, (50, 10)), mood="good")
        for n in range(3)
    )
    pages = [
        page(day(10), 1, 1, deleted),
        page(day(11), 1, 2, first),
        page(day(11), 2, 2, second),
        page(day(11), 2, 2, second),
        page(day(12), 1, 2, first),
        page(day(12), 2, 2, http_status=500),
        page(day(13), 1, 1),
        page(day(14), 2, 2, second),
    ]
    output_dir = tmp_path / "out"
    result = jobs.ingest_exports(
        spark, write_rows(tmp_path / "pages", "workout_pages", pages), output_dir
    )

    assert collect_tuples(result.rows, "workout_id") == [("w1",), ("w2",)]
    sessions_df = read_input(spark, output_dir, "exercise_sessions")
    assert collect_tuples(sessions_df, "workout_id", "total_volume_kg") == [
        ("w1", 500),
        ("w2", 500),
    ]
    metrics = [
        "workouts",
        "sessions",
        "distinct_names",
        "first_start",
        "last_start",
        "top_exercises",
    ]
    expected = [2, 2, 1, "2024-01-02 10:00:00", "2024-01-03 10:00:00", {BENCH: 2}]
    assert [result.report[name] for name in metrics] == expected
    assert collect_tuples(
        read_quarantined_rows(spark, output_dir, "incomplete_exports"), "reason"
    ) == [
        ("of 2 announced pages some are missing or failed",),
        ("page 1 failed or is missing",),
    ]
    files = (output_dir / result.report["raw_snapshot"]).glob("part-*")
    archived = [
        json.loads(line)["workout"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert sorted(archived, key=lambda workout: workout["id"]) == [first, second]


def test_ingest_writes_nothing_without_workouts(spark, tmp_path):
    pages_path = write_rows(tmp_path / "pages", "workout_pages", [page(day(0), 1, 1)])
    assert (
        jobs.ingest_exports(spark, pages_path, tmp_path / "out").report["workouts"] == 0
    )
    assert not (tmp_path / "out").exists()


def test_invalid_pages_are_deduplicated_and_quarantined_with_reason(spark, tmp_path):
    valid_page = page(day(0), 1, 4, make_document("w", day(0)))
    truncated_page = valid_page | {"page_no": 2, "body": valid_page["body"][:-1]}
    pages = [
        valid_page,
        truncated_page,
        truncated_page,
        page(day(0), 3, 4, http_status=429),
        page(day(0), 4, 4, http_status=None),
    ]
    result = jobs.read_pages(
        spark, write_rows(tmp_path / "pages", "workout_pages", pages), tmp_path / "out"
    )
    assert collect_tuples(result.rows, "page_no", "workout_id") == [(1, "w")]
    assert collect_tuples(
        read_quarantined_rows(spark, tmp_path / "out", "faulty_pages"),
        "page_no",
        "fault",
    ) == [
        (2, "malformed body"),
        (3, "refused with status 429"),
        (4, "no answer"),
    ]


def test_in_place_merge_is_idempotent(spark, awkward_dir, tmp_path):
    workouts_path = table_path(awkward_dir, "workouts")
    first_run = jobs.merge_workouts(
        spark, table_path(awkward_dir, "exercise_sessions"), workouts_path, tmp_path
    )
    second_run = jobs.merge_workouts(spark, tmp_path, workouts_path, tmp_path)
    assert second_run.report["version"] > first_run.report["version"]
    assert_same_rows(second_run.rows, first_run.rows)
