"""End-to-end CLI tests, from ingesting export pages to serving a prediction."""

import json

import pytest

from liftcast.cli import JOBS, main
from liftcast.streaming.ingest import get_daily_volume_table
from tests.compare import collect_tuples
from tests.rows import (
    BENCH,
    day,
    make_document,
    entry,
    make_fetched_workout,
    page,
    write_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return json.loads(captured.out) if exit_code == 0 else captured.err

    return run_command


@pytest.mark.parametrize("job", JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_end_to_end_from_export_pages_to_prediction(run, tmp_path):
    workouts = [
        make_document(f"w{n}", day(n), entry(BENCH, (50, 10), (50, 10)), entry("Yoga"))
        for n in range(0, 80, 2)
    ]
    pages_path = write_rows(
        tmp_path / "pages", "workout_pages", [page(day(80), 1, 1, *workouts)]
    )
    report = run(
        "daily-update",
        "--pages",
        pages_path,
        "--output",
        tmp_path,
        "--trees",
        2,
        "--max-depth",
        1,
    )
    assert (
        report["ingest"]["workouts"],
        report["features"]["unmapped_rows"],
        report["rows_written"],
    ) == (40, 40, 2)

    common_args = ["--store", tmp_path / "features", "--athlete-id", 1]
    assert run("list-exercises", *common_args, "--count", 1) == {
        "last_trained": {BENCH: "2024-03-19"}
    }
    ask_args = [
        "ask",
        *common_args,
        "--models",
        tmp_path / "models",
        "--planned-at",
        "2024-03-22T18:00+02:00",
        "--exercises",
    ]
    response = run(*ask_args, "Yoga", BENCH)
    (prediction,) = response["answers"]
    assert [
        prediction[name]
        for name in ("estimated_weight_kg", "estimated_sets", "estimated_reps_per_set")
    ] == [50, 2, 10]
    assert (prediction["features_used"]["hour_of_day"], response["skipped"]) == (
        18,
        "Yoga: Missing features: muscle_group",
    )
    assert "no dated session of: Plank" in run(*ask_args, BENCH, "Plank")


def test_cli_runs_streams_and_queries(spark, run, tmp_path, data_dir):
    write_rows(
        tmp_path / "inbox" / "first",
        "workouts",
        [make_fetched_workout(make_document("w", day(0), entry(BENCH)), day(1))],
    )
    assert (
        run(
            "stream-daily-volume",
            "--documents",
            tmp_path / "inbox",
            "--output",
            tmp_path,
        )["last_batch"]
        == 0
    )
    assert collect_tuples(get_daily_volume_table(spark, tmp_path).read()) == [
        (1, day(0).date(), 1, 1, 0)
    ]
    assert run(
        "run-query",
        "--name",
        "muscle_rule_usage",
        "--data-dir",
        data_dir,
        "--output",
        tmp_path,
    )["rows_written"]


def test_missing_input_reports_clear_error(run, tmp_path):
    assert "No finished version of features" in run(
        "train-model", "--store", tmp_path, "--models", tmp_path
    )
