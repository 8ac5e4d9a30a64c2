"""Tests for CSV import and export, the raw archive, and the API client."""

import csv
import io
import json
import math
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from unittest.mock import MagicMock
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest

from liftcast.plans import ingest as jobs
from liftcast.queries import ingest as queries
from liftcast.sources import service
from liftcast.sources.archive import RawArchive
from liftcast.sources.service import ServiceResponse, HttpService
from liftcast.sources.session_csv import FILE_COLUMNS
from liftcast.sources.tables import read_input, read_table, table_path
from liftcast.sources.versions import get_feature_store
from liftcast.streaming.batches import read_file_stream
from liftcast.streaming.features import stream_feature_refresh
from tests.compare import assert_same_rows, read_quarantined_rows, collect_tuples
from tests.rows import BENCH, day, make_document, entry, make_webhook, write_rows

HEADER = ",".join(FILE_COLUMNS)


def make_csv_record(
    workout_id="w",
    title="Push",
    start="2024-01-01T23:30:00-01:00",
    sets="3",
    volume="1500.0",
):
    return f'{workout_id},{title},{start},,{BENCH},t1,,{sets},30,{volume},50,"[{{""reps"": 10}}]"'


def test_invalid_records_are_quarantined_without_affecting_valid_records(
    spark, rules, tmp_path
):
    # Synthetic data with intentionally malformed records.
    lines = [
        make_csv_record("kept", '"a,""b""\r\n \\"'),
        make_csv_record("words", sets="three"),
        make_csv_record("fraction", sets="3.0"),
        make_csv_record("endless", volume="1e999"),
        make_csv_record("not a number", volume="NaN"),
        make_csv_record("long") + ",extra",
        "short,record",
        make_csv_record("undated", ' 5" plate ', start="yesterday"),
        make_csv_record("cut")[:-4],
    ]
    csv_texts = [
        "\r\n".join([HEADER, *lines]),
        f"{HEADER}\n{make_csv_record('other')}\n",
        HEADER,
        "",
        None,
    ]
    files = [
        {"file_id": file_id, "athlete_id": 1, "csv_text": text}
        for file_id, text in enumerate(csv_texts)
    ]
    input_path = write_rows(tmp_path / "in", "session_files", files)
    result = jobs.load_session_files(spark, input_path, tmp_path / "out", rules)

    start = datetime(2024, 1, 2, 0, 30)
    assert collect_tuples(
        result.rows,
        "workout_id",
        "workout_title",
        "start_time",
        "workout_date",
        "muscle_group",
    ) == [
        ("kept", 'a,"b"\r\n \\', start, start.date(), "Chest"),
        ("other", "Push", start, start.date(), "Chest"),
        ("undated", ' 5" plate ', None, None, "Chest"),
    ]
    assert collect_tuples(
        read_quarantined_rows(spark, tmp_path / "out", "bad_records"),
        "file_id",
        "record_no",
        "fault",
    ) == [
        (0, 2, "sets or reps are not integers"),
        (0, 3, "sets or reps are not integers"),
        (0, 4, "weights are not finite numbers"),
        (0, 5, "weights are not finite numbers"),
        (0, 6, "13 fields instead of 12"),
        (0, 7, "2 fields instead of 12"),
        (0, 9, "quotes do not close"),
    ]
    assert read_input(spark, tmp_path / "out", "exercise_sessions").count() == 3


def test_session_file_parsing_matches_strict_csv_reader(spark, large_data_dir):
    expected = []
    for file in pq.read_table(table_path(large_data_dir, "session_files")).to_pylist():
        records = []
        with suppress(csv.Error):
            records.extend(
                csv.reader(io.StringIO(file["csv_text"] or "", newline=""), strict=True)
            )
        for fields in records[1:]:
            with suppress(ValueError):
                (
                    workout_id,
                    title,
                    _,
                    _,
                    name,
                    template,
                    superset,
                    sets,
                    reps,
                    volume,
                    weight,
                    details,
                ) = fields
                numeric_values = int(sets), int(reps), float(volume), float(weight)
                string_values = [
                    text or None
                    for text in (workout_id, title, template, superset, details)
                ]
                if all(map(math.isfinite, numeric_values)):
                    expected.append(
                        (file["file_id"], name, *string_values, *numeric_values)
                    )
    columns = [
        "file_id",
        "exercise_name",
        "workout_id",
        "workout_title",
        "exercise_template_id",
        "superset_id",
    ]
    columns += [
        "set_details",
        "total_sets",
        "total_reps",
        "total_volume_kg",
        "avg_weight_kg",
    ]
    assert Counter(
        collect_tuples(queries.load_session_files(spark, large_data_dir), *columns)
    ) == Counter(expected)


def test_imports_csv_and_json_files_for_single_athlete(spark, rules, tmp_path):
    (tmp_path / "log.csv").write_text(
        "\n".join([HEADER, make_csv_record(), make_csv_record(volume="900")])
    )
    result = jobs.load_session_files(
        spark, str(tmp_path / "log.csv"), tmp_path / "sessions", rules, athlete_id=7
    )
    assert collect_tuples(
        result.rows, "athlete_id", "exercise_pos", "total_volume_kg"
    ) == [(7, 0, 1500), (7, 1, 900)]

    (tmp_path / "log.json").write_text(
        json.dumps([make_document("a", day(0)), make_document("b", day(1))], indent=2)
    )
    jobs.import_documents(spark, str(tmp_path / "log.json"), 7, tmp_path / "raw")
    assert collect_tuples(
        read_input(spark, tmp_path / "raw", "workouts"), "athlete_id", "id"
    ) == [(7, "a"), (7, "b")]


def test_export_writes_standard_csv_and_rerun_replaces_it(spark, awkward_dir, tmp_path):
    sessions_path = table_path(awkward_dir, "exercise_sessions")
    first, second = (
        jobs.export_sessions(spark, sessions_path, tmp_path) for _ in range(2)
    )
    assert_same_rows(read_input(spark, tmp_path, "exercise_sessions"), first.rows)

    string_columns = ["workout_title", "exercise_name", "set_details"]
    actual = Counter()
    for path in (tmp_path / second.report["version"]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual.update(
                tuple(row[name] for name in string_columns)
                for row in csv.DictReader(file, strict=True)
            )
    assert actual == Counter(
        tuple(row[name] or "" for name in string_columns)
        for row in pq.read_table(sessions_path).to_pylist()
    )


def test_archive_round_trips_nested_fields_and_retains_earlier_snapshots(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        result = jobs.archive_workouts(
            spark, table_path(awkward_dir, "workouts"), tmp_path
        )
    assert collect_tuples(result.rows) == collect_tuples(
        read_table(spark, awkward_dir, "workouts")
    )
    assert len(list(tmp_path.glob("workouts_????????_??????"))) == 2


def test_archive_writes_nothing_for_empty_input(spark, empty_dir, tmp_path):
    jobs.archive_workouts(spark, table_path(empty_dir, "workouts"), tmp_path)
    assert not list(tmp_path.iterdir())


@dataclass(frozen=True)
class ScriptedService:
    """Service stub configured by fake API keys of the form ``<page count>/<failing page>``."""

    def page(self, api_key, page_no, page_size):
        page_count, failing_page = map(int, api_key.split("/"))
        workouts = [
            make_document(f"{page_no}-{index}", day(page_no), entry(BENCH))
            for index in range(page_size)
        ]
        return (
            ServiceResponse(429)
            if page_no == failing_page
            else ServiceResponse(
                200, json.dumps({"workouts": workouts, "page_count": page_count})
            )
        )

    def workout(self, api_key, workout_id):
        return (
            ServiceResponse(404)
            if workout_id == "gone"
            else ServiceResponse(200, json.dumps({"id": workout_id, "title": "Push"}))
        )


@pytest.fixture
def accounts(tmp_path):
    api_keys = {
        1: "1/0",
        2: "130/0",
        3: "5/3",
        4: "5/1",
        5: None,
        6: f"{2**31 - 1}/100",
    }
    return write_rows(
        tmp_path / "accounts",
        "accounts",
        [dict(athlete_id=n, api_key=key) for n, key in api_keys.items()],
    )


def test_api_failure_is_isolated_to_its_account(spark, accounts, tmp_path):
    result = jobs.fetch_accounts(
        spark, accounts, ScriptedService(), tmp_path / "pages", callers=3
    )
    assert collect_tuples(
        result.rows,
        "athlete_id",
        "status",
        "calls",
        "documents",
        "failed_page",
        "http_status",
        "error",
    ) == [
        (1, "complete", 1, 10, None, None, None),
        (2, "complete", 130, 1300, None, None, None),
        (3, "failed", 3, 0, 3, 429, "refused with status 429"),
        (4, "failed", 1, 0, 1, 429, "refused with status 429"),
        (5, "skipped", 0, 0, None, None, "no key"),
        (6, "failed", 100, 0, 100, 429, "refused with status 429"),
    ]
    archived_df = RawArchive(spark, tmp_path / "pages" / "polled").read()
    assert collect_tuples(archived_df.groupBy("athlete_id").count()) == [
        (1, 10),
        (2, 1300),
    ]
    failed_accounts_df = read_quarantined_rows(
        spark, tmp_path / "pages", "failed_accounts"
    )
    assert collect_tuples(failed_accounts_df, "athlete_id") == [(3,), (4,), (5,), (6,)]
    assert (
        jobs.ingest_exports(spark, tmp_path / "pages", tmp_path / "ingested").report[
            "workouts"
        ]
        == 1310
    )


def test_feature_stream_consumes_polled_pages(spark, accounts, rules, tmp_path):
    polled_at = datetime(2025, 4, 2, 6)
    result = jobs.fetch_accounts(
        spark, accounts, ScriptedService(), tmp_path / "pages", exported_at=polled_at
    )
    assert set(collect_tuples(result.rows, "exported_at")) == {(polled_at,)}
    pages_df = read_file_stream(
        spark, f"{tmp_path}/pages/workout_pages_*", "workout_pages"
    )
    stream_feature_refresh(pages_df, tmp_path / "store", rules).awaitTermination()
    assert collect_tuples(
        get_feature_store(spark, tmp_path / "store")
        .read()
        .groupBy("athlete_id")
        .count()
    ) == [(1, 10), (2, 1300)]


def test_webhook_workouts_are_fetched_once_each(spark, accounts, tmp_path):
    rows = [
        make_webhook(index, workout_id, day(0))
        for index, workout_id in enumerate(["a", "a", "gone", None])
    ]
    webhooks_path = write_rows(tmp_path / "notices", "workout_webhooks", rows)
    result = jobs.fetch_noticed_workouts(
        spark, webhooks_path, accounts, ScriptedService(), tmp_path / "raw", callers=2
    )
    assert collect_tuples(result.rows, "id", "title") == [("a", "Push")]
    assert collect_tuples(
        read_quarantined_rows(spark, tmp_path / "raw", "failed_calls")
    ) == [(1, "gone", 404)]


def test_http_client_sends_api_key_and_converts_errors_to_responses(monkeypatch):
    mock_response = MagicMock(status=200, read=lambda: "{é}".encode())
    mock_response.__enter__.return_value = mock_response
    mock_urlopen = MagicMock(
        side_effect=[
            mock_response,
            HTTPError("", 401, "Unauthorized", {}, None),
            URLError("timed out"),
        ]
    )
    monkeypatch.setattr(service, "urlopen", mock_urlopen)
    # The URL and API key are dummy values.
    client = HttpService("https://service.invalid/")
    api_key = "made-up-key"
    responses = [
        client.page(api_key, 2, 10),
        client.workout(api_key, "a/b"),
        client.page(api_key, 1, 10),
    ]
    assert responses == [
        ServiceResponse(200, "{é}"),
        ServiceResponse(401),
        ServiceResponse(),
    ]
    page_request, workout_request, _ = (
        call.args[0] for call in mock_urlopen.call_args_list
    )
    assert (
        page_request.full_url
        == "https://service.invalid/v1/workouts?page=2&pageSize=10"
    )
    assert workout_request.full_url == "https://service.invalid/v1/workouts/a%2Fb"
    assert page_request.get_header("Api-key") == api_key
