"""Streaming tests with late, updated and duplicate input, a failure at each write, and a restart per input batch."""

import shutil
from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftcast.features.definitions import get_dated_sessions
from liftcast.models.forest import ForestSettings
from liftcast.models.registry import ModelRegistry
from liftcast.plans.features import publish_features, publish_serving_state
from liftcast.plans.outputs import Workspace
from liftcast.plans.prediction import predict_requests
from liftcast.plans.training import train_model
from liftcast.schemas import FEATURE_TABLE
from liftcast.serving.state import build_history_states, serving_state
from liftcast.sources.layers import BUCKET_ROWS_SETTING, Layer
from liftcast.sources.tables import table_path
from liftcast.sources.versions import (
    get_feature_store,
    get_serving_state_table,
    session_table,
)
from liftcast.streaming import features, ingest, requests
from liftcast.streaming.batches import read_file_stream
from tests import golden
from tests.compare import assert_same_rows, count_rows_on_disk, collect_tuples
from tests.rows import (
    BENCH,
    parse_utc,
    day,
    make_document,
    entry,
    make_fetched_workout,
    make_webhook,
    page,
    make_request,
    make_session,
    make_regular_sessions,
    write_rows,
)
from tests.stops import stopping_before


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file of rows to a table's source directory and returns its streaming DataFrame."""
    file_ids = count()

    def write_input_file(table_name, rows):
        # Write to a hidden file first: a running query ignores it, so it never reads a partial file.
        staging_path = tmp_path / table_name / ".draft"
        write_rows(staging_path, table_name, rows)
        staging_path.rename(staging_path.with_name(f"{next(file_ids)}.parquet"))
        return read_file_stream(spark, str(tmp_path / table_name), table_name)

    return write_input_file


@pytest.fixture
def catch_up(monkeypatch, output):
    """Return a helper that runs a streaming query until all available input is processed.

    If table kinds are given, it first injects a failure before each is published, and finally replays the last batch.
    """

    def run(start_query, *fail_before):
        for kind in fail_before:
            with stopping_before(monkeypatch, kind), pytest.raises(
                StreamingQueryException, match="StagedStop"
            ):
                start_query().awaitTermination()
        query = start_query()
        query.awaitTermination()
        if fail_before:
            replay_last_batch(start_query, query, output)

    return run


def replay_last_batch(start_query, finished_query, output):
    """Restart a query as if it had failed after its last batch's writes but before the checkpoint commit."""
    batch_id = finished_query.lastProgress["batchId"]
    (commits_dir,) = Path(output).glob("streams/*/progress/commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        batch_id
    ]


def test_feature_refresh_uses_latest_complete_export(
    spark, deliver, catch_up, rules, output
):
    def process_batch(*pages, fail_before=()):
        stream_df = deliver("workout_pages", pages)
        catch_up(
            lambda: features.stream_feature_refresh(stream_df, output, rules),
            *fail_before,
        )
        features_df = get_feature_store(spark, output).read_or_empty(FEATURE_TABLE)
        return collect_tuples(
            features_df, "athlete_id", "workout_id", "prev_session_volume"
        )

    first, second, deleted = (
        make_document(workout_id, day(n), entry(BENCH, (10, 10)))
        for n, workout_id in enumerate("abc")
    )
    edited = make_document("a", day(0), entry(BENCH, (70, 10)))
    pages = (
        page(day(12), 2, 2, second),
        page(day(11), 1, 1, first, deleted),
        page(day(9), 1, 1, first, athlete_id=2),
    )
    assert process_batch(*pages) == [(1, "a", None), (1, "c", 100), (2, "a", None)]
    expected = [(1, "a", None), (1, "b", 700), (2, "a", None)]
    assert (
        process_batch(
            page(day(12), 1, 2, edited), fail_before=["page_summaries", "features"]
        )
        == expected
    )
    assert (
        process_batch(
            page(day(10), 1, 1, deleted),
            page(day(13), 1, 1),
            page(day(14), 1, 2, deleted),
        )
        == expected
    )
    assert len(list(get_feature_store(spark, output).versions())) == 2


def test_daily_volume_retracts_moved_and_emptied_workouts(
    spark, deliver, catch_up, output
):
    def process_batch(*documents, fail_before=()):
        stream_df = deliver("workouts", documents)
        catch_up(lambda: ingest.stream_daily_volume(stream_df, output), *fail_before)
        return collect_tuples(
            ingest.get_daily_volume_table(spark, output).read().drop("athlete_id")
        )

    def make_version(workout_id, start_day, fetch_day, *weights):
        return make_fetched_workout(
            make_document(
                workout_id,
                day(start_day),
                *[entry(BENCH, (weight, 1)) for weight in weights],
            ),
            day(fetch_day),
        )

    first_batch = [
        make_version("a", 0, 5, 0.1, 0.2),
        make_version("b", 0, 5, 7),
        make_version("c", 1, 5, 9),
    ]
    assert process_batch(*first_batch) == [
        (day(0).date(), 2, 3, 7.3),
        (day(1).date(), 1, 1, 9),
    ]
    second_batch = [
        make_version("a", 2, 6, 4),
        make_version("b", 3, 4, 99),
        make_version("c", 1, 6),
        first_batch[1],
    ]
    actual = process_batch(
        *second_batch, fail_before=["daily_volume", "counted_workouts"]
    )
    assert actual == [(day(0).date(), 1, 1, 7), (day(2).date(), 1, 1, 4)]


def test_serving_state_orders_by_event_time_not_arrival_time(
    spark, table, deliver, catch_up, rules, output
):
    for rows, fail_before in [
        (golden.SESSIONS[9:], []),
        (golden.SESSIONS[:10], ["serving_state"]),
    ]:
        stream_df = deliver("exercise_sessions", rows)
        catch_up(
            partial(features.stream_serving_state, stream_df, output, rules),
            *fail_before,
        )
    sessions_df = rules.classify(
        get_dated_sessions(
            table("exercise_sessions", [*golden.SESSIONS, golden.SESSIONS[9]])
        )
    )
    assert_same_rows(
        get_serving_state_table(spark, output).read(),
        serving_state(build_history_states(sessions_df)),
    )


def test_single_key_batch_reads_one_bucket_and_writes_one_row(
    spark, deliver, rules, output, monkeypatch, setting
):
    def process_batch(athletes):
        stream_df = deliver(
            "exercise_sessions",
            [make_session(day(0), athlete_id=athlete) for athlete in athletes],
        )
        features.stream_serving_state(stream_df, output, rules).awaitTermination()
        return Path(get_serving_state_table(spark, output).version().path)

    def spy_read(*args, original_read=Layer.read):
        scanned_buckets.update(
            Path(urlparse(file).path).parent
            for file in original_read(*args).inputFiles()
        )
        return original_read(*args)

    setting(BUCKET_ROWS_SETTING, 16)
    all_buckets = set(process_batch(range(100)).glob("*=*"))
    scanned_buckets = set()
    monkeypatch.setattr(Layer, "read", spy_read)
    assert (
        count_rows_on_disk(process_batch([7])) == len(scanned_buckets) == 1
        and len(all_buckets) == 8
        and scanned_buckets < all_buckets
    )
    session_counts = collect_tuples(
        get_serving_state_table(spark, output).read(), "athlete_id", "sessions"
    )
    assert session_counts == [(athlete, 1 + (athlete == 7)) for athlete in range(100)]


@pytest.mark.parametrize(
    "job", ["features", "webhooks", "daily_volume", "fetch_delays", "traffic"]
)
def test_single_athlete_update_is_written_incrementally(
    deliver, rules, output, tmp_path, job
):
    def make_workout(athlete):
        return make_document("a", day(athlete), entry(BENCH, (10, 10)))

    def make_fetched_workouts(athletes, fetched_at):
        return [
            make_fetched_workout(make_workout(athlete), fetched_at, athlete_id=athlete)
            for athlete in athletes
        ]

    workouts_path = write_rows(
        tmp_path / "documents", "workouts", make_fetched_workouts(range(200), day(300))
    )
    sessions_path = write_rows(tmp_path / "log", "exercise_sessions", golden.SESSIONS)

    def process_batch(athletes, timestamp):
        pages_df = deliver(
            "workout_pages",
            [
                page(timestamp, 1, 1, make_workout(athlete), athlete_id=athlete)
                for athlete in athletes
            ],
        )
        webhooks = [
            make_webhook(athlete + len(athletes), "a", timestamp, athlete_id=athlete)
            for athlete in athletes
        ]
        requests_df = deliver(
            "prediction_requests",
            [
                make_request(athlete, BENCH, day(athlete), athlete_id=athlete)
                for athlete in athletes
            ],
        )
        webhooks_df = deliver("workout_webhooks", webhooks)
        workouts_df = deliver("workouts", make_fetched_workouts(athletes, timestamp))
        {
            "features": partial(
                features.stream_feature_refresh, pages_df, output, rules
            ),
            "webhooks": partial(
                ingest.stream_webhook_ingest, webhooks_df, workouts_path, output
            ),
            "daily_volume": partial(ingest.stream_daily_volume, workouts_df, output),
            "fetch_delays": partial(
                ingest.stream_fetch_delays, webhooks_df, workouts_df, output
            ),
            "traffic": partial(
                requests.stream_request_traffic,
                requests_df,
                sessions_path,
                output,
                rules,
            ),
        }[job]().awaitTermination()
        return count_rows_on_disk(output)

    initial_row_count = process_batch(range(200), day(300))
    assert (
        initial_row_count >= 200
        and 0 < process_batch([7], day(301)) - initial_row_count <= 4
    )


def test_serving_state_resumes_from_batch_output_with_rules_above_inline_limit(
    spark, table, deliver, rules, tmp_path
):
    store_path = tmp_path / "store"
    output = tmp_path / "state"
    publish_features(
        spark,
        write_rows(tmp_path / "log", "exercise_sessions", golden.SESSIONS[::2]),
        store_path,
        rules,
    )
    publish_serving_state(spark, store_path, output)
    stream_df = deliver("exercise_sessions", golden.SESSIONS[1::2])
    features.stream_serving_state(
        stream_df, output, replace(rules, inline_limit=0)
    ).awaitTermination()
    sessions_df = rules.classify(
        get_dated_sessions(table("exercise_sessions", golden.SESSIONS))
    )
    assert_same_rows(
        get_serving_state_table(spark, output).read(),
        serving_state(build_history_states(sessions_df)),
    )


def test_webhook_ingest_is_idempotent_and_quarantines_invalid_events(
    spark, deliver, catch_up, output, tmp_path
):
    versions = [
        make_fetched_workout(
            make_document("a", day(0), *[entry(BENCH)] * entry_count),
            day(5 - entry_count),
        )
        for entry_count in (3, 2)
    ]
    workouts_path = write_rows(tmp_path / "documents", "workouts", versions)
    first_batch = [
        make_webhook(1, "a", day(9)),
        make_webhook(2, "A", day(9)),
        make_webhook(3, "", day(9), payload="{"),
    ]
    second_batch = [
        make_webhook(4, "a", day(8)),
        make_webhook(5, "A", day(9)),
        make_webhook(6, "a", day(1), athlete_id=2),
    ]
    for rows, fail_before in [
        (first_batch, []),
        (second_batch, ["notices", "exercise_sessions"]),
    ]:
        catch_up(
            partial(
                ingest.stream_webhook_ingest,
                deliver("workout_webhooks", rows),
                workouts_path,
                output,
            ),
            *fail_before,
        )
    sessions_df = session_table(spark, output).read()
    quarantine_df = ingest.get_webhook_quarantine_table(spark, output).read()
    first_notice_at = day(8).replace(tzinfo=None)
    assert collect_tuples(sessions_df, "exercise_pos", "first_notice_at") == [
        (0, first_notice_at),
        (1, first_notice_at),
    ]
    assert collect_tuples(
        quarantine_df, "athlete_id", "subject", "reason", "deliveries"
    ) == [
        (1, "A", "unknown workout", 2),
        (1, "{", "bad payload", 1),
        (2, "a", "unknown workout", 1),
    ]


def test_fetch_delay_join_handles_either_arrival_order(
    spark, deliver, catch_up, output
):
    def process_batch(webhooks, fetches, fail_before=()):
        documents = [
            make_fetched_workout(make_document(workout_id, day(0)), day(5 + hours / 24))
            for workout_id, hours in fetches
        ]
        streams = deliver("workout_webhooks", webhooks), deliver("workouts", documents)
        catch_up(lambda: ingest.stream_fetch_delays(*streams, output), *fail_before)
        return collect_tuples(
            ingest.get_fetch_delay_table(spark, output).read(),
            "workout_id",
            "delay_seconds",
        )

    initial_webhooks = [
        make_webhook(index, workout_id, day(5))
        for index, workout_id in enumerate("abc")
    ]
    assert process_batch(initial_webhooks, [("b", 3), ("d", -1)]) == [
        ("a", None),
        ("b", 10_800),
        ("c", None),
    ]
    actual = process_batch(
        [make_webhook(9, "d", day(5))],
        [("a", 24), ("b", 2), ("c", 25)],
        fail_before=["fetches", "fetch_delays"],
    )
    assert actual == [("a", 86_400), ("b", 7_200), ("c", None), ("d", -3_600)]


def test_hourly_traffic_uses_event_time_and_counts_distinct_athletes(
    spark, deliver, catch_up, rules, output, tmp_path
):
    sessions_path = write_rows(tmp_path / "log", "exercise_sessions", golden.SESSIONS)
    first_batch = [
        make_request(1, BENCH, parse_utc("03-01 10:00")),
        make_request(2, None, parse_utc("03-09 10:00")),
    ]
    late_batch = [
        make_request(3, golden.CARRY, parse_utc("03-01 10:59")),
        make_request(4, BENCH, parse_utc("03-01 10:30"), athlete_id=2),
    ]
    for rows, fail_before in [(first_batch, []), (late_batch, ["hourly_traffic"])]:
        stream_df = deliver("prediction_requests", rows)
        catch_up(
            partial(
                requests.stream_request_traffic, stream_df, sessions_path, output, rules
            ),
            *fail_before,
        )
    actual = [
        row[1:]
        for row in collect_tuples(requests.get_traffic_table(spark, output).read())
    ]
    assert actual == [(3, 2, 0, 1, 1, 1), (1, 1, 1, 0, 0, 0)]


def test_streaming_predictions_pin_model_and_snapshot_across_restarts(
    spark, deliver, catch_up, trained, rules, data_dir, output, tmp_path
):
    requests_path = table_path(data_dir, "prediction_requests")
    workspace = Workspace(str(tmp_path / "own"))
    shutil.copytree(urlparse(trained.root).path, workspace.root)
    request_rows = pq.read_table(requests_path).to_pylist()
    stream_df = deliver("prediction_requests", request_rows[900:])
    start_query = partial(
        requests.stream_predictions,
        stream_df,
        workspace.features,
        workspace.models,
        output,
    )
    catch_up(start_query)

    publish_features(
        spark,
        write_rows(tmp_path / "log", "exercise_sessions", make_regular_sessions()),
        workspace.features,
        rules,
    )
    train_model(
        spark,
        workspace.features,
        workspace.models,
        ForestSettings(trees=2, max_depth=1),
    )
    deliver("prediction_requests", request_rows[:900])
    catch_up(start_query, "answer_log")
    expected_df = predict_requests(
        spark, requests_path, trained.features, trained.models, tmp_path / "batch"
    ).rows
    assert_same_rows(requests.read_streamed_responses(spark, output), expected_df)


def test_running_query_switches_snapshot_and_model_atomically(
    spark, deliver, monkeypatch, rules, output, tmp_path
):
    store_path = tmp_path / "store"
    models_path = tmp_path / "models"
    forest_settings = ForestSettings(trees=3, max_depth=2)
    publish_features(
        spark,
        write_rows(tmp_path / "log", "exercise_sessions", make_regular_sessions()),
        store_path,
        rules,
    )
    train_model(spark, store_path, models_path, forest_settings)
    workouts_df = deliver(
        "workouts",
        [
            make_fetched_workout(
                make_document("new", day(100), entry(BENCH, (200, 10))), day(101)
            )
        ],
    )
    retrain = partial(
        features.stream_retraining,
        workouts_df,
        store_path,
        models_path,
        rules,
        forest_settings,
    )
    requests_df = deliver("prediction_requests", [])
    prediction_query = requests.stream_latest_predictions(
        requests_df, store_path, models_path, output, keep_running=True
    )

    def send_request(request_id):
        deliver("prediction_requests", [make_request(request_id, BENCH, day(102))])
        prediction_query.processAllAvailable()

    try:
        send_request(1)
        with stopping_before(monkeypatch, "model"), pytest.raises(
            StreamingQueryException, match="StagedStop"
        ):
            retrain().awaitTermination()
        send_request(2)
        retrain().awaitTermination()
        deliver(
            "workouts",
            [
                make_fetched_workout(
                    make_document("new", day(100), entry(BENCH, (1, 1))), day(100)
                )
            ],
        )
        retrain().awaitTermination()
        send_request(3)
    finally:
        prediction_query.stop()

    old_run, new_run = collect_tuples(
        ModelRegistry(spark, models_path).runs(), "model_version", "snapshot"
    )
    responses_df = requests.answer_log(spark, output).read()
    assert old_run[1] < new_run[1]
    assert collect_tuples(
        responses_df,
        "request_id",
        "last_session_volume_kg",
        "model_version",
        "snapshot",
    ) == [
        (1, 1490, *old_run),
        (2, 1490, *old_run),
        (3, 2000, *new_run),
    ]
