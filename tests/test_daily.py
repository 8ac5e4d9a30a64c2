"""The daily chain when its inputs change, the poll before it, releases after it, and the backfill."""

import json
import re
from dataclasses import dataclass, replace

import pytest
from pyspark.sql import functions as F

from liftcast.features.workload import daily_totals
from liftcast.models.forest import PREDICTION, ForestSettings, VolumeModel
from liftcast.plans import backfill
from liftcast.plans.backfill import backfill_features, features_as_of_export
from liftcast.plans.daily import daily_poll, daily_update
from liftcast.plans.features import publish_serving_index
from liftcast.plans.prediction import predict_requests
from liftcast.plans.releases import (
    ReplayFailedError,
    Release,
    deploy_release,
    serve_requests,
)
from liftcast.queries.serving_sql import NEXT_SESSION_FEATURES
from liftcast.queries.shared_sql import DATED_CTE
from liftcast.serving.index import with_latest_features
from liftcast.serving.requests import with_planned_at
from liftcast.sources.service import ServiceResponse
from liftcast.sources.tables import table_path
from liftcast.sources.versions import COMMIT_MARKER, AppendLog, get_feature_store
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    run_sql,
    read_quarantined_rows,
    collect_tuples,
)
from tests.rows import BENCH, day, make_document, entry, page, make_request, write_rows
from tests.stops import StagedStop, stopping_before

STUMP_FOREST = ForestSettings(trees=2, max_depth=1)
WORKOUTS = [
    make_document(f"w{n}", day(n), entry(BENCH, (50 + n, 10))) for n in range(0, 80, 10)
]


def list_commit_markers(folder):
    return sorted(folder.rglob(COMMIT_MARKER))


def capture_plans(step, plans):
    def noted(rows, *arguments, **options):
        plans.append(get_query_plan(rows))
        return step(rows, *arguments, **options)

    return noted


@dataclass(frozen=True)
class SingleAccountService:
    """Gives ``WORKOUTS`` for the made-up key ``good``, and refuses any other."""

    def page(self, api_key, page_no, page_size):
        listed = {
            "workouts": WORKOUTS[(page_no - 1) * page_size :][:page_size],
            "page_count": 8 // page_size,
        }
        return (
            ServiceResponse(200, json.dumps(listed))
            if api_key == "good"
            else ServiceResponse(401)
        )


def test_a_changed_page_rule_or_setting_starts_a_new_run(
    spark, rules, tmp_path, monkeypatch
):
    def update(status=429, rules=rules, settings=STUMP_FOREST):
        pages = [
            page(day(80), 1, 1, *WORKOUTS),
            page(day(80), 1, 1, *WORKOUTS, athlete_id=2, http_status=status),
        ]
        return daily_update(
            spark,
            write_rows(tmp_path / "pages", "workout_pages", pages),
            tmp_path,
            rules,
            settings,
        )

    assert collect_tuples(update().rows, "athlete_id") == [(1,)]
    assert collect_tuples(update(status=200).rows, "athlete_id") == [(1,), (2,)]
    published = list_commit_markers(tmp_path)
    fewer_rules = replace(rules, keywords=rules.keywords.where("priority > 1"))
    with stopping_before(monkeypatch, "incomplete_exports"):
        for change in [
            {"status": 429},
            {"rules": fewer_rules},
            {"settings": replace(STUMP_FOREST, seed=1)},
        ]:
            with pytest.raises(StagedStop):
                update(**{"status": 200} | change)
        update(status=200)
    assert list_commit_markers(tmp_path) == published


def test_a_poll_refreshes_the_logs_that_it_can_and_a_rerun_adds_nothing(
    spark, table, rules, tmp_path
):
    keys = [
        {"athlete_id": athlete, "api_key": key}
        for athlete, key in [(1, "good"), (2, "stale"), (4, None)]
    ]
    earlier = [
        page(day(30), 1, 1, *WORKOUTS[:size], athlete_id=athlete)
        for athlete, size in [(1, 3), (2, 3), (3, 1)]
    ]
    AppendLog(spark, tmp_path / "pages", "workout_pages").append(
        table("workout_pages", earlier), "earlier"
    )
    inputs = (
        write_rows(tmp_path / "accounts", "accounts", keys),
        SingleAccountService(),
        tmp_path / "pages",
    )

    def poll():
        return daily_poll(
            spark,
            *inputs,
            tmp_path,
            rules,
            STUMP_FOREST,
            page_size=4,
            exported_at=day(80),
        ).rows

    old, new = (day(number).replace(tzinfo=None) for number in (30, 80))
    assert [(*row[:8], row[8] is None) for row in collect_tuples(poll())] == [
        (1, "complete", new, True, 8, 3, 3, 1, False),
        (2, "failed", old, False, 3, 1, 0, 1, False),
        (3, "not_listed", old, False, 1, 0, 0, 0, True),
        (4, "skipped", None, False, 0, 0, 0, 0, True),
    ]
    failed = collect_tuples(
        read_quarantined_rows(spark, tmp_path, "failed_accounts"), "athlete_id", "error"
    )
    assert failed == [(2, "refused with status 401"), (4, "no key")]
    published = list_commit_markers(tmp_path)
    assert poll().count() == 4 and list_commit_markers(tmp_path) == published


def test_a_release_answers_alone_and_goes_live_only_after_its_replay(
    spark, trained, data_dir, tmp_path, monkeypatch
):
    requests = table_path(data_dir, "prediction_requests")
    releases = tmp_path / "releases"
    deployed = deploy_release(
        spark, trained.features, trained.models, requests, releases
    )
    expected = run_sql(
        f"""WITH {DATED_CTE},
        held AS (SELECT athlete_id, count(DISTINCT exercise_name) AS histories,
                 count(DISTINCT workout_date) AS training_dates, sum(total_volume_kg) AS volume_kg
                 FROM dated GROUP BY ALL),
        served AS (SELECT athlete_id, count(*) AS answered, sum(rolling_28d_total_volume) AS served_total_28d_kg
                   FROM ({NEXT_SESSION_FEATURES}) WHERE status = 'ok' GROUP BY ALL)
        FROM held JOIN served USING (athlete_id)""",
        data_dir,
    )
    assert_same_rows(
        deployed.rows.where("answered > 0").select(*expected.column_names), expected
    )

    with monkeypatch.context() as patch, pytest.raises(ReplayFailedError):
        patch.setattr(
            VolumeModel,
            "score",
            lambda model, rows: rows.withColumn(PREDICTION, F.lit(float("nan"))),
        )
        deploy_release(spark, trained.features, trained.models, requests, releases)
    served = serve_requests(spark, requests, releases, tmp_path / "served")
    assert served.report["release"] == deployed.report["release"]
    assert_same_rows(
        served.rows,
        predict_requests(
            spark, requests, trained.features, trained.models, tmp_path
        ).rows,
    )
    read = (
        Release.current(spark, releases)
        .answer(spark.read.parquet(requests))
        .inputFiles()
    )
    assert all(
        deployed.report["release"] in file or "prediction_requests" in file
        for file in read
    )


def test_a_release_rolls_the_snapshot_up_only_once(
    spark, trained, snapshot, tmp_path, monkeypatch
):
    reads_snapshot = []

    def watched(rows, *by):
        reads_snapshot.append(set(rows.inputFiles()) == set(snapshot.inputFiles()))
        return daily_totals(rows, *by)

    for module in ("liftcast.plans.releases", "liftcast.serving.features"):
        monkeypatch.setattr(f"{module}.daily_totals", watched)
    requests = write_rows(
        tmp_path / "requests",
        "prediction_requests",
        [make_request(1, "Spider Curl", day(400))],
    )
    deploy_release(
        spark, trained.features, trained.models, requests, tmp_path / "releases"
    )
    assert sum(reads_snapshot) == 1

    release = Release.current(spark, tmp_path / "releases")
    mapped = snapshot.where(F.isnotnull("muscle_group"))
    assert_same_rows(release.table("daily_volume").read(), daily_totals(snapshot))
    assert_same_rows(
        release.table("daily_muscle_volume").read(),
        daily_totals(mapped, "muscle_group"),
    )


def test_one_request_reads_two_buckets_of_a_published_index_and_no_snapshot(
    spark, snapshot, table, tmp_path
):
    get_feature_store(spark, tmp_path).publish(snapshot)
    athlete, name = (
        snapshot.where("volume_trend <> 0")
        .select("athlete_id", "exercise_name")
        .first()
    )
    planned = with_planned_at(
        table(
            "prediction_requests", [make_request(1, name, day(400), athlete_id=athlete)]
        )
    )
    derived = with_latest_features(planned, tmp_path)
    publish_serving_index(spark, tmp_path)
    indexed = with_latest_features(planned, tmp_path)
    assert_same_rows(indexed, derived)
    assert ["serving_index" in file for file in indexed.inputFiles()] == [True, True]


def test_a_backfill_counts_what_each_export_restated_and_publishes_once(
    spark, rules, tmp_path, monkeypatch
):
    edited = make_document("w10", day(10), entry(BENCH, (1, 10)))
    exports = [
        WORKOUTS[:4],
        [WORKOUTS[0], edited, WORKOUTS[2], WORKOUTS[4]],
        [],
        [WORKOUTS[0]] * 2,
    ]
    rows = [
        page(day(90 + number), 1, 1, *listed) for number, listed in enumerate(exports)
    ]
    rows += [
        rows[0],
        page(day(99), 1, 2, *WORKOUTS),
        page(day(91), 1, 1, WORKOUTS[0], athlete_id=2),
    ]
    pages = write_rows(tmp_path / "pages", "workout_pages", rows)
    with stopping_before(monkeypatch, "feature_changes"), pytest.raises(StagedStop):
        backfill_features(spark, pages, tmp_path, rules)
    first, second, last = (day(number).replace(tzinfo=None) for number in (90, 91, 93))
    assert collect_tuples(backfill_features(spark, pages, tmp_path, rules).rows) == [
        (1, first, None, 4, 2, 4, 0, 0),
        (1, second, first, 4, 2, 1, 1, 2),
        (1, last, second, 2, 0, 0, 3, 1),
        (2, second, None, 1, 0, 1, 0, 0),
    ]
    assert len(list_commit_markers(tmp_path)) == 3
    as_it_stood = collect_tuples(
        features_as_of_export(spark, tmp_path, 1, day(91)),
        "workout_id",
        "prev_session_volume",
    )
    assert as_it_stood == [("w0", None), ("w10", 500), ("w20", 10), ("w40", 700)]


def test_a_backfill_matches_only_workouts_with_an_id_in_the_very_next_export(
    spark, rules, tmp_path
):
    nameless = make_document(None, day(5), entry("Squat", (80, 5)))
    undated = WORKOUTS[0] | {"start_time": None}
    exports = [
        [WORKOUTS[0], nameless, nameless],
        [WORKOUTS[0], nameless],
        [undated],
        [WORKOUTS[0]],
        [WORKOUTS[0]] * 2,
    ]
    rows = [
        page(day(90 + number), 1, 1, *listed) for number, listed in enumerate(exports)
    ]
    changes = backfill_features(
        spark, write_rows(tmp_path / "pages", "workout_pages", rows), tmp_path, rules
    ).rows
    counts = [
        row[1:]
        for row in collect_tuples(
            changes, "exported_at", "feature_rows", "added", "removed", "restated"
        )
    ]
    assert counts == [
        (3, 2, 0, 0),
        (2, 1, 1, 0),
        (0, 0, 2, 0),
        (1, 1, 0, 0),
        (2, 0, 0, 1),
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_a_backfill_reads_and_shuffles_its_history_once_to_compare_exports(
    spark, rules, tmp_path, monkeypatch
):
    plans = []
    for name, step in [
        ("materialize", backfill.materialize),
        ("publish", backfill.publish),
    ]:
        monkeypatch.setattr(backfill, name, capture_plans(step, plans))
    pages = write_rows(
        tmp_path / "pages", "workout_pages", [page(day(90), 1, 1, *WORKOUTS)]
    )
    backfill_features(spark, pages, tmp_path, rules)
    [comparison] = [
        plan
        for plan in plans
        if "ReadSchema: struct<athlete_id:bigint,workout_id" in plan
    ]
    assert (
        comparison.count("FileScan")
        == len(re.findall(r"Exchange hashpartitioning\(.*workout_id", comparison))
        == 1
    )
