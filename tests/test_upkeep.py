"""Tests for rebuilding version hints after an external tool copies versions into a directory."""

import json
import shutil

import pytest

from liftcast import cli
from liftcast.plans.upkeep import rebuild_hints
from liftcast.sources.files import HadoopPath
from liftcast.sources.versions import (
    VersionNotFoundError,
    get_serving_state_table,
    session_table,
)
from tests.compare import collect_tuples


@pytest.fixture
def restored(spark, tmp_path):
    """Return a live session table and the name of a newer version restored into it from a backup."""
    store = session_table(spark, tmp_path / "live")
    backup = session_table(spark, tmp_path / "backup")
    store.publish(spark.range(1), "exercise_sessions_20250401_060000", run_id="monday")
    version_name = backup.publish(
        spark.range(2), "exercise_sessions_20990402_060000", run_id="tuesday"
    ).name
    shutil.copytree(backup.path_of(version_name), store.path_of(version_name))
    return store, version_name


def test_rebuilt_hints_resolve_restored_version_and_run_without_listing(
    spark, restored, monkeypatch
):
    store, version_name = restored
    assert (
        store.latest().name != version_name and store.version_of_run("tuesday") is None
    )

    rebuild_hints(spark, store.root)
    monkeypatch.delattr(HadoopPath, "children")
    assert store.read().count() == 2
    assert store.publish(spark.range(9), run_id="tuesday").name == version_name
    assert store.version_of_run("monday").facts["rows"] == 1


def test_uncommitted_versions_are_ignored_and_new_names_sort_after_them(
    spark, restored, tmp_path
):
    store, version_name = restored
    uncommitted_version = "exercise_sessions_20990403_060000"
    for dir_name in (uncommitted_version, "model_20250401_060000", "notes"):
        (tmp_path / "live" / dir_name).mkdir()
    state_version = (
        get_serving_state_table(spark, store.root).publish(spark.range(1)).name
    )

    expected = [
        ("exercise_sessions", version_name),
        ("model", None),
        ("serving_state", state_version),
    ]
    assert (
        collect_tuples(rebuild_hints(spark, store.root).rows)
        == collect_tuples(rebuild_hints(spark, store.root).rows)
        == expected
    )
    assert store.publish(spark.range(3)).name > uncommitted_version


def test_cli_reports_latest_versions(restored, capsys):
    store, version_name = restored
    assert cli.main(["rebuild-hints", "--output", store.root]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "latest": {"exercise_sessions": version_name}
    }


def test_missing_directory_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(VersionNotFoundError):
        rebuild_hints(spark, str(tmp_path / "mistyped"))
    assert not (tmp_path / "mistyped").exists()
