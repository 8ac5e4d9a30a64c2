"""Tests for pushing snapshots and restoring them into an active store. All corruption is simulated."""

import os
from collections import Counter
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from liftcast.plans import handover
from liftcast.plans.handover import (
    CorruptSnapshotError,
    push_snapshots,
    restore_snapshots,
)
from liftcast.sources.versions import (
    COMMIT_MARKER,
    VersionNotFoundError,
    VersionedTable,
    get_feature_store,
)
from tests.compare import read_quarantined_rows, collect_tuples
from tests.stops import StagedStop, stopping_before

SNAPSHOT_NAMES = [f"features_2025040{day}_060000" for day in range(1, 8)]


@pytest.fixture
def stores(spark, tmp_path):
    return [
        get_feature_store(spark, tmp_path / name)
        for name in ("origin", "remote", "local")
    ]


def get_file_mtimes(store):
    return {file: file.stat().st_mtime_ns for file in Path(store.root).rglob("*")}


def test_restores_only_valid_snapshots_missing_locally(spark, stores):
    origin, remote, local = stores
    for row_count, name in enumerate(SNAPSHOT_NAMES[:6]):
        origin.publish(spark.range(row_count, numPartitions=1), name)
    local.publish(spark.range(99), SNAPSHOT_NAMES[1])
    assert set(
        push_snapshots(spark, origin.root, remote.root).report["snapshots"].values()
    ) == {"pushed"}

    missing_file, corrupt_file = (
        next(Path(remote.path_of(name)).rglob("part-*")) for name in SNAPSHOT_NAMES[3:5]
    )
    missing_file.unlink()
    corrupt_file.write_bytes(corrupt_file.read_bytes()[::-1])
    Path(remote.path_of(SNAPSHOT_NAMES[5]), COMMIT_MARKER).write_text('{"cut')
    Path(origin.publish(spark.range(1), SNAPSHOT_NAMES[6]).path).rename(
        remote.path_of(SNAPSHOT_NAMES[6])
    )

    result = restore_snapshots(spark, remote.root, local.root)
    assert [*result.report["snapshots"].values()] == [
        "restored",
        "kept",
        "restored",
        *["rejected"] * 4,
    ]
    assert [local.read(name).count() for name in [*local.finished_names(), None]] == [
        0,
        99,
        2,
        2,
    ]
    reasons = [
        "it differs from what was pushed",
        *["it cannot be read"] * 2,
        "it has no record of a push",
    ]
    assert collect_tuples(
        read_quarantined_rows(spark, local.root, "rejected_snapshots").drop("remote")
    ) == [*zip(SNAPSHOT_NAMES[3:], reasons)]

    mtimes_before = get_file_mtimes(local)
    assert (
        restore_snapshots(spark, remote.root, local.root).report["latest"]
        == SNAPSHOT_NAMES[2]
    )
    assert get_file_mtimes(local) == mtimes_before


def test_interrupted_push_or_restore_is_atomic_and_completes_on_retry(
    spark, stores, monkeypatch
):
    origin, remote, local = stores
    local.publish(spark.range(1), SNAPSHOT_NAMES[0])
    origin.publish(spark.range(9), SNAPSHOT_NAMES[1])
    origin.upsert(spark.range(9, 10), ["id"], "a stream's batch", remove=spark.range(1))
    for job, source, target in [
        (push_snapshots, origin, remote),
        (restore_snapshots, remote, local),
    ]:
        committed_names = target.finished_names()
        with stopping_before(monkeypatch, "features"), pytest.raises(StagedStop):
            job(spark, source.root, target.root)
        assert target.finished_names() == committed_names and local.read().count() == 1
        job(spark, source.root, target.root)
    assert (
        collect_tuples(local.read()) == [(key,) for key in range(1, 10)]
        and "layers" not in local.version().facts
    )
    assert set(
        push_snapshots(spark, origin.root, remote.root).report["snapshots"].values()
    ) == {"kept"}
    local.upsert(spark.range(1), ["id"], "a later batch")
    assert local.read().count() == 10


def test_restore_rejects_snapshot_corrupted_during_copy(spark, stores, monkeypatch):
    origin, remote, local = stores
    origin.publish(spark.range(5), SNAPSHOT_NAMES[0])
    push_snapshots(spark, origin.root, remote.root)
    monkeypatch.setattr(
        VersionedTable, "_write", lambda _, df, path: df.limit(4).write.parquet(path)
    )
    result = restore_snapshots(spark, remote.root, local.root)
    assert (
        collect_tuples(result.rows, "reason") == [("it changed while it was copied",)]
        and local.latest() is None
    )


def test_push_rereads_only_the_copy_and_detects_digest_mismatch(
    spark, stores, monkeypatch
):
    origin, remote, _ = stores
    monkeypatch.setattr(
        handover, "_record", record_spy := MagicMock(wraps=handover._record)
    )
    origin.publish(spark.range(5), SNAPSHOT_NAMES[0])
    push_snapshots(spark, origin.root, remote.root)
    assert (
        record_spy.call_count == 1
        and remote.version().facts["digest"] == record_spy(origin.read())["digest"]
    )

    origin.publish(spark.range(5), SNAPSHOT_NAMES[1])
    monkeypatch.setattr(
        VersionedTable,
        "_write",
        lambda _, df, path: df.where("id > 0").write.parquet(path),
    )
    with pytest.raises(CorruptSnapshotError):
        push_snapshots(spark, origin.root, remote.root)
    assert remote.finished_names() == SNAPSHOT_NAMES[:1]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (1, "a"), (None, ""), (2, None)]])
@pytest.mark.parametrize(("is_touched", "digests"), [(False, 1), (True, 2)])
def test_restore_computes_remote_digest_only_if_files_changed(
    spark, stores, monkeypatch, rows, is_touched, digests
):
    origin, remote, local = stores
    origin.publish(
        spark.createDataFrame(rows, "id long, text string"), SNAPSHOT_NAMES[0]
    )
    push_snapshots(spark, origin.root, remote.root)
    if is_touched:
        os.utime(next(Path(remote.root).rglob("part-*")), (1, 1))
    monkeypatch.setattr(
        handover, "_record", record_spy := MagicMock(wraps=handover._record)
    )
    assert restore_snapshots(spark, remote.root, local.root).report["snapshots"] == {
        SNAPSHOT_NAMES[0]: "restored"
    }
    assert record_spy.call_count == digests and Counter(
        local.read().collect()
    ) == Counter(rows)


def test_restore_rejects_snapshot_with_extra_file_before_copying(spark, stores):
    origin, remote, local = stores
    origin.publish(spark.range(5), SNAPSHOT_NAMES[0])
    push_snapshots(spark, origin.root, remote.root)
    spark.range(1).write.parquet(remote.path_of(remote.version().folder), mode="append")
    result = restore_snapshots(spark, remote.root, local.root)
    assert collect_tuples(result.rows, "reason") == [
        ("it differs from what was pushed",)
    ]
    assert not Path(local.path_of(SNAPSHOT_NAMES[0])).exists()


@pytest.mark.parametrize(
    ("sound", "damaged", "reason"),
    [
        (b"squat", b"squad", "it differs from what was pushed"),
        (b"PAR1", b"1RAP", "it cannot be read"),
    ],
)
def test_restore_detects_corruption_when_file_metadata_is_unchanged(
    spark, stores, setting, sound, damaged, reason
):
    origin, remote, local = stores
    setting("spark.sql.parquet.compression.codec", "none")
    origin.publish(spark.sql("SELECT 'squat' AS name"), SNAPSHOT_NAMES[0])
    push_snapshots(spark, origin.root, remote.root)
    file = next(Path(remote.root).rglob("part-*"))
    original_stat = file.stat()
    file.write_bytes(file.read_bytes().replace(sound, damaged))
    file.with_name(f".{file.name}.crc").unlink()
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert remote.looks_untouched(remote.version())

    assert collect_tuples(
        restore_snapshots(spark, remote.root, local.root).rows, "reason"
    ) == [(reason,)]
    mtimes_before = get_file_mtimes(local)
    assert collect_tuples(
        restore_snapshots(spark, remote.root, local.root).rows, "reason"
    ) == [(reason,)]
    assert local.latest() is None and get_file_mtimes(local) == mtimes_before


def test_restore_raises_when_remote_has_no_snapshots(spark, stores):
    with pytest.raises(VersionNotFoundError):
        restore_snapshots(spark, stores[1].root, stores[2].root)
