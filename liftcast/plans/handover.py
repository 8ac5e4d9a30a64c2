"""Jobs that replicate feature snapshots between stores through a remote copy.

A pushed snapshot is self-contained, and its commit marker records a digest of its schema and rows. Every copy is read
back and verified against that digest before it is committed, so readers never see a corrupt or partial snapshot. Both
jobs are append-only and resume where they stopped when rerun.
"""

import hashlib
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from liftcast.functions.columns import content_digest
from liftcast.operators.reports import records_to_df
from liftcast.plans.outputs import JobResult, log, build_job_result, set_aside
from liftcast.schemas import TEXT, build_struct
from liftcast.sources.versions import (
    VersionNotFoundError,
    VersionedTable,
    get_feature_store,
)

OUTCOMES_SCHEMA = build_struct(snapshot=TEXT, action=TEXT, reason=TEXT)

_READ_ERRORS = (
    Py4JJavaError,
    PySparkException,
    FileNotFoundError,
    KeyError,
    TypeError,
    ValueError,
)


class CorruptSnapshotError(OSError):
    """Raised when a snapshot copy is unreadable or fails digest verification."""


def push_snapshots(spark: SparkSession, store: str, remote: str) -> JobResult:
    """Copy every committed snapshot that is missing from the remote, recording a digest for verification."""
    source = get_feature_store(spark, store)
    target = get_feature_store(spark, remote)
    outcomes = dict.fromkeys(target.finished_names(), ("kept", None))
    for name in _names_to_copy(source, outcomes):
        _push_snapshot(source.read(name), target, name)
        outcomes[name] = "pushed", None
    return _build_result(spark, outcomes)


def restore_snapshots(spark: SparkSession, remote: str, store: str) -> JobResult:
    """Restore remote snapshots into a store that may be in use, skipping existing ones and rejecting corrupt ones.

    Rejected snapshots are recorded in quarantine with a reason and retried on the next run.
    """
    source = get_feature_store(spark, remote)
    target = get_feature_store(spark, store)
    outcomes = dict.fromkeys(target.finished_names(), ("kept", None))
    for name in _names_to_copy(source, outcomes):
        try:
            _restore_snapshot(source, target, name)
            outcomes[name] = "restored", None
        except CorruptSnapshotError as error:
            outcomes[name] = "rejected", str(error)
    latest_version = target.latest()
    result = _build_result(
        spark, outcomes, latest=latest_version and latest_version.name
    )
    if reasons := {name: reason for name, (_, reason) in outcomes.items() if reason}:
        rejected_df = (
            result.rows.dropna(subset="reason")
            .drop("action")
            .withColumn("remote", F.lit(source.root))
        )
        set_aside(
            rejected_df, store, "rejected_snapshots", run_id=f"{source.root}: {reasons}"
        )
    return result


def _names_to_copy(source: VersionedTable, existing: dict[str, tuple]) -> list[str]:
    """Return the names of snapshots not yet copied, newest first because readers are waiting for the latest."""
    if not (names := source.finished_names()):
        raise VersionNotFoundError(f"No finished snapshot in {source.root}")
    return [name for name in reversed(names) if name not in existing]


def _record(rows: DataFrame) -> dict[str, int | str]:
    row_count, content_hash = rows.agg(
        F.count("*"), content_digest(rows.columns)
    ).first()
    return {"rows": row_count, "digest": _compute_digest(rows, content_hash)}


def _compute_digest(rows: DataFrame, content: str) -> str:
    return hashlib.sha256(
        f"{rows.schema.simpleString()} {content}".encode()
    ).hexdigest()


def _push_snapshot(rows: DataFrame, remote: VersionedTable, name: str) -> None:
    """Copy a snapshot to the remote, computing its digest during the write so that the source is scanned once."""
    observation = Observation()
    observed_df = rows.observe(
        observation, content_digest(rows.columns).alias("content")
    )
    _copy_snapshot(
        observed_df,
        remote,
        name,
        lambda: _compute_digest(rows, observation.get["content"]),
    )


def _restore_snapshot(
    remote: VersionedTable, target: VersionedTable, name: str
) -> None:
    """Copy a snapshot from the remote to the target and verify it.

    Verifying the copy also verifies the original, so the original is scanned separately only if it may be corrupt.
    Corruption that changes no file name, size or modification time leaves one uncommitted copy; retries add no more.
    """
    snapshot_df, expected_digest = _read_verified_snapshot(
        remote, name, unless_untouched=not target.was_begun(name)
    )
    try:
        _copy_snapshot(snapshot_df, target, name, lambda: expected_digest)
    except (CorruptSnapshotError, *_READ_ERRORS):
        # If the remote snapshot is corrupt, this raises with the root cause instead.
        _read_verified_snapshot(remote, name)
        raise


def _read_verified_snapshot(
    remote: VersionedTable, name: str, unless_untouched: bool = False
) -> tuple[DataFrame, str]:
    """Verify a pushed snapshot and return its rows and digest.

    Verification runs in place on the remote, so a snapshot rejected here leaves no files in the target. With
    ``unless_untouched``, it is skipped if a digest was recorded and the file metadata is unchanged.
    """
    try:
        version = remote.version(name)
        snapshot_df = remote.read(name)
        expected_digest = version.facts.get("digest")
        if unless_untouched and expected_digest and remote.looks_untouched(version):
            return snapshot_df, expected_digest
        actual_digest = _record(snapshot_df)["digest"]
    except _READ_ERRORS as error:
        log.warning("Cannot read %s in %s: %s", name, remote.root, error)
        raise CorruptSnapshotError("it cannot be read") from error
    if expected_digest != actual_digest:
        raise CorruptSnapshotError(
            "it differs from what was pushed"
            if expected_digest
            else "it has no record of a push"
        )
    return snapshot_df, expected_digest


def _copy_snapshot(
    rows: DataFrame, target: VersionedTable, name: str, digest: Callable[[], str]
) -> None:
    def verify_copy(copied_df: DataFrame) -> dict[str, int | str]:
        if (metadata := _record(copied_df))["digest"] != digest():
            raise CorruptSnapshotError("it changed while it was copied")
        return metadata

    target.publish_checked(rows, name, verify_copy)


def _build_result(
    spark: SparkSession, outcomes: dict[str, tuple], **report: str | None
) -> JobResult:
    records = [
        dict(zip(OUTCOMES_SCHEMA.names, (name, *outcomes[name])))
        for name in sorted(outcomes)
    ]
    actions = {record["snapshot"]: record["action"] for record in records}
    return build_job_result(
        records_to_df(spark, records, OUTCOMES_SCHEMA), snapshots=actions, **report
    )
