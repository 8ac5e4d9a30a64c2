"""Versioned outputs: each write creates a new directory, and readers use the latest committed version.

Overwriting a table therefore never modifies files in use by concurrent readers, and an interrupted job leaves
the previous version intact. A store supports one writer at a time. Old versions are never deleted here; cleanup
is left to the storage retention policy.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftcast.functions.columns import alias_columns
from liftcast.operators.joins import semi_join
from liftcast.operators.reports import records_to_df
from liftcast.runtime import materialize_with_metrics
from liftcast.sources.files import HadoopPath
from liftcast.sources.layers import (
    TOMBSTONE_COLUMN,
    Layer,
    merge_layers,
    select_retained_layers,
    get_bucket_ids,
)

COMMIT_MARKER = "_FINISHED"

_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_TIMESTAMP_PATTERN = r"\d{8}_\d{6}"
# Every lookup on an unbucketed table is a full scan, so the table is bucketed after this many incremental writes.
_CHANGES_BEFORE_BUCKETING = 16


class VersionNotFoundError(FileNotFoundError):
    """Raised when the store has no committed version, or the requested version is missing."""


@dataclass(frozen=True)
class Version:
    """A committed version, with the metadata recorded by its writer in ``facts``."""

    name: str
    path: str
    facts: dict[str, Any]

    @property
    def folder(self) -> str:
        """The version's data directory, relative to the store root."""
        return self.facts.get("folder", self.name)


class VersionStore:
    """A store of ``<kind>_YYYYMMDD_HHMMSS`` (UTC) directories, each committed by a marker file written last.

    Before a version is written, hint files record it as a candidate for the latest version and map its run ID to
    it. Neither lookup then needs a directory listing, unless its hint is partially written. External tools may copy
    versions into a ``shared`` store, so its latest version is always resolved by listing. Other stores discover
    copied versions after ``rebuild_hints``.
    """

    def __init__(
        self, spark: SparkSession, root: str, kind: str, shared: bool = False
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.kind = kind
        self._shared = shared
        self._name_pattern = re.compile(f"{re.escape(kind)}_{_TIMESTAMP_PATTERN}")

    def exists(self) -> bool:
        """Return whether a write was ever started in this store."""
        return self._hint("latest").exists() or bool(self._names())

    def was_begun(self, name: str) -> bool:
        """Return whether the version's directory exists, committed or not."""
        return HadoopPath(self.spark, self.path_of(name)).exists()

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions in descending name order."""
        return filter(None, map(self._finished, reversed(self._names())))

    def finished_names(self) -> list[str]:
        """Return the committed version names in ascending order, without reading their metadata."""
        return [name for name in self._names() if self._marker(name).exists()]

    def latest(self) -> Version | None:
        """Return the committed version whose name sorts last, regardless of write time."""
        return next(
            filter(None, map(self._finished, sorted(self._candidates(), reverse=True))),
            None,
        )

    def version(self, name: str | None = None) -> Version:
        """Return the named or latest version, raising ``VersionNotFoundError`` if there is none."""
        version = self._finished(name) if name else self.latest()
        if version is None:
            raise VersionNotFoundError(
                f"No finished version of {name or self.kind} in {self.root}"
            )
        return version

    def version_of_run(self, run_id: str | None) -> Version | None:
        """Return the version committed by an earlier attempt of this run, if any."""
        hint = self._run_hint(run_id)
        if run_id is None or not hint.exists():
            return None
        versions = filter(None, map(self._finished, hint.read_hint() or self._names()))
        return next(
            (version for version in versions if version.facts["run_id"] == run_id), None
        )

    def create(
        self,
        write_fn: Callable[[str], dict[str, Any]],
        name: str | None = None,
        run_id: str | None = None,
        resume: bool = False,
    ) -> Version:
        """Call ``write_fn`` to populate a new version directory, then commit it with the returned metadata.

        With ``resume``, an uncommitted directory may be reused; ``write_fn`` must avoid any files left in it.
        """
        name = name or self._next_name()
        if not self._name_pattern.fullmatch(name):
            raise ValueError(
                f"A version is named {self.kind}_YYYYMMDD_HHMMSS, not {name}"
            )
        path = self.path_of(name)
        if (self._marker(name) if resume else HadoopPath(self.spark, path)).exists():
            raise FileExistsError(f"{path} exists, and versions are never overwritten")
        latest = self.latest()
        self._hint("latest").write_hint([name, latest.name] if latest else [name])
        if run_id is not None:
            self._run_hint(run_id).write_hint([name])
        metadata = {**write_fn(path), "run_id": run_id}
        self._marker(name).write_json(metadata)
        return self.version(name)

    def rebuild_hints(self) -> Version | None:
        """Rebuild the hint files from a directory listing and return the latest version. This counts as a write."""
        committed = list(self.versions())
        earliest_by_run_id = {
            version.facts.get("run_id"): version.name for version in committed
        }
        for run_id, name in earliest_by_run_id.items():
            if run_id is not None:
                self._run_hint(run_id).write_hint([name])
        if names := self._names():
            self._hint("latest").write_hint(
                [names[-1], *(version.name for version in committed[:1])]
            )
        return self.latest()

    def path_of(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _next_name(self) -> str:
        """Generate a name from the current time, advanced past existing names so that names sort in write order."""
        timestamp = datetime.now(UTC)
        if names := self._candidates():
            max_timestamp = datetime.strptime(
                max(names), f"{self.kind}_{_TIMESTAMP_FORMAT}"
            ).replace(tzinfo=UTC)
            timestamp = max(timestamp, max_timestamp + timedelta(seconds=1))
        while HadoopPath(
            self.spark,
            self.path_of(
                name := f"{self.kind}_{timestamp.strftime(_TIMESTAMP_FORMAT)}"
            ),
        ).exists():
            timestamp += timedelta(seconds=1)
        return name

    def _candidates(self) -> list[str]:
        """Return candidate names that include both the highest name and the latest committed version."""
        return (
            self._names()
            if self._shared
            else self._hint("latest").read_hint() or self._names()
        )

    def _marker(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path_of(name)}/{COMMIT_MARKER}")

    def _hint(self, hint_name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_hints/{self.kind}/{hint_name}")

    def _run_hint(self, run_id: str | None) -> HadoopPath:
        return self._hint(hashlib.sha256(str(run_id).encode()).hexdigest())

    def _names(self) -> list[str]:
        names = HadoopPath(self.spark, self.root).children(f"{self.kind}_*")
        return list(filter(self._name_pattern.fullmatch, names))

    def _finished(self, name: str) -> Version | None:
        marker = self._marker(name)
        return (
            Version(name, self.path_of(name), marker.read_json())
            if marker.exists()
            else None
        )


class VersionedTable(VersionStore):
    """A store whose versions are snapshots of one table, stored as Parquet unless a subclass overrides the format.

    ``publish`` writes a full snapshot. ``upsert`` and ``update`` write only the changed keys, as a new delta layer;
    the ``layers`` metadata entry lists the earlier directories that a version depends on.
    """

    def publish(
        self,
        rows: DataFrame,
        name: str | None = None,
        run_id: str | None = None,
        **metrics: Column,
    ) -> Version:
        """Overwrite the table with ``rows``, unless ``run_id`` has already committed a version.

        The row count and any additional ``metrics`` are aggregated during the write and stored as metadata.
        """
        observation = Observation()
        observed = rows.observe(
            observation, F.count("*").alias("rows"), *alias_columns(metrics)
        )

        def write(path: str) -> dict[str, Any]:
            self._write(observed, path)
            return {"schema": rows.schema.jsonValue(), **observation.get}

        return self.version_of_run(run_id) or self.create(write, name, run_id)

    def publish_checked(
        self,
        rows: DataFrame,
        name: str,
        validate: Callable[[DataFrame], dict[str, Any]],
    ) -> Version:
        """Write ``rows`` and commit them unless ``validate`` raises on the written data.

        ``validate`` returns the version's metadata, including the ``rows`` count. Each attempt writes to its own
        subdirectory, so an interrupted attempt does not block a retry under the same name.
        """

        def write(_: str) -> dict[str, Any]:
            attempt_dir = f"{name}/attempt-{uuid.uuid4().hex[:12]}"
            self._write(rows, self.path_of(attempt_dir))
            listing_digest = HadoopPath(
                self.spark, self.path_of(attempt_dir)
            ).listing_digest()
            metadata = validate(self._read([self.path_of(attempt_dir)], rows.schema))
            return {
                "schema": rows.schema.jsonValue(),
                "folder": attempt_dir,
                "listing": listing_digest,
                **metadata,
            }

        return self.create(write, name, resume=True)

    def looks_untouched(self, version: Version) -> bool:
        """Return whether a version's file names, sizes and modification times are unchanged since ``publish_checked``."""
        return (
            version.facts.get("listing")
            == HadoopPath(self.spark, self.path_of(version.folder)).listing_digest()
        )

    def publish_bucketed(
        self, rows: DataFrame, bucket_by: Sequence[str], run_id: str | None = None
    ) -> Version:
        """Overwrite the table with ``rows``, bucketed by ``bucket_by`` so that ``read_near`` can prune buckets."""
        rows, metrics = materialize_with_metrics(
            _with_tombstone(rows, F.lit(False)), count=F.count("*")
        )
        return self._add_layer(
            None, rows, metrics["count"], bucket_by, bucket_by, run_id
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        run_id: str,
        remove: DataFrame | None = None,
        bucket_by: Sequence[str] | None = None,
    ) -> Version:
        """Replace all stored rows for the keys in ``rows``, and delete the stored rows for the keys in ``remove``.

        Keys must not be null. Data is bucketed by ``bucket_by``, a subset of ``keys`` that defaults to all of them.
        Repeating the latest ``run_id``, as a restarted stream does, is a no-op.
        """
        if (latest := self.latest()) and latest.facts["run_id"] == run_id:
            return latest
        changes = _with_tombstone(rows, F.lit(False))
        if remove is not None:
            tombstones = _with_tombstone(remove.select(*keys).distinct(), F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes, metrics = materialize_with_metrics(changes, count=F.count("*"))
        return self._add_layer(
            latest, changes, metrics["count"], keys, bucket_by or keys, run_id
        )

    def update(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        run_id: str,
        remove_if: Column | None = None,
    ) -> Version:
        """Merge the matching stored rows and ``changes`` into one row per key with ``merge_fn``, then upsert them."""
        if (latest := self.latest()) and latest.facts["run_id"] == run_id:
            return latest
        changes, metrics = materialize_with_metrics(changes, count=F.count("*"))
        existing = (
            semi_join(self.read_near(changes), changes, keys)
            if latest
            else changes.limit(0)
        )
        merged = _with_tombstone(
            merge_fn(existing, changes),
            F.lit(False) if remove_if is None else remove_if,
        )
        return self._add_layer(latest, merged, metrics["count"], keys, keys, run_id)

    def read(self, name: str | None = None) -> DataFrame:
        """Read the named or latest version using the schema it was written with."""
        return self._rows(self.version(name))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if there is none."""
        return self.read() if self.latest() else records_to_df(self.spark, [], schema)

    def read_near(
        self, lookup_keys: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Like ``read_or_empty``, but read only the buckets that may contain ``lookup_keys``."""
        latest = self.version() if schema is None else self.latest()
        return (
            self._rows(latest, lookup_keys)
            if latest
            else records_to_df(self.spark, [], schema)
        )

    def _rows(
        self, version: Version, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.facts["schema"])
        if "layers" not in version.facts:
            return self._read([self.path_of(version.folder)], schema)
        layers = _get_layers(version)
        bucket_ids = (
            None
            if lookup_keys is None
            else get_bucket_ids(lookup_keys, version.facts["bucket_by"], layers)
        )
        rows = merge_layers(
            [layer.read(self.spark, self.root, schema, bucket_ids) for layer in layers],
            version.facts["keys"],
        )
        return rows.where(F.isnull(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def _add_layer(
        self,
        base: Version | None,
        changes: DataFrame,
        max_rows: int,
        keys: Sequence[str],
        bucket_by: Sequence[str],
        run_id: str | None,
    ) -> Version:
        """Commit ``changes``, which carry a tombstone column, as a new layer on top of ``base``.

        The table is fully rewritten if ``base`` has incompatible keys or bucketing.
        """
        schema = changes.drop(TOMBSTONE_COLUMN).schema
        layers = _get_layers(base) if base else []
        layout = {"keys": list(keys), "bucket_by": list(bucket_by)}
        base_metadata = base.facts if base else {}
        change_count, retained_layers = base_metadata.get(
            "changes", 0
        ) + 1, select_retained_layers(layers, max_rows)
        if retained_layers and not _can_append_layer(base, layout, change_count):
            retained_layers = []
        layers_to_compact = layers[len(retained_layers) :]
        if retained_layers:
            changes = merge_layers(
                [
                    *(
                        layer.read(self.spark, self.root, schema)
                        for layer in layers_to_compact
                    ),
                    changes,
                ],
                keys,
            )
        else:
            existing = [_with_tombstone(self._rows(base), F.lit(False))] if base else []
            changes = merge_layers([*existing, changes], keys).where(
                F.isnull(TOMBSTONE_COLUMN)
            )
        max_rows += sum(layer.rows for layer in layers_to_compact)

        def write(path: str) -> dict[str, Any]:
            new_layer = Layer.write(
                changes, self.root, path.rsplit("/", 1)[-1], bucket_by, max_rows
            )
            return {
                "schema": schema.jsonValue(),
                **layout,
                "changes": change_count,
                "layers": [*map(asdict, [*retained_layers, new_layer])],
            }

        return self.create(write, run_id=run_id)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)


class AppendLog(VersionStore):
    """An append-only table whose content is the union of all committed versions."""

    def append(self, rows: DataFrame, run_id: str) -> Version:
        """Append ``rows``. Repeating the latest ``run_id``, as a restarted stream does, is a no-op."""

        def write(path: str) -> dict[str, Any]:
            rows.write.parquet(path)
            return {"schema": rows.schema.jsonValue()}

        latest = self.latest()
        return (
            latest
            if latest and latest.facts["run_id"] == run_id
            else self.create(write, run_id=run_id)
        )

    def read(self, name: str | None = None) -> DataFrame:
        """Read all rows as of the named or latest version."""
        as_of_name = self.version(name).name
        return self.added_by(
            version.name for version in self.versions() if version.name <= as_of_name
        )

    def added_by(self, names: Iterable[str]) -> DataFrame:
        """Read only the rows appended by the named versions."""
        schema = StructType.fromJson(self.version().facts["schema"])
        return self.spark.read.schema(schema).parquet(*map(self.path_of, names))


def list_stores(spark: SparkSession, root: str) -> list[VersionStore]:
    """Return one store for each kind of version directory directly under ``root``, committed or not."""
    matches = map(
        re.compile(f"(.+)_{_TIMESTAMP_PATTERN}").fullmatch,
        HadoopPath(spark, root).children("*"),
    )
    return [
        VersionStore(spark, root, kind)
        for kind in sorted({match[1] for match in matches if match})
    ]


def get_feature_store(spark: SparkSession, root: str) -> VersionedTable:
    """Return the feature store under ``root``, including snapshots copied there by external tools."""
    return VersionedTable(spark, root, "features", shared=True)


def session_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the Parquet session table under ``root``."""
    return VersionedTable(spark, root, "exercise_sessions")


def get_serving_state_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the per-exercise serving state table under ``root``."""
    return VersionedTable(spark, root, "serving_state")


def _with_tombstone(rows: DataFrame, is_deleted: Column) -> DataFrame:
    return rows.withColumn(TOMBSTONE_COLUMN, F.when(is_deleted, True))


def _get_layers(version: Version) -> list[Layer]:
    if "layers" in version.facts:
        return [Layer(**layer) for layer in version.facts["layers"]]
    return [Layer(version.folder, version.facts["rows"], buckets=0)]


def _can_append_layer(
    base: Version, layout: dict[str, list[str]], change_count: int
) -> bool:
    """Return whether a layer with this ``layout`` can be appended to ``base`` without a full rewrite."""
    oldest_layer, *newer_layers = _get_layers(base)
    layout_matches = {
        name: base.facts.get(name, value) == value for name, value in layout.items()
    }
    needs_bucketing = (
        not oldest_layer.buckets and change_count > _CHANGES_BEFORE_BUCKETING
    )
    return (
        layout_matches["bucket_by"]
        and (layout_matches["keys"] or not newer_layers)
        and not needs_bucketing
    )
