"""Output locations, result types and publishing helpers shared by all jobs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from liftcast.sources.versions import Version, VersionedTable

log = logging.getLogger("liftcast")


@dataclass(frozen=True)
class JobResult:
    """A job's main output as persisted, and a ``report`` of run metadata and metrics."""

    rows: DataFrame
    report: dict[str, Any]


@dataclass(frozen=True)
class Workspace:
    """The standard directory layout of a pipeline under one root path."""

    root: str

    @property
    def ingested(self) -> str:
        return f"{self.root}/ingested"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def releases(self) -> str:
        return f"{self.root}/releases"

    @property
    def forecasts(self) -> str:
        return f"{self.root}/forecasts"


def build_job_result(rows: DataFrame, **report: Any) -> JobResult:
    log.info("%s", report)
    return JobResult(rows, report)


def build_published_result(
    table: VersionedTable, version: Version, **report: Any
) -> JobResult:
    """Build the result of a job whose main output is ``version`` of ``table``."""
    return build_job_result(
        table.read(version.name),
        version=version.name,
        rows_written=version.facts["rows"],
        **report,
    )


def publish(
    rows: DataFrame, output: str, kind: str, run_id: str | None = None, **report: Any
) -> JobResult:
    """Publish ``rows`` as the new version of the ``kind`` table under ``output``."""
    table = VersionedTable(rows.sparkSession, output, kind)
    return build_published_result(table, table.publish(rows, run_id=run_id), **report)


def set_aside(
    rows: DataFrame, output: str, kind: str, run_id: str | None = None
) -> int:
    """Write rejected rows to a quarantine table under ``<output>/set_aside`` and return the row count."""
    return (
        VersionedTable(rows.sparkSession, f"{output}/set_aside", kind)
        .publish(rows, run_id=run_id)
        .facts["rows"]
    )
