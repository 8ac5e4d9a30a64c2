"""Maintenance jobs for the output directories of other jobs."""

from pyspark.sql import SparkSession

from liftcast.operators.reports import records_to_df
from liftcast.plans.outputs import JobResult, build_job_result
from liftcast.schemas import TEXT, build_struct
from liftcast.sources.versions import VersionNotFoundError, list_stores

LATEST_VERSIONS_SCHEMA = build_struct(kind=TEXT, latest=TEXT)


def rebuild_hints(spark: SparkSession, output: str) -> JobResult:
    """Rebuild version hints so readers can find models and tables copied in by another tool, e.g. from a backup.

    Run this only while no job is writing to ``output``. Existing versions are not modified. The result lists the
    latest version of each kind, or null if that kind has no committed version.
    """
    if not (stores := list_stores(spark, output)):
        raise VersionNotFoundError(f"Nothing was published in {output}")
    latest_versions = {store.kind: store.rebuild_hints() for store in stores}
    latest_names = {
        kind: version and version.name for kind, version in latest_versions.items()
    }
    records = [{"kind": kind, "latest": name} for kind, name in latest_names.items()]
    return build_job_result(
        records_to_df(spark, records, LATEST_VERSIONS_SCHEMA), latest=latest_names
    )
