"""The raw archive: unmodified workout documents stored as JSON Lines, one snapshot per ingest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftcast.schemas import DOCUMENT, INSTANT, LONG, build_struct
from liftcast.sources.versions import Version, VersionedTable

_LINE_SCHEMA = build_struct(athlete_id=LONG, fetched_at=INSTANT, workout=DOCUMENT)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


class RawArchive(VersionedTable):
    """Snapshots named ``workouts_YYYYMMDD_HHMMSS``. Each line has ``athlete_id``, ``fetched_at`` and ``workout``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "workouts")

    def add_workouts(
        self, workouts: DataFrame, run_id: str | None = None
    ) -> Version | None:
        """Archive parsed workout documents. Nothing is written if the input is empty."""
        if workouts.isEmpty():
            return None
        document = F.to_json(F.struct(*DOCUMENT.fieldNames()), _JSON_OPTIONS)
        return self.publish(
            workouts.select(_to_json_line("fetched_at", document)), run_id=run_id
        )

    def add_listed(
        self, raw_documents: DataFrame, run_id: str | None = None
    ) -> Version:
        """Archive documents from their raw JSON, preserving fields outside the declared schema."""
        # JSON only allows unescaped newlines between tokens, so replacing them with spaces is safe.
        single_line_json = F.replace(
            F.coalesce("document", F.lit("null")), F.lit("\n"), F.lit(" ")
        )
        return self.publish(
            raw_documents.select(_to_json_line("exported_at", single_line_json)),
            run_id=run_id,
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.text(path)

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        records = (
            self.spark.read.schema(_LINE_SCHEMA)
            .options(**_JSON_OPTIONS, lineSep="\n")
            .json(paths)
        )
        return records.select("athlete_id", "workout.*", "fetched_at")


def read_document_arrays(spark: SparkSession, path: str, athlete_id: int) -> DataFrame:
    """Read one athlete's JSON array files, using each file's modification time as ``fetched_at``."""
    documents = (
        spark.read.schema(DOCUMENT).options(multiLine=True, mode="FAILFAST").json(path)
    )
    return documents.select(
        F.lit(athlete_id).cast("long").alias("athlete_id"),
        *DOCUMENT.fieldNames(),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )


def _to_json_line(fetched_at_column: str, document: Column) -> Column:
    metadata_json = F.to_json(
        F.struct("athlete_id", F.col(fetched_at_column).alias("fetched_at")),
        _JSON_OPTIONS,
    )
    return F.concat(
        F.rtrim(metadata_json, F.lit("}")), F.lit(',"workout":'), document, F.lit("}")
    ).alias("line")
