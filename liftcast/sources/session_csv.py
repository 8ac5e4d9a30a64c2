"""CSV (RFC 4180) support for the session table, covering our own exports and externally supplied files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftcast.functions.columns import with_pushdown_barrier, coalesce_to_empty_string
from liftcast.functions.times import parse_instant
from liftcast.schemas import SESSIONS
from liftcast.sources.versions import VersionedTable

# An imported file belongs to one athlete, and exercise positions are derived from its record order.
FILE_COLUMNS = [
    name for name in SESSIONS.fieldNames() if name not in ("athlete_id", "exercise_pos")
]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Multiline fields make a file unsplittable, so each file must be small enough for one task.
_RECORDS_PER_FILE = 250_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_FIELD_PATTERN}'
_VALID_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"){_UNQUOTED_FIELD_PATTERN})'
)
_RECORD_PATTERN = (
    rf"\G(?!\z)({_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


class CsvTable(VersionedTable):
    """A versioned table stored as CSV files with a header. Empty strings and nulls both read back as null."""

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
        ).csv(path)

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
            .csv(paths)
        )


def get_session_csv_table(spark: SparkSession, root: str) -> CsvTable:
    """Return the CSV session table under ``root``."""
    return CsvTable(spark, root, "sessions_csv")


def parse_session_files(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one typed row per record. Invalid rows have a ``fault`` and the raw ``record``.

    Records are split before validation, so a malformed record affects neither earlier records nor other files.
    """
    records = files.select(
        "file_id",
        "athlete_id",
        F.posexplode(F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN))).alias(
            "record_no", "record"
        ),
    ).where(F.col("record_no") > 0)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(rf"\G,({_ANY_FIELD_PATTERN})")
    )
    tokenized = records.withColumn(
        "fields", with_pushdown_barrier(F.transform(raw_fields, _unquote))
    )

    string_columns = {
        name: F.get("fields", index) for index, name in enumerate(FILE_COLUMNS)
    }
    typed = tokenized.withColumns(
        string_columns
        | {"exercise_name": coalesce_to_empty_string(string_columns["exercise_name"])}
        | {
            name: parse_instant(string_columns[name])
            for name in ("start_time", "end_time")
        }
        | {
            name: _parse_integer(string_columns[name])
            for name in ("total_sets", "total_reps")
        }
        | {
            name: _parse_finite_number(string_columns[name])
            for name in ("total_volume_kg", "avg_weight_kg")
        }
    )
    field_count = F.array_size("fields")
    validation_error = (
        F.when(~F.col("record").rlike(_VALID_RECORD_PATTERN), "quotes do not close")
        .when(
            field_count != len(FILE_COLUMNS),
            F.format_string(f"%d fields instead of {len(FILE_COLUMNS)}", field_count),
        )
        .when(
            F.isnull("total_sets") | F.isnull("total_reps"),
            "sets or reps are not integers",
        )
        .when(
            F.isnull("total_volume_kg") | F.isnull("avg_weight_kg"),
            "weights are not finite numbers",
        )
    )
    return typed.withColumn("fault", validation_error).select(
        "file_id",
        "athlete_id",
        "record_no",
        *FILE_COLUMNS,
        "fault",
        F.when(F.isnotnull("fault"), F.col("record")).alias("record"),
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records as sessions. Record order in the file determines exercise order within a workout."""
    valid_records = parsed.where(F.isnull("fault")).withColumn(
        "exercise_pos", F.col("record_no") - 1
    )
    return valid_records.select("file_id", *SESSIONS.fieldNames())


def bad_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.isnotnull("fault")).select(
        "file_id", "athlete_id", "record_no", "fault", "record"
    )


def read_session_files(spark: SparkSession, path: str, athlete_id: int) -> DataFrame:
    """Read one athlete's CSV files, one row per file, as input for ``parse_session_files``."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(athlete_id).cast("long").alias("athlete_id"),
        F.col("value").alias("csv_text"),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
