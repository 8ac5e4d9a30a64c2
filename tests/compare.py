"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import io
import json
import math
from contextlib import redirect_stdout, suppress
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from liftcast.sources.tables import TABLE_SCHEMAS, table_path
from liftcast.sources.versions import VersionedTable


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in record.items()}
        for record in table.to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (
            tuple(record.values())
            for record in collect_dicts(df.select(*columns or "*"))
        ),
        key=_sort_key,
    )


def read_quarantined_rows(
    spark: SparkSession, output: Path, table_name: str
) -> DataFrame:
    return VersionedTable(spark, f"{output}/set_aside", table_name).read()


def count_rows_on_disk(directory: Path | str) -> int:
    """Count the rows in all Parquet files under a directory, which includes every version ever written there."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def edit_distance(source: str, target: str) -> int:
    distances = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, distances = distances, [i]
        for j, target_char in enumerate(target):
            distances.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    distances[-1] + 1,
                )
            )
    return distances[-1]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, floating-point error and JSON formatting."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert _get_column_types(tables[0]) == _get_column_types(tables[1])
    assert tables[0].num_rows == tables[1].num_rows
    for actual_row, expected_row in zip(
        *[
            sorted(map(_normalize_record, collect_dicts(table)), key=_sort_key)
            for table in tables
        ]
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(tables[0].column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _normalize_value(value: Any) -> Any:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _normalize_record(record: dict[str, Any]) -> tuple:
    with suppress(KeyError, TypeError, ValueError):
        record["set_details"] = json.dumps(
            json.loads(record["set_details"], parse_int=float)
        )
    return tuple(record.values())


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that orders nulls last and tolerates floating-point error."""

    def to_sortable(value: Any) -> Any:
        if isinstance(value, float):
            return round(value + 1e-7 * math.pi, 5)
        return str(value) if isinstance(value, dict | list) else value

    return [(value is None, to_sortable(value)) for value in row]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
