"""Helpers for null handling and building column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def coalesce_to_empty_string(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(""))


def coalesce_to_empty_array(col: Column | str) -> Column:
    return F.coalesce(col, F.array())


def coalesce_to_zero(col: Column | str) -> Column:
    return F.coalesce(col, F.lit(0))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it in downstream filters."""
    return F.explode(F.array(expr))


def content_digest(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum of the given columns that is independent of row order."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    return F.concat_ws("/", F.count("*"), F.sum(row_hash))
