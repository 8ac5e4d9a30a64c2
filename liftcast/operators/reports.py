"""Helpers for small reports with a fixed set of rows, such as one per feature or per fold."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftcast.functions.columns import alias_columns


def aggregate_each(
    df: DataFrame,
    label_col: str,
    measures: Mapping[str, Mapping[str, Column]],
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Aggregate to one row per ``measures`` entry and ``by`` group, in a single pass without exploding the input."""
    entries = [
        F.struct(F.lit(name).alias(label_col), *alias_columns(aggs))
        for name, aggs in measures.items()
    ]
    wide_df = df.groupBy(*by).agg(F.array(*entries).alias("_entries"))
    return wide_df.select("*", F.inline("_entries")).drop("_entries")


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as a fitted model's metrics. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def explode_percentiles(
    df: DataFrame, values_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Explode the array ``values_col`` into one row per ``percentile``, even when the array is null."""
    exploded_df = df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("_index", "percentile")
    )
    return exploded_df.withColumn(values_col, F.get(values_col, F.col("_index"))).drop(
        "_index"
    )
