"""Detect skewed groups that are too large for one task.

A sample determines which groups are *hot* and where to split them. It only affects how rows are
partitioned: results do not depend on the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftcast.runtime import materialize, get_shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.liftcast.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000

# Upper bound on the number of hot keys or cut points, regardless of input size.
MAX_BLOCKS = 65_536
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 32
_SEED = 17


@dataclass(frozen=True)
class SkewSample:
    """A sample whose ``fraction`` is large enough to detect a group of ``least`` rows, the minimum block size."""

    rows: DataFrame
    fraction: float
    least: int

    @classmethod
    def of(cls, df: DataFrame, min_block_rows: int = DEFAULT_MIN_BLOCK_ROWS) -> Self:
        """Sample lazily, so each use rereads only the columns it needs. Spark config overrides ``min_block_rows``."""
        min_block_rows = int(
            df.sparkSession.conf.get(MIN_BLOCK_ROWS_SETTING, str(min_block_rows))
        )
        fraction = min(1.0, _SAMPLES_PER_BLOCK / min_block_rows)
        return cls(df.sample(fraction, _SEED), fraction, min_block_rows)

    def stored(self) -> Self:
        """Materialize the sample so it is computed only once."""
        return replace(self, rows=materialize(self.rows))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def estimated_rows(self) -> int:
        """Estimate the row count of the data that the sample represents."""
        return round(self.rows.count() / self.fraction)

    def block_rows(
        self, keys: Sequence[str], at_most: float = math.inf
    ) -> float | None:
        """Return the target number of rows per block, or None if no group exceeds it.

        The target is a quarter of an average shuffle partition, clamped between ``spark.liftcast.minBlockRows`` and
        ``at_most``.
        """
        counts_df = self.rows.groupBy(*keys).count()
        total, max_group_rows = counts_df.agg(
            F.sum("count") / self.fraction, F.max("count") / self.fraction
        ).first()
        if total is None:
            return None
        num_blocks = min(
            get_shuffle_partitions(self.rows.sparkSession) * _BLOCKS_PER_PARTITION,
            MAX_BLOCKS // 2,
        )
        block_rows = max(self.least, min(total / num_blocks, at_most))
        return block_rows if max_group_rows > block_rows else None

    def hot_values(self, key: str, at_most: float = math.inf) -> list[Any]:
        """Return the values of ``key`` estimated to have more than ``block_rows`` rows, most frequent first."""
        block_rows = self.block_rows([key], at_most)
        if block_rows is None:
            return []
        hot_keys_df = (
            self.rows.groupBy(key)
            .count()
            .where(F.col("count") > block_rows * self.fraction)
        )
        return [
            row[key] for row in hot_keys_df.orderBy(F.desc("count")).take(MAX_BLOCKS)
        ]

    def cut_points(
        self, group_key: Column, order_by: Sequence[str], block_rows: float
    ) -> DataFrame:
        """Return the ``group_key`` and ``order_by`` values that split each hot group about every ``block_rows`` rows."""
        stride = min(block_rows * self.fraction, _SAMPLES_PER_BLOCK)
        subsample_df = self.rows.select(group_key, *order_by).sample(
            stride / (block_rows * self.fraction), _SEED + 1
        )
        row_number = F.row_number().over(
            Window.partitionBy(subsample_df.columns[0]).orderBy(*order_by)
        )
        cuts_df = subsample_df.withColumn("_place", row_number).where(
            F.col("_place") % round(stride) == 0
        )
        return cuts_df.drop("_place").limit(MAX_BLOCKS)
