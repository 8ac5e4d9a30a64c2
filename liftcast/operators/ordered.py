"""Skew-tolerant window computations over ordered groups of any size.

A window processes each group in a single task. Here a hot group is first split into *blocks* of consecutive
rows, the window runs on each block, and the result is merged with a small summary of the other blocks. If there
are no hot groups, the plan is a plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import starmap
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from liftcast.operators.skew import SkewSample
from liftcast.runtime import materialize, get_shuffle_partitions

Aggregate = Callable[[Column | str], Column]

_GROUP = "_group_hash"
_HOT = "_is_hot"
_BLOCK = "_block"
_BORROWED = "_borrowed"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Functions that merge two partial aggregates, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``F.sum``, ``F.max`` or ``F.min`` within a group; null if the window frame contains no value.

    The frame spans from the group's start to ``reach`` rows past the current row. ``looks_ahead`` reverses the order.
    """

    aggregate: Aggregate
    value: Column | str
    reach: int
    looks_ahead: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        # Spark recomputes frames with only an unbounded end for every row, so reverse the order to look ahead.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.reach)
        )

    @property
    def covers_group(self) -> bool:
        return self.reach == Window.unboundedFollowing


def over_preceding(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows before the current row."""
    return RunningAggregate(aggregate, value, reach=-1)


def so_far(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows up to and including the current row."""
    return RunningAggregate(aggregate, value, reach=0)


def over_following(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows after the current row. Tied rows may count as both preceding and following."""
    return RunningAggregate(aggregate, value, reach=-1, looks_ahead=True)


def over_group(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Aggregate over the whole group."""
    return RunningAggregate(aggregate, value, reach=Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``. Ties are broken arbitrarily."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool = False
    least_tasks: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        derived_from: DataFrame | None = None,
        sample: SkewSample | None = None,
        max_block_rows: float = math.inf,
    ) -> Self:
        """Group ``df``, splitting hot groups into blocks. Passing an existing ``sample`` of it saves two scans.

        If ``df`` is expensive to compute, pass the source it was aggregated from as ``derived_from``. Skew
        detection then runs on that source, and ``df`` is computed only once.
        """
        skew_sample = sample or SkewSample.of(
            df if derived_from is None else derived_from
        )
        block_rows = skew_sample.block_rows(keys, max_block_rows)
        if block_rows is None:
            return cls(df, keys, order_by)
        if derived_from is not None:
            df = materialize(df)
        cuts_df = (sample or SkewSample.of(df)).cut_points(
            F.xxhash64(*keys).alias(_GROUP), order_by, block_rows
        )
        split_df = _with_blocks(df, keys, order_by, cuts_df)
        return (
            cls(df, keys, order_by)
            if split_df is None
            else cls(split_df, keys, order_by, is_split=True)
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_HOT, _BLOCK)

    def in_tasks(self, num_partitions: int) -> Self:
        """Distribute the groups, or their blocks, across at least ``num_partitions`` partitions."""
        if self.is_split:
            return replace(self, least_tasks=num_partitions)
        return replace(self, frame=self.frame.repartition(num_partitions, *self.keys))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group as the column ``name``."""
        return self.scan(**{name: so_far(F.sum, F.lit(1))})

    def scan(self, **columns: RunningAggregate) -> Self:
        """Add running aggregates. A chained ``scan`` can build on them without another shuffle."""
        window_cols = {
            name: spec.over(self._partition, self.order)
            for name, spec in columns.items()
        }
        if not self.is_split:
            return replace(self, frame=self.frame.withColumns(window_cols))
        partial_df = self._spread(self.frame).withColumns(window_cols)

        def merge_partials(name: str, spec: RunningAggregate) -> Column:
            merge = (
                F.coalesce if spec.covers_group else _MERGE_FUNCTIONS[spec.aggregate]
            )
            return merge(F.col(f"_blocks_{name}"), F.col(name))

        # Small enough to broadcast: one row per block, and at most twice as many blocks as cut points.
        block_aggs_df = F.broadcast(self._over_blocks(columns))
        joined_df = partial_df.join(
            block_aggs_df, F.struct(*self._partition) == F.col("_partition"), "left"
        )
        merged_df = joined_df.withColumns(
            {name: merge_partials(name, spec) for name, spec in columns.items()}
        )
        return replace(self, frame=merged_df.select(*partial_df.columns))

    def look_back(self, column: str, num_lags: int, into: str) -> DataFrame:
        """Add the array column ``into`` with the last ``num_lags`` non-null values of ``column`` before each row.

        Values are ordered newest first and padded with nulls when the group has too few earlier values.
        """

        def build_lag_array(window: WindowSpec) -> Column:
            lags = [
                F.expr(f"lag({column}, {offset}) IGNORE NULLS")
                for offset in range(1, num_lags + 1)
            ]
            return F.array(*[lag.over(window) for lag in lags])

        if not self.is_split:
            return self.frame.withColumn(
                into,
                build_lag_array(Window.partitionBy(*self.keys).orderBy(*self.order)),
            )
        overlap_df = self._rows_before_blocks(column, num_lags).withColumn(
            _BORROWED, F.lit(True)
        )
        padded_df = self.frame.withColumn(_BORROWED, F.lit(False)).unionByName(
            overlap_df, allowMissingColumns=True
        )
        window = Window.partitionBy(*self._partition).orderBy(
            F.desc(_BORROWED), *self.order
        )
        lagged_df = self._spread(padded_df).withColumn(into, build_lag_array(window))
        return lagged_df.where(~F.col(_BORROWED)).drop(_HOT, _BLOCK, _BORROWED)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _BLOCK] if self.is_split else list(self.keys)

    @property
    def _split_rows(self) -> DataFrame:
        return self.frame.where(_HOT)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition to a fixed count. Duplicates compress so well that AQE would otherwise coalesce their blocks."""
        return df.repartition(
            max(get_shuffle_partitions(df.sparkSession), self.least_tasks),
            *self._partition,
        )

    def _over_blocks(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """For each block, compute every aggregate over the blocks that its window frame fully covers."""
        block_totals_df = self._split_rows.groupBy(*self._partition).agg(
            *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
        )

        def agg_blocks(name: str, spec: RunningAggregate) -> Column:
            block_spec = replace(
                spec, value=name, reach=spec.reach if spec.covers_group else -1
            )
            return block_spec.over(self.keys, [_BLOCK]).alias(f"_blocks_{name}")

        return block_totals_df.select(
            F.struct(*self._partition).alias("_partition"),
            *starmap(agg_blocks, columns.items()),
        )

    def _rows_before_blocks(self, column: str, num_lags: int) -> DataFrame:
        """Return the last ``num_lags`` rows with a non-null ``column`` before each block. They may span blocks."""
        newest_first = [F.isnull(column), *map(F.desc, self.order)]
        non_null_rows = F.collect_list(
            F.when(F.isnotnull(column), F.struct(*self.order, column))
        )
        tails_df = (
            top_n_per_group(self._split_rows, self._partition, newest_first, num_lags)
            .groupBy(*self._partition)
            .agg(F.when(F.count(column) > 0, non_null_rows).alias("_tail"))
        )
        previous_tails_df = OrderedGroups(tails_df, self.keys, [_BLOCK]).look_back(
            "_tail", num_lags, into="_tails"
        )
        latest_rows = F.slice(
            F.sort_array(F.flatten(F.array_compact("_tails")), asc=False), 1, num_lags
        )
        return previous_tails_df.select(*self._partition, F.inline(latest_rows))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the column ``place`` if given.

    Spark also applies the limit before the shuffle, so a hot group shuffles only ``n`` rows per input task.
    """
    rank_col = place or "_place"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_df = ranked_df.where(F.col(rank_col) <= n)
    return top_df if place else top_df.drop(rank_col)


def _with_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], cuts_df: DataFrame
) -> DataFrame | None:
    """Flag the rows of hot groups and add block IDs that increase in sort order within them and are 0 elsewhere.

    The cut points are embedded in the plan as a literal, so every branch and every retried task sees the same
    blocks. Returns None if there are no cut points.
    """
    # A hash collision with a hot group is harmless: it only causes an unnecessary split.
    hashed_df = df.withColumn(_GROUP, F.xxhash64(*keys))
    sort_key = F.struct(_GROUP, *order_by)
    cuts_json, num_cuts, num_distinct_cuts, hot_groups = cuts_df.agg(
        F.to_json(F.collect_list(sort_key), _JSON_TIMESTAMP_OPTIONS),
        F.count("*"),
        F.size(F.collect_set(sort_key)),
        F.array_join(F.collect_set(_GROUP).cast("array<string>"), ", "),
    ).first()
    if num_cuts == 0:
        return None
    cuts = F.sort_array(
        F.from_json(
            F.lit(cuts_json), ArrayType(cuts_df.schema), _JSON_TIMESTAMP_OPTIONS
        )
    )

    def assign_blocks(block_id: Column) -> DataFrame:
        is_hot = F.expr(f"{_GROUP} IN ({hot_groups})")
        return hashed_df.withColumns(
            {_HOT: is_hot, _BLOCK: F.when(is_hot, block_id).otherwise(0)}
        ).drop(_GROUP)

    num_cuts_below = _partition_point(cuts, num_cuts, lambda cut: cut < sort_key)
    if num_distinct_cuts == num_cuts:
        return assign_blocks(num_cuts_below)

    # A duplicate cut point means a run of tied rows longer than a block. Salt these rows randomly across
    # the equal cuts, and materialize the result because the assignment is nondeterministic.
    num_cuts_tied = (
        _partition_point(cuts, num_cuts, lambda cut: cut <= sort_key) - num_cuts_below
    )
    return materialize(
        assign_blocks(num_cuts_below + (F.rand() * num_cuts_tied).cast("int"))
    )


def _partition_point(
    sorted_array: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        return F.when(
            (candidate <= size) & predicate(F.get(sorted_array, candidate - 1)),
            candidate,
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
