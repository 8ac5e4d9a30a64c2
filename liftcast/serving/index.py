"""The persisted serving index, bucketed so that a small set of requests reads only a few buckets."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from liftcast.schemas import HISTORY_KEY
from liftcast.serving.features import (
    CALENDAR_KEY,
    ServingIndex,
    compute_full_history_features,
    build_training_calendar,
    with_period,
)
from liftcast.serving.state import build_history_states, serving_state
from liftcast.sources.versions import (
    VersionedTable,
    get_feature_store,
    get_serving_state_table,
)


class PublishedIndex:
    """The serving ``state``, bucketed by history key, and the training calendar, bucketed by athlete and period."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.state = get_serving_state_table(spark, folder)
        self._calendar = VersionedTable(spark, folder, "training_calendar")

    def exists(self) -> bool:
        return self._calendar.latest() is not None

    def publish(
        self, sessions: DataFrame, daily_muscle_totals: DataFrame | None = None
    ) -> Self:
        """Build and publish the index from dated sessions with a ``muscle_group`` column, unless it already exists.

        Pass precomputed ``daily_muscle_totals`` to avoid an extra scan of the sessions.
        """
        if not self.exists():
            self.state.publish_bucketed(
                serving_state(build_history_states(sessions)), HISTORY_KEY
            )
            calendar = build_training_calendar(
                sessions if daily_muscle_totals is None else daily_muscle_totals
            )
            self._calendar.publish_bucketed(calendar, CALENDAR_KEY)
        return self

    def features(self, requests: DataFrame) -> DataFrame:
        """Run ``ServingIndex.features``, reading only the buckets of the requested histories and periods."""
        histories = self.state.read_near(requests).select(
            *HISTORY_KEY, "muscle_group", "recent"
        )
        return ServingIndex(
            histories, self._calendar.read_near(with_period(requests))
        ).features(requests)


def get_snapshot_index(spark: SparkSession, root: str, snapshot: str) -> PublishedIndex:
    """Return a handle to a feature snapshot's index under ``root``."""
    return PublishedIndex(spark, f"{root}/serving_index/{snapshot}")


def with_latest_features(
    requests: DataFrame, store_root: str, row_filter: Column | str = "true"
) -> DataFrame:
    """Add status and features from the latest snapshot's index, falling back to its rows matching ``row_filter``."""
    feature_store = get_feature_store(requests.sparkSession, store_root)
    snapshot = feature_store.version().name
    index = get_snapshot_index(requests.sparkSession, store_root, snapshot)
    if index.exists():
        return index.features(requests)
    return compute_full_history_features(
        requests, feature_store.read(snapshot).where(row_filter)
    )
