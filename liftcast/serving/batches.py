"""Batch requests: several exercises for a single planned time.

The whole batch is *rejected* if it is malformed, is empty or includes an exercise with no history. Otherwise,
items with missing features are *skipped*, and the batch has *failed* if every item is skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_zero
from liftcast.operators.joins import anti_join
from liftcast.serving.requests import (
    INVALID,
    NO_HISTORY,
    OK,
    error_message,
    is_ok,
    with_planned_at,
    with_status,
)

EMPTY = "empty"
ALL_SKIPPED = "all_skipped"
PARTIAL = "partial"
ITEM_ID_COLUMNS = ["batch_id", "item_pos", "athlete_id", "exercise_name"]
BATCH_METADATA_COLUMNS = ["asked", "well_formed"]


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into one request per item. A malformed or empty batch yields one row with a null exercise."""
    has_nulls = F.isnull("exercises") | F.exists(
        "exercises", lambda name: name.isNull()
    )
    validated = with_planned_at(batches).withColumns(
        {
            "asked": coalesce_to_zero(F.array_size("exercises")),
            "well_formed": F.isnotnull("planned_at") & ~has_nulls,
        }
    )
    items = F.posexplode_outer(F.when(F.col("well_formed"), F.col("exercises")))
    return validated.select(
        "batch_id",
        "athlete_id",
        "planned_at",
        *BATCH_METADATA_COLUMNS,
        items.alias("item_pos", "exercise_name")
    )


def aggregate_batch_outcomes(items: DataFrame) -> DataFrame:
    """Aggregate item ``status`` and ``error`` into each batch's outcome, failing exercise names and reason.

    The items of a batch were exploded from a single row, so collecting them into an array is safe.
    """
    failed_item = F.when(
        ~is_ok(), F.struct("item_pos", "exercise_name", "status", "error")
    )
    batches = items.groupBy("batch_id", "athlete_id", *BATCH_METADATA_COLUMNS).agg(
        F.count_if(is_ok()).alias("answerable"),
        F.sort_array(F.collect_list(failed_item)).alias("faults"),
    )
    failed_items = F.col("faults")
    outcome = F.col("outcome")
    no_history_items = F.filter(failed_items, lambda item: item["status"] == NO_HISTORY)
    with_outcome = batches.withColumn(
        "outcome",
        F.when(~F.col("well_formed"), INVALID)
        .when(F.col("asked") == 0, EMPTY)
        .when(F.array_size(no_history_items) > 0, NO_HISTORY)
        .when(F.col("answerable") == 0, ALL_SKIPPED)
        .when(F.array_size(failed_items) > 0, PARTIAL)
        .otherwise(OK),
    )
    has_skips = outcome.isin(ALL_SKIPPED, PARTIAL)
    skip_reasons = F.transform(
        failed_items,
        lambda item: F.concat_ws(": ", item["exercise_name"], item["error"]),
    )
    return with_outcome.select(
        "batch_id",
        "athlete_id",
        outcome,
        "asked",
        F.when(outcome.isin(PARTIAL, OK), F.col("answerable"))
        .otherwise(0)
        .cast("int")
        .alias("answered"),
        F.when(outcome == NO_HISTORY, _names(no_history_items))
        .when(has_skips, _names(failed_items))
        .alias("at_fault"),
        F.when(outcome == INVALID, "The exercises or the planned time are malformed")
        .when(outcome == EMPTY, "The list of exercises is empty")
        .when(
            outcome == NO_HISTORY,
            F.concat(
                F.lit("The athlete has no dated session of: "), _names(no_history_items)
            ),
        )
        .when(has_skips, F.array_join(skip_reasons, "; "))
        .alias("reason"),
    )


def compute_expected_outcomes(batches: DataFrame, histories: DataFrame) -> DataFrame:
    """Compute batch outcomes from the output of ``summarize_histories``, without needing a model."""
    return aggregate_batch_outcomes(
        with_status(explode_batches(batches), histories).withColumn(
            "error", error_message()
        )
    )


def filter_accepted_responses(item_responses: DataFrame) -> DataFrame:
    """Keep the responses for OK items in batches that were not rejected."""
    no_history_items = item_responses.where(F.col("status") == NO_HISTORY)
    return anti_join(
        item_responses.where(is_ok()), no_history_items, ["batch_id"]
    ).drop(*BATCH_METADATA_COLUMNS, "status", "error")


def _names(items: Column) -> Column:
    return F.array_join(items["exercise_name"], ", ")
