"""Parsing and auditing of paginated full-account exports.

An *export* is one poll of one account. A page is *valid* if the service returned HTTP 200 with a well-formed
JSON object. An export is *complete* if page 1 and every other page within its page count are valid. It is
*usable* if it is complete and contains a workout; an account's latest usable export is the one *in use*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from liftcast.functions.columns import coalesce_to_empty_array, coalesce_to_zero
from liftcast.functions.text import with_parsed_json
from liftcast.functions.times import parse_instant
from liftcast.ingest.documents import count_exercises, count_sets
from liftcast.operators.joins import broadcast_if_small, lookup_join
from liftcast.operators.ordered import (
    OrderedGroups,
    over_preceding,
    top_n_per_group,
    over_following,
)
from liftcast.runtime import materialize
from liftcast.schemas import DOCUMENT, EXPORT_KEY, INT, PAGE_KEY, TEXT, build_struct

HTTP_OK = 200

WORKOUT_ID_SCHEMA = build_struct(id=TEXT)
# Minimal schema for listing a workout and counting its sets, without parsing the set values.
WORKOUT_SUMMARY_SCHEMA = build_struct(
    WORKOUT_ID_SCHEMA,
    title=TEXT,
    start_time=TEXT,
    updated_at=TEXT,
    exercises=ArrayType(build_struct(sets=ArrayType(build_struct(index=INT)))),
)


def parse_pages(pages: DataFrame, document_schema: DataType = DOCUMENT) -> DataFrame:
    """Parse and deduplicate pages into ``page_count``, ``workouts`` and a ``documents`` count, or a ``fault``.

    Workouts are parsed with ``document_schema``; pass a string type to keep their raw JSON. Duplicates are
    dropped after parsing, so only the fields in that schema are shuffled rather than the whole body.
    """
    status = F.col("http_status")
    ok_body = F.when(status == HTTP_OK, F.col("body"))
    page_schema = build_struct(page_count=INT, workouts=ArrayType(document_schema))
    error_reason = (
        F.when(status.isNull(), "no answer")
        .when(status != HTTP_OK, F.format_string("refused with status %d", status))
        .when(F.col("page").isNull(), "malformed body")
    )
    parsed = with_parsed_json(pages, "page", ok_body, page_schema).select(
        *PAGE_KEY, error_reason.alias("fault"), "page.*"
    )
    return top_n_per_group(
        parsed.withColumn("documents", coalesce_to_zero(F.array_size("workouts"))),
        PAGE_KEY,
        ["fault"],
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Parse pages and drop their workouts, keeping only what is needed to audit an export."""
    return parse_pages(pages, WORKOUT_ID_SCHEMA).drop("workouts")


def faulty_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the raw invalid pages, each with its ``fault``."""
    page_errors = parsed.where(~_is_valid_page()).select(*PAGE_KEY, "fault")
    return lookup_join(
        pages, broadcast_if_small(page_errors), PAGE_KEY, "inner"
    ).dropDuplicates(PAGE_KEY)


def get_listed_workouts(parsed: DataFrame) -> DataFrame:
    """Return a summary of every document on a valid page, with its page key and position."""
    return _explode_documents(parsed).select(
        *PAGE_KEY,
        "page_pos",
        F.col("document.id").alias("workout_id"),
        "document.title",
        parse_instant("document.start_time").alias("start_time"),
        parse_instant("document.updated_at").alias("updated_at"),
        count_exercises("document.exercises").alias("exercise_count"),
        count_sets("document.exercises").alias("set_count"),
    )


def audit_exports(parsed: DataFrame) -> DataFrame:
    """Return one row per export with its page and document counts and ``complete`` and ``usable`` flags."""
    is_expected_page = F.col("page_no").between(1, F.col("expected_pages"))
    is_complete = F.count_if(_is_valid_page() & is_expected_page).eqNullSafe(
        F.col("expected_pages")
    )
    return (
        lookup_join(parsed, get_expected_page_counts(parsed), EXPORT_KEY)
        .groupBy(*EXPORT_KEY, "expected_pages")
        .agg(
            F.count_if(_is_valid_page()).alias("good_pages"),
            F.count("fault").alias("failed_pages"),
            F.sum("documents").alias("documents"),
            is_complete.alias("complete"),
            (
                is_complete
                & (F.count_if(is_expected_page & (F.col("documents") > 0)) > 0)
            ).alias("usable"),
        )
    )


def get_expected_page_counts(parsed: DataFrame) -> DataFrame:
    """Return ``expected_pages`` for each export whose first page is valid."""
    first_pages = parsed.where(_is_valid_page() & (F.col("page_no") == 1))
    return first_pages.select(
        *EXPORT_KEY, F.greatest("page_count", F.lit(1)).alias("expected_pages")
    )


def get_latest_usable_exports(audit: DataFrame) -> DataFrame:
    """Return each athlete's latest usable export, with its ``expected_pages``."""
    usable_exports = audit.where("usable").select(*EXPORT_KEY, "expected_pages")
    return top_n_per_group(usable_exports, ["athlete_id"], [F.desc("exported_at")])


def incomplete_exports(audit: DataFrame) -> DataFrame:
    """Return the exports with missing or failed pages, each with a ``reason``."""
    reason = F.when(
        F.col("expected_pages").isNull(), "page 1 failed or is missing"
    ).otherwise(
        F.format_string(
            "of %d announced pages some are missing or failed", "expected_pages"
        )
    )
    return audit.where(~F.col("complete")).select(
        *EXPORT_KEY,
        "expected_pages",
        "good_pages",
        "failed_pages",
        reason.alias("reason"),
    )


def extract_export_documents(
    pages: DataFrame, exports: DataFrame, document_schema: DataType = DOCUMENT
) -> DataFrame:
    """Return one row per ``document`` in the given exports. Pages of other exports are never parsed."""
    return _explode_documents(
        parse_pages(_filter_export_pages(pages, exports), document_schema)
    )


def extract_export_workouts(pages: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the documents in the given exports as rows of the workout table."""
    return extract_export_documents(pages, exports).select(
        "athlete_id", "document.*", F.col("exported_at").alias("fetched_at")
    )


def build_completeness_report(pages: DataFrame) -> DataFrame:
    """Audit every export for failed or missing pages and duplicate workouts, and flag the exports in use."""
    parsed = materialize(parse_pages(pages, WORKOUT_ID_SCHEMA))
    audit = audit_exports(parsed)
    distinct_workouts = (
        parsed.select(*EXPORT_KEY, F.explode("workouts.id").alias("workout_id"))
        .groupBy(*EXPORT_KEY)
        .agg(F.count_distinct("workout_id").alias("distinct_workouts"))
    )
    exports_in_use = get_latest_usable_exports(audit).select(
        *EXPORT_KEY, F.lit(True).alias("in_use")
    )
    return (
        audit.join(_find_first_missing_pages(parsed), EXPORT_KEY, "left")
        .join(distinct_workouts, EXPORT_KEY, "left")
        .join(exports_in_use, EXPORT_KEY, "left")
        .select(
            *EXPORT_KEY,
            "expected_pages",
            "good_pages",
            "failed_pages",
            F.when(F.col("expected_pages").isNull(), 1)
            .when(~F.col("complete"), F.col("first_absent").cast("int"))
            .alias("first_gap"),
            "complete",
            "documents",
            coalesce_to_zero("distinct_workouts").alias("distinct_workouts"),
            F.col("in_use").isNotNull().alias("in_use"),
        )
    )


def build_change_feed(pages: DataFrame) -> DataFrame:
    """Return the workouts added, edited and deleted between consecutive usable exports.

    Each workout is emitted twice, as the new state of its own export and as the old state of the next, so
    a single aggregation can pair the two.
    """

    def build_state(document: Column) -> Column:
        return F.struct(
            document["id"].alias("id"),
            document["updated_at"].alias("updated_at"),
            count_sets(document["exercises"]).alias("sets"),
        )

    def build_diff_side(
        is_new: bool, exported_at_col: str, previous_col: str
    ) -> Column:
        return F.struct(
            F.lit(is_new).alias("is_new"),
            F.col(exported_at_col).alias("exported_at"),
            F.col(previous_col).alias("previous_exported_at"),
        )

    summaries = parse_pages(pages, WORKOUT_SUMMARY_SCHEMA)
    parsed = materialize(
        summaries.withColumn(
            "workouts", F.transform(coalesce_to_empty_array("workouts"), build_state)
        )
    )
    usable_exports = (
        audit_exports(parsed).where("usable").select(*EXPORT_KEY, "expected_pages")
    )
    ordered_exports = OrderedGroups.of(
        usable_exports, ["athlete_id"], ["exported_at"], derived_from=parsed
    ).scan(
        before=over_preceding(F.max, "exported_at"),
        after=over_following(F.min, "exported_at"),
    )
    diff_sides = _filter_export_pages(parsed, ordered_exports.rows).select(
        "athlete_id",
        "workouts",
        F.inline(
            F.array(
                build_diff_side(True, "exported_at", "before"),
                build_diff_side(False, "after", "exported_at"),
            )
        ),
    )
    states = diff_sides.where(F.col("exported_at").isNotNull()).withColumn(
        "state", F.explode("workouts")
    )
    state_pairs = states.groupBy(
        *EXPORT_KEY, "previous_exported_at", F.col("state.id").alias("workout_id")
    ).agg(
        F.max(F.when(~F.col("is_new"), F.col("state"))).alias("old"),
        F.max(F.when(F.col("is_new"), F.col("state"))).alias("new"),
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "deleted")
        .when(~F.col("old.updated_at").eqNullSafe(F.col("new.updated_at")), "edited")
    )
    return state_pairs.where(change_type.isNotNull()).select(
        *EXPORT_KEY,
        "workout_id",
        change_type.alias("change_type"),
        "previous_exported_at",
        F.col("old.sets").alias("old_sets"),
        F.col("new.sets").alias("new_sets"),
    )


def _is_valid_page() -> Column:
    return F.col("fault").isNull()


def _explode_documents(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        *PAGE_KEY, F.posexplode("workouts").alias("page_pos", "document")
    )


def _filter_export_pages(pages: DataFrame, exports: DataFrame) -> DataFrame:
    export_pages = lookup_join(pages, broadcast_if_small(exports), EXPORT_KEY, "inner")
    return export_pages.where(F.col("page_no").between(1, F.col("expected_pages")))


def _find_first_missing_pages(parsed: DataFrame) -> DataFrame:
    """Return, per export, the lowest missing or invalid page number that directly follows a valid page."""
    valid_pages = parsed.where(_is_valid_page() & (F.col("page_no") >= 1)).select(
        *EXPORT_KEY, F.col("page_no").cast("long")
    )
    missing_pages = valid_pages.withColumn("page_no", F.col("page_no") + 1).join(
        valid_pages, PAGE_KEY, "left_anti"
    )
    return missing_pages.groupBy(*EXPORT_KEY).agg(
        F.min("page_no").alias("first_absent")
    )
