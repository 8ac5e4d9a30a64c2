"""Read from the live workout service for many accounts, each with its own API key.

Requests run on the executors. Responses are materialized immediately, so that re-evaluating a query plan does
not repeat them. API keys are never stored with the responses.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from liftcast.functions.columns import coalesce_to_empty_string, coalesce_to_zero
from liftcast.functions.text import with_parsed_json
from liftcast.ingest.documents import count_exercises
from liftcast.ingest.exports import (
    HTTP_OK,
    WORKOUT_SUMMARY_SCHEMA,
    get_expected_page_counts,
    audit_exports,
    parse_pages,
    summarize_pages,
)
from liftcast.operators.joins import anti_join, lookup_join
from liftcast.runtime import materialize
from liftcast.schemas import (
    DOCUMENT,
    INT,
    LONG,
    PAGE_KEY,
    PAGES,
    TEXT,
    WORKOUT_KEY,
    build_struct,
)

WORKOUTS_PER_PAGE = 10
# A large account's pages are distributed across tasks in ranges of this size.
_PAGES_PER_RUN = 20
_WAVE_GROWTH_FACTOR = 100
_WORKOUT_RESPONSE_SCHEMA = build_struct(
    athlete_id=LONG, workout_id=TEXT, http_status=INT, body=TEXT
)


class ServiceResponse(NamedTuple):
    """A service response. Status and body are None if none was received; the export timestamp is optional."""

    http_status: int | None = None
    body: str | None = None
    exported_at: datetime | None = None


class WorkoutService(Protocol):
    """Client interface used by the readers. Implementations must be picklable, as they are sent to executors."""

    def page(self, api_key: str, page_no: int, page_size: int) -> ServiceResponse: ...

    def workout(self, api_key: str, workout_id: str) -> ServiceResponse: ...


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the service at ``base_url``. Authenticates each account with the ``api-key`` header."""

    base_url: str
    timeout_seconds: float = 30.0

    def page(self, api_key: str, page_no: int, page_size: int) -> ServiceResponse:
        return self._get(
            api_key, f"?{urlencode({'page': page_no, 'pageSize': page_size})}"
        )

    def workout(self, api_key: str, workout_id: str) -> ServiceResponse:
        return self._get(api_key, f"/{quote(workout_id, safe='')}")

    def _get(self, api_key: str, suffix: str) -> ServiceResponse:
        request = Request(f"{self.base_url.rstrip('/')}/v1/workouts{suffix}")
        request.add_unredirected_header("api-key", api_key)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return ServiceResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return ServiceResponse(error.code)
        except (OSError, HTTPException):
            return ServiceResponse()


def poll_accounts(
    accounts: DataFrame,
    service: WorkoutService,
    exported_at: datetime,
    callers: int,
    page_size: int = WORKOUTS_PER_PAGE,
) -> DataFrame:
    """Fetch one export per account with an API key, as page table rows, using at most ``callers`` concurrent requests.

    Page 1 provides the export timestamp and page count; the remaining pages are fetched in exponentially growing
    waves. A failed request leaves the export incomplete and excludes the account from later waves, without
    affecting other accounts.
    """

    def request_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_range in (row for batch in batches for row in batch.to_pylist()):
            responses = []
            for page_no in range(page_range["first_page"], page_range["last_page"] + 1):
                response = service.page(page_range["api_key"], page_no, page_size)
                response = response._replace(
                    exported_at=page_range.get("exported_at")
                    or response.exported_at
                    or exported_at
                )
                responses.append(
                    dict(
                        response._asdict(),
                        athlete_id=page_range["athlete_id"],
                        page_no=page_no,
                    )
                )
                if response.http_status != HTTP_OK:
                    break
            yield pa.RecordBatch.from_pylist(responses, to_arrow_schema(PAGES))

    def fetch_wave(page_ranges: DataFrame) -> DataFrame:
        responses = page_ranges.repartition(
            callers, "athlete_id", "first_page"
        ).mapInArrow(request_pages, PAGES)
        return materialize(responses)

    accounts = accounts.where(_has_api_key()).select("athlete_id", "api_key")
    waves = [
        fetch_wave(
            accounts.withColumns({"first_page": F.lit(1), "last_page": F.lit(1)})
        )
    ]
    pending = get_expected_page_counts(summarize_pages(waves[0]))
    pages_requested = 1
    while not (
        pending := materialize(pending.where(F.col("expected_pages") > pages_requested))
    ).isEmpty():
        waves.append(
            fetch_wave(
                _split_page_ranges(
                    pending.join(accounts, "athlete_id"),
                    pages_requested + 1,
                    pages_requested * _WAVE_GROWTH_FACTOR,
                )
            )
        )
        pending = anti_join(
            pending,
            summarize_pages(waves[-1]).where(F.isnotnull("fault")),
            ["athlete_id"],
        )
        pages_requested *= _WAVE_GROWTH_FACTOR
    return reduce(DataFrame.union, waves)


def summarize_poll_outcomes(
    accounts: DataFrame, pages: DataFrame, exported_at: datetime
) -> DataFrame:
    """Return each account's poll status: ``skipped`` (no API key), ``failed``, ``empty`` or ``complete``.

    Skipped and failed polls have an ``error``, and failed polls also report their first failed page. Documents are
    counted only for complete polls. The timestamp comes from the account's pages, falling back to the poll's
    ``exported_at`` if no request was made.
    """
    parsed = materialize(parse_pages(pages, WORKOUT_SUMMARY_SCHEMA))
    failed_pages = parsed.dropna(subset="fault").join(
        pages.select(*PAGE_KEY, "http_status"), PAGE_KEY
    )
    first_failures = failed_pages.groupBy("athlete_id").agg(
        F.min(F.struct("page_no", "http_status", "fault")).alias("failure")
    )
    workout_counts = (
        parsed.select("athlete_id", F.explode("workouts").alias("workout"))
        .groupBy("athlete_id")
        .agg(
            F.sum(count_exercises("workout.exercises")).alias("sessions"),
            F.count_distinct("workout.id").alias("distinct_workouts"),
        )
    )
    for summary in (audit_exports(parsed), first_failures, workout_counts):
        accounts = accounts.join(summary, "athlete_id", "left")
    status = (
        F.when(~_has_api_key(), "skipped")
        .when(F.col("usable"), "complete")
        .when(F.col("complete"), "empty")
    )
    count_columns = ["documents", "sessions", "distinct_workouts"]
    return accounts.select(
        "athlete_id",
        status.otherwise("failed").alias("status"),
        "expected_pages",
        F.col("failure.page_no").alias("failed_page"),
        "failure.http_status",
        F.when(_has_api_key(), F.col("failure.fault"))
        .otherwise("no key")
        .alias("error"),
        *(
            coalesce_to_zero(F.when(F.col("usable"), F.col(name))).alias(name)
            for name in count_columns
        ),
        F.coalesce("exported_at", F.lit(exported_at)).alias("exported_at"),
        coalesce_to_zero(F.col("good_pages") + F.col("failed_pages")).alias("calls"),
    )


def fetch_workouts(
    workout_keys: DataFrame, accounts: DataFrame, service: WorkoutService, callers: int
) -> DataFrame:
    """Fetch each distinct (``athlete_id``, ``workout_id``) pair once. ``document`` is null if the fetch fails."""

    def request_workouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            response = (
                service.workout(request["api_key"], request["workout_id"])
                if request["api_key"]
                else ServiceResponse()
            )
            yield pa.RecordBatch.from_pylist(
                [request | response._asdict()],
                to_arrow_schema(_WORKOUT_RESPONSE_SCHEMA),
            )

    requests = lookup_join(
        workout_keys.select(*WORKOUT_KEY).dropna().distinct(), accounts, ["athlete_id"]
    )
    responses = materialize(
        requests.repartition(callers).mapInArrow(
            request_workouts, _WORKOUT_RESPONSE_SCHEMA
        )
    )
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    return with_parsed_json(responses, "document", body, DOCUMENT).drop("body")


def _has_api_key() -> Column:
    return coalesce_to_empty_string("api_key") != ""


def _split_page_ranges(
    accounts: DataFrame, first_page: int, last_page: int
) -> DataFrame:
    """Split each account's expected pages within the given bounds into ranges of at most ``_PAGES_PER_RUN``."""
    end_page = F.least(F.col("expected_pages").cast("long"), F.lit(last_page))
    page_ranges = accounts.withColumn(
        "first_page",
        F.explode(F.sequence(F.lit(first_page), end_page, F.lit(_PAGES_PER_RUN))),
    )
    return page_ranges.withColumn(
        "last_page", F.least(F.col("first_page") + (_PAGES_PER_RUN - 1), end_page)
    )
