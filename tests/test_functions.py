"""Tests for rounding, timestamp parsing and strict JSON parsing."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from liftcast.functions.numbers import round_exact, sum_kg
from liftcast.functions.text import sql_text, with_parsed_json
from liftcast.functions.times import (
    parse_instant,
    parse_wall_clock,
    utc_date,
    utc_hour,
    utc_weekday,
)
from liftcast.operators.reports import records_to_df
from liftcast.schemas import DOUBLE, INT, TEXT, build_struct
from tests.awkward import EDGE_CASE_TEXTS, INVALID_TIMESTAMPS
from tests.compare import collect_dicts


def make_single_column_df(spark, values, data_type):
    return records_to_df(
        spark, [{"value": value} for value in values], build_struct(value=data_type)
    )


def evaluate(spark, values, data_type, expression):
    return [
        record["result"]
        for record in collect_dicts(
            make_single_column_df(spark, values, data_type).select(
                expression.alias("result")
            )
        )
    ]


@pytest.mark.parametrize("places", [1, 2, 4, 9])
def test_round_exact_matches_python_round(spark, places):
    rng = Random(places)
    near_ties = [
        (rng.randrange(-(10**6), 10**6) + 0.5) / 10**places for _ in range(5000)
    ]
    values = [
        2.675,
        0.125,
        7.25,
        7.75,
        -0.004,
        1e300,
        5e-324,
        *near_ties,
        *(rng.random() for _ in range(500)),
    ]
    assert evaluate(spark, values, DOUBLE, round_exact(F.col("value"), places)) == [
        round(v, places) for v in values
    ]


def test_sum_kg_is_exact_for_two_decimal_values(spark):
    assert (
        make_single_column_df(spark, [0.1, 0.2, -0.3] * 100, DOUBLE)
        .agg(sum_kg("value"))
        .first()[0]
        == 0.0
    )


def test_utc_offset_is_applied_to_instants_and_ignored_for_wall_clock_times(spark):
    timestamps = [
        "2024-03-01T00:30:00+02:00",
        "2024-02-29 23:59:59.5",
        "2024-02-29T10:00:00-00:30",
    ]
    end_of_day = datetime(2024, 2, 29, 23, 59, 59, 500_000)
    instants = [
        datetime(2024, 2, 29, 22, 30),
        end_of_day,
        datetime(2024, 2, 29, 10, 30),
    ]
    wall_clock_times = [
        datetime(2024, 3, 1, 0, 30),
        end_of_day,
        datetime(2024, 2, 29, 10),
    ]
    assert evaluate(spark, timestamps, TEXT, parse_instant("value")) == instants
    assert (
        evaluate(spark, timestamps, TEXT, parse_wall_clock("value")) == wall_clock_times
    )


def test_invalid_timestamps_parse_to_null(spark):
    assert set(
        evaluate(spark, [*INVALID_TIMESTAMPS, None], TEXT, parse_instant("value"))
    ) == {None}


def test_date_parts_ignore_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    instant = parse_instant("value")
    date_parts = F.struct(utc_date(instant), utc_weekday(instant), utc_hour(instant))
    actual = evaluate(
        spark, ["2024-01-07T23:30:00", "1969-12-31T23:59:59.5Z"], TEXT, date_parts
    )
    assert [tuple(row.values()) for row in actual] == [
        (date(2024, 1, 7), 6, 23),
        (date(1969, 12, 31), 2, 23),
    ]


def test_json_parsing_requires_single_complete_value(spark):
    # Synthetic inputs: all but the first are intentionally invalid.
    payloads = [
        ' {"a": 1, "b": [2]}\n',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
        None,
    ]
    payloads += ['{"a": 1}], "closed": true}', '{"a": 1}], "b": [']
    parsed_df = with_parsed_json(
        make_single_column_df(spark, payloads, TEXT),
        "parsed",
        "value",
        build_struct(a=INT),
    )
    assert [record["parsed"] for record in collect_dicts(parsed_df)] == [{"a": 1}] + [
        None
    ] * (len(payloads) - 1)


def test_sql_literals_round_trip_arbitrary_strings(spark):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "it's",
        "${spark.master}",
        "🏋",
        "__THIS__",
    ]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts
