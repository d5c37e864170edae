"""Tests for column expressions on valid and deliberately malformed input."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import col

from smeltery.functions import parsing
from smeltery.functions.csv import parse_fields
from smeltery.functions.dates import (
    date_from_key,
    date_key,
    seconds_between,
    timestamp_literal,
)
from smeltery.functions.names import resolve_name_collisions, quote_identifier


def evaluate_expression(spark, expression, values, value_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29), "9999-12-31": date.max},
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05 noon",
                " 2024-01-05",
                "2024-01-05\n",
                "2024",
            ],
        ),
        (
            parsing.parse_int,
            {"+7": 7, "-2147483648": -(2**31), "007": 7},
            ["2147483648", "1.0", " 1", "1e3", "٣", "-"],
        ),
        (
            parsing.parse_double,
            {"1": 1.0, ".5": 0.5, "5.": 5.0, "-1.5E+2": -150.0},
            ["NaN", "Infinity", "1d", "0x1p3", "1,5", ".", "1e", "1 "],
        ),
        (
            parsing.parse_timestamp,
            {
                "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-03-10 02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
                "2024-03-10T02:30:00+02:00": datetime(2024, 3, 10, 0, 30),
                "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
            },
            ["2024-03-10", "2024-03-10T25:00:00", "10/03/2024 02:30", "now"],
        ),
    ],
)
def test_parsers_accept_valid_formats_and_return_null_otherwise(
    spark, parse, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate_expression(spark, parse(col("value")), expected) == list(
        expected.values()
    )


def test_parse_fields_round_trips_csv_writer_output(spark):
    rng, buffer = Random(1), io.StringIO()
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(i % 5 + 2)]
        for i in range(300)
    ]
    records.append(['long, and "quoted" ' * 20_000, "end"])
    csv.writer(buffer).writerows(records)
    fields = evaluate_expression(
        spark, parse_fields(col("value")), buffer.getvalue().splitlines()
    )
    assert fields == [[value or None for value in record] for record in records]


def test_date_keys_convert_only_to_valid_dates(spark):
    def get_expected_date(key: int) -> date | None:
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key > 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        *range(20231200, 20231400),
        *range(20240000, 20240500),
        19000229,
        15821010,
        99991231,
    ]
    keys += [0, -20240101, 240101, 2**31 - 1, -(2**31)]
    assert evaluate_expression(spark, date_from_key("value"), keys, "int") == list(
        map(get_expected_date, keys)
    )
    assert evaluate_expression(
        spark, date_key("value"), [date(2024, 2, 29), None], "date"
    ) == [20240229, None]


def test_seconds_between_ignores_session_time_zone_dst(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 5, 0, 0, 500_000, timezone(timedelta(hours=1)))
    seconds = seconds_between(timestamp_literal(start), timestamp_literal(end))
    assert evaluate_expression(spark, seconds, [""]) == [3 * 3600 + 0.5]


def test_case_insensitive_name_collisions_get_suffix():
    names = resolve_name_collisions(["Status", "STATUS", "note"], taken=["status"])
    assert names == {
        "STATUS": "STATUS_extra",
        "Status": "Status_extra_extra",
        "note": "note",
    }


def test_quote_identifier_handles_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b").select(quote_identifier("a.`b")).columns == [
        "a.`b"
    ]
