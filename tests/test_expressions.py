"""Scalar expressions: elapsed whole days, exact rounding, truncated percentages, display names."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook.functions import (
    day_of,
    display_name,
    elapsed_whole_days,
    exact_mean,
    exact_percent,
    hours_between,
    integer_percent,
    week_of,
)


def one(spark, col, data, schema):
    return spark.createDataFrame(data, schema).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("hours,days", [(47, 1), (-36, -1), (24, 1), (23, 0), (0, 0), (-24, -1), (95, 3)])
def test_elapsed_whole_days_truncates_toward_zero(spark, hours, days):
    start = dt.datetime(2024, 1, 1, 10)
    end = start + dt.timedelta(hours=hours)
    v = one(spark, elapsed_whole_days("s", "e"), [(start, end)], "s timestamp_ntz, e timestamp_ntz")
    assert v == days


def test_elapsed_whole_days_open_is_null(spark):
    v = one(spark, elapsed_whole_days("s", "e"), [(dt.datetime(2024, 1, 1), None)], "s timestamp_ntz, e timestamp_ntz")
    assert v is None


def test_hours_between_is_microsecond_exact(spark):
    s = dt.datetime(2024, 1, 1, 0, 0, 0)
    e = dt.datetime(2024, 1, 3, 1, 30, 0, 36)
    v = one(spark, hours_between("s", "e"), [(s, e)], "s timestamp_ntz, e timestamp_ntz")
    assert v == (e - s) / dt.timedelta(microseconds=1) / 3_600_000_000


@pytest.mark.parametrize("n,d,expected", [(23, 160, "14.38"), (2, 3, "66.67"), (1, 3, "33.33"), (0, 5, "0.00")])
def test_exact_percent(spark, n, d, expected):
    v = one(spark, exact_percent(F.col("n"), F.col("d")).cast("decimal(5,2)"), [(n, d)], "n long, d long")
    assert v == Decimal(expected)


@pytest.mark.parametrize("s,c,expected", [(201, 200, "1.01"), (7, 3, "2.33"), (-7, 2, "-3.50"), (-201, 200, "-1.01")])
def test_exact_mean_rounds_half_away_from_zero(spark, s, c, expected):
    v = one(spark, exact_mean(F.col("s"), F.col("c")).cast("decimal(12,2)"), [(s, c)], "s long, c long")
    assert v == Decimal(expected)


def test_exact_mean_of_nothing_is_null(spark):
    assert one(spark, exact_mean(F.col("s"), F.col("c")), [(None, 0)], "s long, c long") is None


@pytest.mark.parametrize("n,d,expected", [(2, 3, 66), (1, 3, 33), (3, 3, 100), (0, 7, 0), (1, 0, None)])
def test_integer_percent_truncates(spark, n, d, expected):
    assert one(spark, integer_percent(F.col("n"), F.col("d")), [(n, d)], "n long, d long") == expected


@pytest.mark.parametrize("first,last,expected", [("Bo", None, "Bo "), (None, "Lee", " Lee"), ("Ann", "Lee", "Ann Lee"),
                                                 ("Lëbel", "Øst", "Lëbel Øst")])
def test_display_name_keeps_the_space(spark, first, last, expected):
    assert one(spark, display_name("f", "l"), [(first, last)], "f string, l string") == expected


def test_day_and_week_buckets(spark):
    row = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 59, 59),)], "t timestamp_ntz").select(
        day_of("t").alias("d"), week_of("t").alias("w")
    ).first()
    assert row["d"] == dt.date(2025, 1, 1)
    assert row["w"] == dt.date(2024, 12, 30)  # the Monday of that ISO week
