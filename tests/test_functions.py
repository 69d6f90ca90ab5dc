"""Scalar functions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidpulse.functions import scalars


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize("text,seconds", [
    ("P0D", 0), ("PT59S", 59), ("PT59.9S", 59), ("PT59,9S", 59), ("PT1M", 60), ("PT1H2M3S", 3723),
    ("P1DT2H", 93600), ("P1W", 604800), ("PT3M", 180), ("P2DT3H4M5S", 2 * 86400 + 3 * 3600 + 245),
    ("P1M", None), ("P", None), ("PT", None), ("junk", None), ("P1Y2M", None), ("-PT1S", None),
    ("pt1s", None), ("PT 1S", None), ("P1DT", None), ("PT1.5M", None), (None, None),
])
def test_duration_seconds(spark, text, seconds):
    assert _one(spark, scalars.duration_seconds, [text]) == [seconds]


def test_short_is_strictly_below_sixty(spark):
    assert _one(spark, scalars.is_short, [0, 59, 60, 61, None], "bigint") == [True, True, False, False, None]


@pytest.mark.parametrize("text,value", [
    ("200", 200), (" 12 ", 12), ("+5", 5), ("-3", -3), ("0012", 12), ("3000000000", 3000000000),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("1.5", None), ("1e3", None), ("", None), ("n/a", None), (None, None),
])
def test_whole_number(spark, text, value):
    assert _one(spark, scalars.whole_number, [text]) == [value]


def test_engagement_ratio(spark):
    df = spark.createDataFrame([(200, 0), (200, None), (0, 5), (2, 3), (None, 1), (3000000000, 0)],
                               "v bigint, l bigint")
    got = [r[0] for r in df.select(scalars.engagement_ratio("l", "v")).collect()]
    assert got == [0.0, None, None, 1.5, None, 0.0]


@pytest.mark.parametrize("text,ok", [
    ("2023-12-31T05:00:00Z", True), ("2023-12-31T05:00:00.123Z", True),
    ("2023-12-31 05:00:00Z", False), ("2023-12-31T05:00:00", False), ("2024-02-30T00:00:00Z", False),
    ("2023-12-31T05:00:00+00:00", False), ("", False),
])
def test_iso_instant(spark, text, ok):
    got = _one(spark, scalars.iso_instant, [text])[0]
    assert (got is not None) == ok


def test_publish_day_is_text_before_t(spark):
    assert _one(spark, scalars.publish_day, ["2024-01-02T23:59:59Z", "2024-01-02", ""]) == [
        "2024-01-02", "2024-01-02", ""]


def test_window_start_is_midnight_utc_seven_days_before(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 30),)], "d date")
    got = df.select(scalars.window_start("d")).collect()[0][0]
    assert got == dt.datetime(2024, 1, 23, 0, 0)


def test_extraction_cutoff_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 30, 12, 0, 0),)], "t timestamp")
    assert df.select(scalars.extraction_cutoff_text("t")).collect()[0][0] == "2024-01-23T12:00:00Z"


def test_mean_rank_quarters(spark):
    df = spark.createDataFrame([(1, 1, 2, 2), (4, 4, 4, 3)], "a long, b long, c long, d long")
    assert [r[0] for r in df.select(scalars.mean_rank("a", "b", "c", "d")).collect()] == [1.5, 3.75]
