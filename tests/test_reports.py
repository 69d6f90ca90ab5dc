"""Channel reports on hand-made rows."""

from __future__ import annotations

import datetime as dt

from vidpulse import schemas
from vidpulse.plans import reports

D = [dt.date(2024, 1, n) for n in range(1, 6)]


def video(vid, views, likes, comments, day=1, name="A"):
    return (vid, "UCa", name, "t", dt.datetime(2024, 1, day), "none", views, likes, comments, 9, True,
            None, None, D[0], D[0], "x")


def test_engagement_counts_a_video_once_and_skips_missing_counts(spark):
    rows = [video("v", 100, 10, 1), video("v", 90, 80, 70), video("v", 100, 10, 1),
            video("w", 50, None, 4, 3, "new"), video("x", None, 5, 5, 2, "zzz"), video("y", 0, 0, 0)]
    (got,) = reports.channel_engagement(spark.createDataFrame(rows, schemas.VIDEO_STATS)).collect()
    assert tuple(got) == ("UCa", "new", 4, 150, 10 / 100, 5 / 150)


def test_growth_is_against_the_last_run_that_staged_the_video(spark):
    def row(day, views, likes):
        return (D[day], "A", "UCa", "t", dt.datetime(2024, 1, 1), "v", "none", views, likes, 1, 9, True,
                None, None)
    stage = spark.createDataFrame([row(0, 5, 1), row(1, None, 3), row(4, 4, 2)], schemas.VIDEO_STAGE)
    got = reports.video_growth(stage).orderBy("run_date").collect()
    assert [(r["previous_run_date"], r["views_gained"], r["likes_gained"]) for r in got] == [
        (None, None, None), (D[0], None, 2), (D[1], None, -1)]


def test_trend_needs_both_days_and_adds_up_names(spark):
    watch = spark.createDataFrame([("UCa", D[1], D[4], None, None), ("UCa", D[1], D[3], None, None),
                                   ("UCb", D[3], D[3], None, None)], schemas.CHANNEL_WATCHLIST)
    log = spark.createDataFrame([("UCa", "A", D[0], 10, D[0], "x"), ("UCa", "A", D[1], 7, D[1], "x"),
                                 ("UCa", "A", D[1], 12, D[1], "x"), ("UCa", "A", D[3], 0, D[3], "x")],
                                schemas.SUBSCRIBER_LOG)

    def ranked(day, name, views):
        return (day, "UCa", name, views) + (0,) * 9 + (day, day, "x")
    rankings = spark.createDataFrame([ranked(D[2], "A", 5), ranked(D[2], "A", 6), ranked(D[2], "B", 1),
                                      ranked(D[3], "B", 4), ranked(D[3], "A", None)],
                                     schemas.CHANNEL_RANKING)
    names = spark.createDataFrame([("UCa", " A ")], schemas.CHANNEL_DIRECTORY)
    got = reports.channel_trend(watch, names, log, rankings, str(D[0]), str(D[4])).orderBy("day")
    assert [tuple(r) for r in got.collect()] == [
        (D[1], "UCa", " A ", 12, 2, None, None),
        (D[2], "UCa", " A ", None, None, 7, None),
        (D[3], "UCa", " A ", 0, None, 4, -3)]


def test_missed_channels_include_those_never_requested(spark):
    at = dt.datetime(2024, 1, 1)
    asked = [(1, D[0], at, at, "UCa", 500, None), (2, D[0], at, at, "UCa", 500, None),
             (2, D[0], at, at, "UCa", 500, None), (3, D[2], at, at, "UCb", 200, "{}")]
    watch = spark.createDataFrame([("UCa", D[0], D[2], None, None), ("UCb", D[0], None, None, None)],
                                  schemas.CHANNEL_WATCHLIST)
    stage = spark.createDataFrame([("B", "UCb", D[2], 1)], schemas.SUBSCRIBER_STAGE)
    names = spark.createDataFrame([("UCb", "B")], schemas.CHANNEL_DIRECTORY)
    responses = spark.createDataFrame(asked, schemas.CHANNEL_RESPONSES)
    got = {tuple(r) for r in reports.missed_channels(responses, watch, names, stage).collect()}
    assert got == {(D[0], "UCa", None, 2), (D[0], "UCb", "B", 0)}
    none = reports.missed_channels(responses.limit(0), watch, names, stage.limit(0))
    assert none.count() == 0
