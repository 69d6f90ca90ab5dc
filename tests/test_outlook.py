"""Reports for planning and repair, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from vidpulse import schemas
from vidpulse.plans import outlook
from vidpulse.plans.warehouse import Warehouse
from tests.test_loads import JOB, OLD, R, staged, stored

DAY = dt.timedelta(days=1)


def test_one_row_per_video_is_whole_and_lasting(spark):
    older = (*stored("a", "2024-01-25 00:00:00", 99)[:13], OLD - DAY, OLD, "z")
    rows = [older, stored("a", "2024-01-25 00:00:00", None), stored("a", "2024-01-25 00:00:00", 5),
            stored("A", "2024-01-25 00:00:00", 1)]
    once = outlook.one_row_per_video(spark.createDataFrame(rows, schemas.VIDEO_STATS))
    got = sorted(map(tuple, once.select(*schemas.VIDEO_COLUMNS).collect()))
    assert got == sorted([rows[2], rows[3]])
    assert sorted(map(tuple, outlook.one_row_per_video(once).select(*schemas.VIDEO_COLUMNS).collect())) == got


def test_the_first_write_of_a_snapshot_stays(spark):
    rows = [("A", "a", R, 5, R, "x"), ("A", "b", R, 9, R + DAY, "y"), ("A", "c", R, 7, R, "x"),
            ("A", "d", R + DAY, 1, R, "x")]
    once = outlook.one_row_per_snapshot(spark.createDataFrame(rows, schemas.SUBSCRIBER_LOG))
    assert sorted(r["channel_name"] for r in once.collect()) == ["c", "d"]


def test_projection_multiplies_growth_by_age(spark):
    def row(day, video, views):
        return (day, *staged(video, "2024-01-25 23:00:00", views)[1:])

    first = dt.date(2024, 1, 25)
    rows = [row(first, "x", 10), row(first + DAY, "x", 20), row(first + 2 * DAY, "x", 30),
            # A missed day between two runs, and a missing count, say nothing about growth.
            row(first, "gap", 1), row(first + 2 * DAY, "gap", 1000), row(first + DAY, "none", None)]
    stage = spark.createDataFrame(rows, schemas.VIDEO_STAGE)
    got = {r["video_id"]: (r["age_days"], r["projected_views"])
           for r in outlook.projected_week_views(stage, str(first + DAY)).collect()}
    assert got == {"x": (1, 20.0), "none": (1, None)}
    got = {r["video_id"]: r["projected_views"] for r in outlook.projected_week_views(stage, str(first)).collect()}
    assert got == {"x": 10.0, "gap": 1.0}
    new = spark.createDataFrame([*rows, (first + 2 * DAY, *staged("new", "2024-01-27 01:00:00", 4)[1:])],
                                schemas.VIDEO_STAGE)
    got = {r["video_id"]: r["projected_views"]
           for r in outlook.projected_week_views(new, str(first + 2 * DAY)).collect()}
    assert got["new"] == pytest.approx(4 * 2 * 1.5) and got["x"] == 30.0


def test_reach_is_a_count_that_a_video_had(spark):
    rows = [stored(f"v{i}", "2024-01-01 00:00:00", i) for i in range(1, 8)]
    rows += [stored("v1", "2024-01-01 00:00:00", 0), stored("v9", "2024-01-01 00:00:00", None),
             stored("late", "2024-01-23 00:00:00", 500)]
    reach = outlook.expected_reach(spark.createDataFrame(rows, schemas.VIDEO_STATS), "2024-01-30")
    assert [tuple(r) for r in reach.collect()] == [("C", "video", "chan", 7, 2, 4, 6)]


def test_lost_videos_have_the_first_reason(spark):
    at, day = dt.datetime(2024, 3, 1, 6), dt.date(2024, 3, 1)
    found = ["kept", "unasked", "unanswered", "gone", "timeless", "odd"]
    hits = [{"id": {"videoId": v}, "snippet": {"title": v, "publishedAt": "2024-03-01T00:00:00Z"}} for v in found]
    items = [{"id": "timeless", "statistics": {}, "contentDetails": {}},
             {"id": "odd", "statistics": {}, "contentDetails": {"duration": "junk"}}]
    search = [(i, day, at, at, c, "2024-02-23T00:00:00Z", None, 200, json.dumps({"items": hits[:n]}))
              for i, (c, n) in enumerate([("UCa", 6), ("UCb", 1), ("UCuntracked", 6)])]
    statistics = [(1, day, at, at, "UCa", "gone,timeless,odd", 200, json.dumps({"items": items})),
                  (2, day, at, at, "UCa", "unanswered", 500, None)]
    lost = outlook.lost_videos(
        spark.createDataFrame(search, schemas.SEARCH_RESPONSES),
        spark.createDataFrame(statistics, schemas.STATISTICS_RESPONSES),
        spark.createDataFrame([(c, day, None, None, None) for c in ("UCa", "UCb")], schemas.CHANNEL_WATCHLIST),
        spark.createDataFrame([("a", "UCa", day, 1)], schemas.SUBSCRIBER_STAGE),
        spark.createDataFrame([(day, *staged("kept", "2024-03-01 00:00:00", 1)[1:])], schemas.VIDEO_STAGE))
    assert {r["video_id"]: r["reason"] for r in lost.collect()} == {
        "unasked": "not_requested", "unanswered": "no_answer", "gone": "not_returned",
        "timeless": "no_duration", "odd": "rejected_item"}


def test_names_have_periods_without_gaps(spark):
    log = [("A", name, R + n * DAY, 1, R, "x") for n, name in [(0, "one"), (1, "one"), (3, "Two"), (4, "one"), (4, "a")]]
    stage = [("other", "A", R, 1), ("Two", "A", R + 2 * DAY, 1), ("b", "B", R, 1)]
    history = outlook.channel_name_history(spark.createDataFrame(log, schemas.SUBSCRIBER_LOG),
                                           spark.createDataFrame(stage, schemas.SUBSCRIBER_STAGE))
    assert sorted(map(tuple, history.collect()), key=str) == sorted([
        ("A", R, R + DAY, "one"), ("A", R + 2 * DAY, R + 3 * DAY, "Two"), ("A", R + 4 * DAY, None, "one"),
        ("B", R, None, "b")], key=str)


def test_daily_runs_can_go_on_from_repaired_tables(spark):
    wh = Warehouse(spark, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/tables")
    rows = [stored("a", "2024-01-28 00:00:00", 1), stored("a", "2024-01-28 00:00:00", 2)]
    wh.add_version(0, wh.write_months(outlook.one_row_per_video(spark.createDataFrame(rows, schemas.VIDEO_STATS))))
    stage = spark.createDataFrame([staged("a", "2024-01-28 00:00:00", 7)], schemas.VIDEO_STAGE)
    wh.merge_videos(wh.replace("video_stage", stage), R, JOB)
    assert [(r["video_id"], r["view_count"]) for r in wh.videos().collect()] == [("a", 7)]
