"""Merging a run's stage into the video table and the subscriber log, on
hand-made rows: refresh inside the window only, inserts whatever the age, NULL
overwrites, inclusive cutoff, nothing deleted, reruns change nothing."""

from __future__ import annotations

import datetime as dt

from vidpulse import schemas
from vidpulse.plans.loads import load_subscriber_log, upsert_videos

R = dt.date(2024, 1, 30)
OLD = dt.date(2024, 1, 27)
JOB = "daily_channel_etl"


def stored(vid, pub, views):
    return (vid, "C", "chan", "old", dt.datetime.fromisoformat(pub), "none", views, 1, 1, 100, False,
            0.1, 0.01, OLD, OLD, "before")


def staged(vid, pub, views):
    return (R, "chan", "C", "new", dt.datetime.fromisoformat(pub), vid, "none", views, 2, 2, 100,
            False, 0.2, 0.02)


STORED = [stored("u1", "2024-01-25 00:00:00", 10), stored("u2", "2024-01-20 00:00:00", 20),
          stored("u3", "2024-01-26 00:00:00", 30), stored("u6", "2024-01-25 00:00:00", 60),
          stored("u7", "2024-01-23 00:00:00", 70)]
STAGE = [staged("u1", "2024-01-25 00:00:00", 15), staged("u2", "2024-01-20 00:00:00", 25),
         staged("u4", "2024-01-29 00:00:00", 40), staged("u5", "2024-01-10 00:00:00", 50),
         staged("u6", "2024-01-25 00:00:00", None), staged("u7", "2024-01-23 00:00:00", 65)]

EXPECTED = {  # video: views, title, updated_on, inserted_on
    "u1": (15, "old", R, OLD), "u2": (20, "old", OLD, OLD), "u3": (30, "old", OLD, OLD),
    "u4": (40, "new", R, R), "u5": (50, "new", R, R), "u6": (None, "old", R, OLD),
    "u7": (65, "old", R, OLD),
}


def test_upsert_videos(spark):
    videos = spark.createDataFrame(STORED, schemas.VIDEO_STATS)
    stage = spark.createDataFrame(STAGE, schemas.VIDEO_STAGE)
    out = upsert_videos(videos, stage, R, JOB)
    rows = {r["video_id"]: r for r in out.collect()}
    assert len(rows) == out.count() == 7
    for vid, (views, title, upd, ins) in EXPECTED.items():
        r = rows[vid]
        assert (r["view_count"], r["title"], r["updated_on"], r["inserted_on"]) == (views, title, upd, ins)
        assert r["updated_by"] == (JOB if upd == R else "before")
    assert rows["u6"]["likes_per_view"] == 0.2 and rows["u2"]["likes_per_view"] == 0.1
    again = upsert_videos(out, stage, R, JOB)
    assert sorted(again.collect()) == sorted(out.collect())


def test_duplicate_stored_ids_are_all_refreshed(spark):
    videos = spark.createDataFrame([stored("u1", "2024-01-25 00:00:00", 10),
                                    stored("u1", "2024-01-25 00:00:00", 11)], schemas.VIDEO_STATS)
    stage = spark.createDataFrame([staged("u1", "2024-01-25 00:00:00", 15)], schemas.VIDEO_STAGE)
    out = upsert_videos(videos, stage, R, JOB).collect()
    assert [r["view_count"] for r in out] == [15, 15]


def test_first_snapshot_of_a_day_wins(spark):
    log = spark.createDataFrame([("A", "a", R, 100, R, "before")], schemas.SUBSCRIBER_LOG)
    stage = spark.createDataFrame([("a", "A", R, 120), ("b", "B", R, 7)], schemas.SUBSCRIBER_STAGE)
    out = load_subscriber_log(log, stage, R, JOB)
    got = sorted((r["channel_id"], r["subscriber_count"], r["updated_by"]) for r in out.collect())
    assert got == [("A", 100, "before"), ("B", 7, JOB)]
    again = load_subscriber_log(out, stage, R, JOB)
    assert again.count() == 2
