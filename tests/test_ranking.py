"""The daily ranking on hand-made videos and snapshots."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse import schemas
from vidpulse.operators import ranking
from vidpulse.plans.ranking import daily_ranking

R = dt.date(2024, 1, 30)


def ts(s):
    return dt.datetime.fromisoformat(s)


def video(vid, ch, pub, views, likes, comments, name=None):
    return (vid, ch, name or f"name {ch}", "t", ts(pub), "none", views, likes, comments, 100, False,
            None, None, dt.date(2024, 1, 29), dt.date(2024, 1, 29), "test")


VIDEOS = [
    video("a1", "A", "2024-01-29 10:00:00", 600, 60, 6),
    video("a2", "A", "2024-01-23 00:00:00", 400, 40, 4),
    video("a3", "A", "2024-01-22 23:59:59", 9000, 900, 90),
    video("b1", "B", "2024-01-28 10:00:00", 1000, 50, 20),
    video("c1", "C", "2024-01-27 10:00:00", 200, 50, 2),
    video("d1", "D", "2024-01-26 10:00:00", 0, 0, 0),
]
LOG = [("A", "name A", R, 5000, R, "test"), ("B", "name B", R, 8000, R, "test"),
       ("D", "name D", R, 100, R, "test"), ("E", "name E", R, 99999, R, "test"),
       ("C", "name C", dt.date(2024, 1, 29), 9999, R, "test")]

EXPECTED = {  # channel: views, likes, comments, videos, subscribers, 4 ranks, rank, best-first rank
    "A": (1000, 100, 10, 2, 5000, 1, 1, 2, 2, 3, 2),
    "B": (1000, 50, 20, 1, 8000, 1, 2, 1, 1, 4, 1),
    "C": (200, 50, 2, 1, 0, 3, 2, 3, 4, 2, 3),
    "D": (0, 0, 0, 1, 100, 4, 4, 4, 3, 1, 4),
}


def frames(spark, videos=VIDEOS):
    return (spark.createDataFrame(videos, schemas.VIDEO_STATS),
            spark.createDataFrame(LOG, schemas.SUBSCRIBER_LOG))


def test_ranking_of_the_day(spark):
    v, log = frames(spark)
    got = {r["channel_id"]: r for r in daily_ranking(v, log, R).collect()}
    best = {r["channel_id"]: r["rank_of_the_day"]
            for r in daily_ranking(v, log, R, best_first=True).collect()}
    assert set(got) == set(EXPECTED)
    for ch, e in EXPECTED.items():
        r = got[ch]
        assert (r["total_views"], r["total_likes"], r["total_comments"], r["total_videos"],
                r["subscriber_count"], r["rank_by_views"], r["rank_by_likes"], r["rank_by_comments"],
                r["rank_by_subscribers"], r["rank_of_the_day"], best[ch]) == e
        assert r["ranking_date"] == R


def test_null_views_rank_first(spark):
    videos = [v if v[0] != "d1" else v[:6] + (None,) + v[7:] for v in VIDEOS]
    v, log = frames(spark, videos)
    got = {r["channel_id"]: r["rank_by_views"]
           for r in daily_ranking(v, log, R).collect()}
    assert got == {"D": 1, "A": 2, "B": 2, "C": 4}


def test_renamed_channel_gives_two_rows(spark):
    videos = [v if v[0] != "a2" else v[:2] + ("new name A",) + v[3:] for v in VIDEOS]
    v, log = frames(spark, videos)
    rows = [r for r in daily_ranking(v, log, R).collect() if r["channel_id"] == "A"]
    assert sorted(r["channel_name"] for r in rows) == ["name A", "new name A"]
    assert all(r["subscriber_count"] == 5000 for r in rows)


def test_bucketed_rank_matches_window_rank(spark):
    rng = random.Random(7)
    rows = []
    for day in range(3):
        for i in range(3000):
            value = None if rng.random() < 0.02 else (0 if rng.random() < 0.3 else rng.randint(0, 500))
            rows.append((day, i, value))
    df = spark.createDataFrame(rows, "d int, i int, v bigint")
    a = ranking.with_rank(df, ["d"], "v", "r")
    day = Window.partitionBy("d")
    b = df.withColumn("r", F.rank().over(day.orderBy(F.col("v").desc_nulls_first())).cast("long"))
    assert sorted(a.collect()) == sorted(b.collect())
    asc_a = ranking.with_rank(df, ["d"], "v", "r", descending=False)
    asc_b = df.withColumn("r", F.rank().over(day.orderBy(F.col("v").asc_nulls_first())).cast("long"))
    assert sorted(asc_a.collect()) == sorted(asc_b.collect())


def test_rank_is_one_plus_rows_ahead(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1, 2, 2, 3, 10, 10, 10]) for _ in range(200)]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "d int, i int, v bigint")
    got = {r["i"]: r["r"] for r in ranking.with_rank(df, ["d"], "v", "r").collect()}

    def ahead(x, y):
        return (y is None and x is not None) or (x is not None and y is not None and y > x)
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if ahead(v, w))
