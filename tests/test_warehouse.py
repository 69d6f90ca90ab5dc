"""The stored video table: which files a run writes, runs at the same time, and what a late run
may change.  All rows are hand-made."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from vidpulse import schemas
from vidpulse.operators.aggregates import channel_totals
from vidpulse.plans.catchup import run_days
from vidpulse.plans.warehouse import ConcurrentRun, Warehouse
from tests.conftest import physical_plan
from tests.test_loads import JOB, staged, stored


@pytest.fixture()
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [stored("old", "2023-11-02 00:00:00", 1), stored("edge", "2023-12-31 00:00:00", 2),
            stored("now", "2024-01-28 00:00:00", 3), stored("now", "2024-01-28 00:00:00", 4)]
    spark.createDataFrame(rows, schemas.VIDEO_STATS).write.parquet(f"{root}/base")
    return Warehouse(spark, f"{root}/tables", video_base=f"{root}/base")


def merge(wh, run_date, *rows):
    stage = wh.replace("video_stage", wh.spark.createDataFrame(list(rows), schemas.VIDEO_STAGE))
    return wh.merge_videos(stage, run_date, JOB)


def views(wh):
    return sorted((r["video_id"], r["view_count"]) for r in wh.videos().collect())


def test_a_run_writes_only_the_months_it_changes(warehouse):
    first = merge(warehouse, "2024-01-30", staged("now", "2024-01-28 00:00:00", 10))
    assert set(first) == {"2023-11", "2023-12", "2024-01"}
    second = merge(warehouse, "2024-02-01", staged("now", "2024-01-28 00:00:00", 20),
                   staged("next", "2024-02-01 00:00:00", 5))
    assert set(second) == {*first, "2024-02"}
    assert {m for m in first if first[m] == second[m]} == {"2023-11", "2023-12"}
    assert views(warehouse) == [("edge", 2), ("next", 5), ("now", 20), ("now", 20), ("old", 1)]


def test_totals_per_day_follow_every_run(warehouse):
    """Twelve runs across a month's end: each refreshes videos, one figure to null, and adds one."""
    for i in range(12):
        day = dt.date(2024, 1, 26) + dt.timedelta(i)
        recent = [staged(f"v{j}", f"{dt.date(2024, 1, 26) + dt.timedelta(j)} 00:00:00", None if i == j + 2 else 10 * i + j)
                  for j in range(max(0, i - 6), i + 1)]
        months = merge(warehouse, day, *recent, staged("now", "2024-01-28 00:00:00", i))
        got, want = warehouse.channel_totals(months, day), channel_totals(warehouse.videos(months), day)
        assert got.columns == want.columns
        assert sorted(got.collect()) == sorted(want.collect()) != []
    read = warehouse.channel_totals(months, day).inputFiles()
    assert read and all("/channel_days/" in file for file in read)


def test_a_known_video_with_another_publish_month_is_not_inserted_again(warehouse):
    merge(warehouse, "2024-01-30")
    merge(warehouse, "2024-02-01", staged("edge", "2024-02-01 00:00:00", 9))
    assert views(warehouse) == [("edge", 9), ("now", 3), ("now", 4), ("old", 1)]


def test_of_two_simultaneous_runs_the_later_fails(warehouse):
    merge(warehouse, "2024-01-30")
    number, months = warehouse.version()
    merge(warehouse, "2024-01-31", staged("a", "2024-01-30 00:00:00", 1))
    with pytest.raises(ConcurrentRun, match="run it again"):
        warehouse.add_version(number, months)
    assert ("a", 1) in views(warehouse)


def test_an_entry_of_a_run_that_died_is_passed_over(warehouse):
    merge(warehouse, "2024-01-30")
    number, _ = warehouse.version()
    assert warehouse._write_new(f"video_versions/{number + 1:09d}.json", "")
    merge(warehouse, "2024-01-31", staged("a", "2024-01-30 00:00:00", 1))
    assert warehouse.version()[0] == number + 2 and ("a", 1) in views(warehouse)


def test_only_runs_protect_what_they_updated(spark, warehouse):
    """The starting table's own dates don't: a row it updated on the 27th still takes what the
    run of the 26th staged.  Once the run of the 30th has finished, an earlier one leaves its rows alone."""
    video = ("now", "2024-01-25 00:00:00")
    merge(warehouse, "2024-01-26", staged(*video, 11))
    assert ("now", 11) in views(warehouse)
    merge(warehouse, "2024-01-30", staged(*video, 30))
    warehouse.finish(["2024-01-30"], JOB)
    merge(warehouse, "2024-01-29", staged(*video, 29))
    assert views(warehouse) == [("edge", 2), ("now", 30), ("now", 30), ("old", 1)]


def test_catching_up_follows_the_same_rule(spark):
    videos = spark.createDataFrame([stored("v", "2024-01-25 00:00:00", 1)], schemas.VIDEO_STATS)
    day = dt.date(2024, 1, 26)
    stage = spark.createDataFrame([(day, *staged("v", "2024-01-25 00:00:00", 11)[1:])], schemas.VIDEO_STAGE)
    log, subs = (spark.createDataFrame([], s) for s in (schemas.SUBSCRIBER_LOG, schemas.SUBSCRIBER_STAGE))
    for done, count in (([], 11), (["2024-01-27"], 1)):
        outcome = run_days(videos, log, stage, subs, [day], JOB, done=done)
        assert [r["view_count"] for r in outcome.videos.collect()] == [count]
        assert [r["total_views"] for r in outcome.rankings.collect()] == [count]


def test_catching_up_joins_stage_and_stored_videos_once(spark):
    videos = spark.createDataFrame([stored("v", "2024-01-25 00:00:00", 1)], schemas.VIDEO_STATS)
    stage = spark.createDataFrame(
        [(dt.date(2024, 1, day), *staged(video, "2024-01-25 00:00:00", day)[1:])
         for video, day in (("v", 26), ("v", 28), ("new", 27), ("new", 28))], schemas.VIDEO_STAGE)
    log, subs = (spark.createDataFrame([], s) for s in (schemas.SUBSCRIBER_LOG, schemas.SUBSCRIBER_STAGE))
    outcome = run_days(videos, log, stage, subs, [f"2024-01-{day}" for day in (26, 27, 28)], JOB)
    assert "Join" not in physical_plan(outcome.videos)
    assert sorted((r["video_id"], r["view_count"], r["inserted_on"].day) for r in outcome.videos.collect()) == [
        ("new", 28, 27), ("v", 28, stored("v", "2024-01-25 00:00:00", 1)[schemas.VIDEO_COLUMNS.index("inserted_on")].day)]
    totals = {}
    for r in outcome.rankings.collect():
        totals[r["ranking_date"].day] = totals.get(r["ranking_date"].day, 0) + r["total_views"]
    assert totals == {26: 26, 27: 26 + 27, 28: 28 + 28}


def test_appended_rows_take_one_file_a_date(spark, warehouse):
    days = [dt.date(2024, 1, day) for day in (1, 2, 3)]
    rows = [("c", "name", day, i, day, JOB) for i in range(8) for day in days]
    warehouse.append_snapshots(spark.createDataFrame(rows, schemas.SUBSCRIBER_LOG).repartition(4))
    log = warehouse.subscriber_log()
    assert sorted(log.collect()) == sorted(rows) and len(log.inputFiles()) == len(days)
