"""Staging tables and quarantine as jobs leave them, and runs that fail on a malformed response."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

import pytest
from pyspark.errors import AnalysisException

from vidpulse import jobs, schemas
from vidpulse.plans.daily import MalformedResponse, stage_runs, strict_outcomes
from vidpulse.plans.warehouse import Warehouse
from vidpulse.sources.sinks import replace_staging
from tests.conftest import data_dir

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]


def work_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def made_up_days(spark):
    """Day 1: a failed request with a good retry.  Day 2: a request that never succeeded.
    Day 3: only an untracked channel fails.  Day 4: a hit without a title, though the page was
    also answered well."""
    at = dt.datetime(2024, 3, 1, 6)
    channel = json.dumps({"items": [{"id": "UCa", "snippet": {"title": "A"}, "statistics": {}}]})
    page = {"items": [{"id": {"videoId": "v"}, "snippet": {"title": "V",
                                                           "publishedAt": "2024-03-01T00:00:00Z"}}]}
    broken = {"items": [{"id": {"videoId": "v"}, "snippet": {"publishedAt": "2024-03-01T00:00:00Z"}}]}
    numbers = json.dumps({"items": [{"id": "v", "statistics": {"viewCount": "5"},
                                     "contentDetails": {"duration": "PT1M"}}]})
    channels = [(i, day, at, at, "UCa", 200, channel) for i, day in enumerate(DAYS)]
    channels += [(10, DAYS[0], at, at, "UCa", 500, None), (11, DAYS[2], at, at, "UCother", 500, None)]
    search = [(i, day, at, at, "UCa", "2024-02-23T00:00:00Z", None, 200, json.dumps(page))
              for i, day in enumerate(DAYS)]
    search += [(20, DAYS[1], at, at, "UCa", "2024-02-23T00:00:00Z", "next", 503, None)] * 2
    search += [(21, DAYS[3], at, at, "UCa", "2024-02-23T00:00:00Z", None, 200, json.dumps(broken))]
    statistics = [(i, day, at, at, "UCa", "v", 200, numbers) for i, day in enumerate(DAYS)]
    return {
        "channel_watchlist": spark.createDataFrame([("UCa", DAYS[0], None, None, None)],
                                                   schemas.CHANNEL_WATCHLIST),
        "channel_responses": spark.createDataFrame(channels, schemas.CHANNEL_RESPONSES),
        "search_responses": spark.createDataFrame(search, schemas.SEARCH_RESPONSES),
        "statistics_responses": spark.createDataFrame(statistics, schemas.STATISTICS_RESPONSES),
    }


def test_strict_outcomes_by_day(spark):
    wh = Warehouse(spark, work_dir())
    got = strict_outcomes(wh, made_up_days(spark)).orderBy("run_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("completed", 0, 1), ("failed", 1, 0), ("completed", 0, 1), ("failed", 1, 0)]
    staged = spark.read.parquet(f"{wh.staging}/video_stage")
    assert {r["run_date"] for r in staged.collect()} == {DAYS[0], DAYS[2]}


def test_a_strict_run_names_the_fault_and_keeps_the_stage(spark):
    wh = Warehouse(spark, work_dir())
    landed = made_up_days(spark)
    stage_runs(wh, landed, "lenient")
    before = spark.read.parquet(f"{wh.staging}/video_stage").collect()
    assert len(before) == 4
    with pytest.raises(MalformedResponse, match=r"2024-03-02.*search response 20 \(http_error\)"):
        stage_runs(wh, landed, "strict", strict=True)
    assert spark.read.parquet(f"{wh.staging}/video_stage").collect() == before


def test_staging_jobs_write_their_tables(spark):
    root = work_dir()
    returned = jobs.build_video_stage(spark, data_dir("odd"), root)
    stored = spark.read.parquet(*glob.glob(f"{root}/staging-*/video_stage"))
    assert stored.count() == returned.count() > 0
    rejects = spark.read.parquet(*glob.glob(f"{root}/staging-*/quarantine/all"))
    assert sorted(map(str, rejects.collect())) == sorted(
        map(str, jobs.check_required_fields(spark, data_dir("odd")).collect()))
    other = work_dir()
    jobs.build_subscriber_stage(spark, data_dir("odd"), other)
    unusable = spark.read.parquet(*glob.glob(f"{other}/staging-*/quarantine/channels"))
    assert unusable.count() == rejects.where("endpoint = 'channels'").count() > 0


def test_replacing_a_stage_leaves_only_the_new_rows(spark):
    path = f"{work_dir()}/stage"
    replace_staging(spark.range(5), path)
    replace_staging(spark.sql("SELECT 7 AS day, 'x' AS name"), path)
    assert spark.read.parquet(path).columns == ["day", "name"]
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(7, "x")]


def test_a_folder_that_others_wrote_is_not_replaced(spark):
    path = f"{work_dir()}/stage"
    spark.range(5).write.parquet(path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        replace_staging(spark.range(2), path)
    assert spark.read.parquet(path).count() == 5
