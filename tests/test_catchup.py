"""The catch-up leaves the same tables as running the daily job day after day,
whether it runs in one pass, in chunks, or resumes after a stop; and rerunning a
day changes nothing.  Run on the copy with nulls, copies and repeated keys, over
its first twelve run dates: longer than the seven-day window, so videos are both
refreshed and frozen along the way."""

from __future__ import annotations

import uuid

import pytest

from vidpulse.plans import daily
from vidpulse.plans.warehouse import Warehouse
from vidpulse.session import pin_utc, shared_dir
from vidpulse.sources import tables
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir

DAYS = 12


def _warehouse(spark, folder):
    return Warehouse(spark, f"{shared_dir(spark)}/catchup-test-{uuid.uuid4().hex}",
                     video_base=tables.table_path(folder, "video_history"),
                     subscriber_base=tables.table_path(folder, "subscriber_history"))


def _state(wh):
    return {"ranking": rows_of_spark(wh.ranking_store()),
            "log": rows_of_spark(wh.subscriber_log()),
            "videos": rows_of_spark(wh.videos())}


def _assert_same(a, b):
    for name in a:
        assert a[name] == b[name], f"{name}\n" + diff(a[name], b[name])


@pytest.fixture(scope="module")
def setting(spark):
    pin_utc(spark)
    folder = data_dir("odd")
    landed = tables.landed_tables(spark, folder)
    dates = sorted(r[0] for r in landed["channel_responses"].select("run_date").distinct().collect())
    dates = dates[:DAYS]
    sequential = _warehouse(spark, folder)
    for d in dates:
        daily.daily_run(sequential, landed, d)
    return folder, landed, dates, _state(sequential)


def test_one_pass_equals_sequential_runs(spark, setting):
    folder, landed, dates, want = setting
    wh = _warehouse(spark, folder)
    daily.replay_daily_runs(wh, landed, dates)
    _assert_same(_state(wh), want)
    assert len(list(want["ranking"].elements())) > 0


def test_chunks_and_resume_equal_sequential_runs(spark, setting):
    folder, landed, dates, want = setting
    wh = _warehouse(spark, folder)
    half = len(dates) // 2
    daily.replay_daily_runs(wh, landed, dates[:half], chunk_days=4)
    daily.replay_daily_runs(wh, landed, dates, chunk_days=5)
    _assert_same(_state(wh), want)


def test_rerunning_a_day_changes_nothing(spark, setting):
    folder, landed, dates, _ = setting
    wh = _warehouse(spark, folder)
    daily.daily_run(wh, landed, dates[0])
    before = _state(wh)
    daily.daily_run(wh, landed, dates[0])
    after = _state(wh)
    _assert_same(after, before)
    assert {r[0] for r in wh.runs().select("run_date").collect()} == {dates[0]}


def test_a_missed_day_adds_its_videos_and_keeps_newer_metrics(spark, setting):
    folder, landed, dates, _ = setting
    late, newest = dates[5], dates[11]
    wh = _warehouse(spark, folder)
    for d in (dates[3], newest):
        daily.daily_run(wh, landed, d)
    before = {r["video_id"]: r for r in wh.videos().collect()}
    daily.replay_daily_runs(wh, landed, [dates[3], late, newest])
    after = {r["video_id"]: r for r in wh.videos().collect()}
    assert set(after) > set(before)
    assert {r["inserted_on"] for v, r in after.items() if v not in before} == {late}
    assert all(after[v] == r for v, r in before.items() if r["updated_on"] == newest)
    assert {r[0] for r in wh.runs().select("run_date").collect()} == {dates[3], late, newest}


def test_a_missing_stored_table_fails(spark):
    wh = Warehouse(spark, f"{shared_dir(spark)}/none-{uuid.uuid4().hex}", subscriber_base="/no/such/table")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        wh.subscriber_log()
