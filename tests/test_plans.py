"""Physical plans keep their scale properties: filters and column pruning reach
the Parquet scans, and no step leaves the JVM for Python."""

from __future__ import annotations

import re

import pytest

from vidpulse import jobs
from tests.conftest import data_dir, physical_plan as _plan


def _scans(plan: str) -> list[str]:
    """The detail blocks of the Parquet scans of a formatted plan."""
    return [b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Scan parquet")]


def _scan_of(plan: str, table: str) -> str:
    found = [s for s in _scans(plan) if f"{table}.parquet" in s]
    assert found, f"no scan of {table}"
    return found[0]


def test_ranking_input_prunes_and_pushes_down(spark):
    plan = _plan(jobs.attach_subscribers(spark, data_dir("sf0.01")))
    videos = _scan_of(plan, "video_history")
    assert "GreaterThanOrEqual(published_at" in videos
    read = re.search(r"ReadSchema: struct<(.*)>", videos).group(1)
    assert "title" not in read and "duration_seconds" not in read
    log = _scan_of(plan, "subscriber_history")
    assert "EqualTo(snapshot_date" in log


def test_one_day_stage_reads_one_day(spark):
    plan = _plan(jobs.stamp_audit(spark, data_dir("sf0.01")))
    for table in ("channel_responses", "search_responses", "statistics_responses"):
        assert "EqualTo(run_date" in _scan_of(plan, table)
    statistics = _scan_of(plan, "statistics_responses")
    assert "landed_at" not in re.search(r"ReadSchema: (.*)", statistics).group(1)


@pytest.mark.parametrize("name", ["video_growth", "missed_channels", "channel_trend",
                                  "rejected_responses_by_day", "daily_ranking", "channel_totals",
                                  "dedupe_landed_responses", "duration_seconds",
                                  "latest_videos_per_channel", "video_id_batches"])
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_rejects_read_each_landed_table_once(spark):
    plan = _plan(jobs.rejected_responses_by_day(spark, data_dir("sf0.01")))
    assert len(_scans(plan)) == 3


def test_stored_ids_are_reduced_before_any_shuffle(spark):
    """Looking up which staged videos are new filters the stored table where it lies: no
    exchange and no distinct reads straight from its scan."""
    plan = _plan(jobs.insert_new_videos(spark, data_dir("sf0.01")))
    tree = plan.split("\n\n")[0].splitlines()
    scan = next(i for i, line in enumerate(tree)
                if re.search(r"Scan parquet .*\((\d+)\)", line)
                and re.search(r"\((\d+)\)$", line.strip()).group(1) == _number_of(plan, "video_history"))
    above = []
    depth = tree[scan].index("Scan")
    for line in reversed(tree[:scan]):
        start = re.search(r"[A-Z]", line)
        if start and start.start() < depth:
            above.append(line[start.start():].split(" (")[0])
            depth = start.start()
    first_shuffle = next((i for i, node in enumerate(above) if "Exchange" in node or "Aggregate" in node), len(above))
    assert any(node.startswith("BroadcastHashJoin LeftSemi") for node in above[:first_shuffle]), above


def _number_of(plan: str, table: str) -> str:
    return next(re.match(r"\n?\(?(\d+)\)", block).group(1)
                for block in re.split(r"\n(?=\(\d+\) )", plan)
                if "Scan parquet" in block[:40] and f"{table}.parquet" in block)
