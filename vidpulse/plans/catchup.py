"""Several daily runs in one pass.

Running the daily job day after day rewrites the whole video table once per day.
This plan computes the state that a sequence of daily runs leaves, and every
day's ranking, with one set of joins over all the days:

* subscriber log: each day only writes its own date, so the new rows are the
  staged snapshots of all days whose (channel, day) pair was not logged before;
* video table: a stored video's metrics are those of the last day whose stage
  held it with a publish time in that day's window; an unseen video is inserted
  on the first day it is staged, then refreshed the same way;
* rankings: every (video row, day) pair the day's window covers, with the
  metrics as of that day (the last refresh on or before it), grouped by day.

The stage is grouped by video and joined to the stored table once; the result is stored, and
both the video table and the rankings are read from it.  A video's group holds at most one
refresh per day, so it is bounded by the length of the catch-up, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions.scalars import window_start
from vidpulse.operators.joins import insert_if_absent, stamp_ranking, updated_later
from vidpulse.plans.ranking import ranking_for_days
from vidpulse.session import stored

METRICS = list(schemas.REFRESHED_COLUMNS)


@dataclass
class CatchUp:
    videos: DataFrame          # the whole video table after the last day
    new_snapshots: DataFrame   # rows to append to the subscriber log
    rankings: DataFrame        # stamped ranking rows of every day, before the store check


def _dates(dates: Sequence[dt.date | str]) -> list[str]:
    out = sorted({str(d) for d in dates})
    if not out:
        raise ValueError("no run dates")
    return out


def run_days(videos: DataFrame, subscriber_log: DataFrame, video_stage: DataFrame,
             subscriber_stage: DataFrame, dates: Sequence[dt.date | str], job_name: str,
             days: int = 7, done: Sequence[dt.date | str] = ()) -> CatchUp:
    """The outcome of running the daily job for each of ``dates`` in order.  What the runs of
    ``done``, finished before, have updated is newer than any earlier date's metrics."""
    ds = _dates(dates)
    date_lits = [F.lit(d).cast("date") for d in ds]

    # --- subscriber log: only each day's own date is written ---------------------
    subs = subscriber_stage.where(F.col("snapshot_date").isin(ds))
    new_snapshots = insert_if_absent(subs, subscriber_log, ["channel_id", "snapshot_date"],
                                     restrict_to=ds, date_key="snapshot_date").select(
        "channel_id", "channel_name", "snapshot_date", "subscriber_count",
        F.col("snapshot_date").alias("inserted_on"), F.lit(job_name).alias("updated_by"))
    log_after = subscriber_log.where(F.col("snapshot_date").isin(ds)).select(
        *schemas.SUBSCRIBER_COLUMNS).unionByName(new_snapshots)

    # --- videos: every row, stored or inserted, with its refreshes ----------------
    rows = stored(with_refreshes(videos, video_stage.where(F.col("run_date").isin(ds)), job_name, days),
                  "catch-up")
    final_videos = _refreshed(rows.withColumn("_e", F.array_max("_refreshes")), job_name, done).select(
        *schemas.VIDEO_COLUMNS)

    # --- rankings: (row, day) pairs in each day's window, metrics as of the day ---
    # A day's window starts ``days`` days earlier at midnight, so a video's publish day ends its days.
    row_days = (rows.withColumn("_from", F.when(F.col("_new"), F.col("inserted_on")))
                .withColumn("_to", F.date_add(F.to_date("published_at"), days))
                .where(F.col("_to") >= F.lit(ds[0]).cast("date"))
                .withColumn("ranking_date", F.explode(F.filter(F.array(*date_lits), lambda d: (
                    (F.col("_from").isNull() | (d >= F.col("_from"))) & (d <= F.col("_to")))))))
    as_of = F.array_max(F.filter("_refreshes", lambda e: e["run_date"] <= F.col("ranking_date")))
    resolved = _refreshed(row_days.withColumn("_e", as_of), job_name, done).select(
        "ranking_date", "video_id", "channel_id", "channel_name", *METRICS)
    rankings = stamp_ranking(ranking_for_days(resolved, log_after), job_name)
    return CatchUp(videos=final_videos, new_snapshots=new_snapshots, rankings=rankings)


def with_refreshes(videos: DataFrame, stage: DataFrame, job_name: str, days: int) -> DataFrame:
    """The stored rows and, as inserted on the first day that stages them, the unseen videos.

    ``_new`` marks the latter.  ``_refreshes`` holds run date and metrics of each day that staged
    the video with a publish time in its window, and of the insert; at most one a day.
    """
    recent = F.col("published_at") >= window_start("run_date", days)
    staged = stage.groupBy(F.col("video_id").alias("_id")).agg(
        F.collect_list(F.when(recent, F.struct("run_date", *METRICS))).alias("_recent"),
        F.min(F.struct("run_date", *[c for c in schemas.VIDEO_COLUMNS if c in stage.columns])).alias("_first"))
    both = videos.select(*schemas.VIDEO_COLUMNS, F.lit(True).alias("_stored")).join(
        staged, F.col("video_id") == F.col("_id"), "full")
    new = F.col("_stored").isNull()
    stamps = {"updated_on": F.col("_first.run_date"), "inserted_on": F.col("_first.run_date"),
              "updated_by": F.lit(job_name)}
    insert = F.struct(*[F.col(f"_first.{c}").alias(c) for c in ("run_date", *METRICS)])
    return both.select(
        *[F.when(new, stamps[c] if c in stamps else F.col(f"_first.{c}")).otherwise(F.col(c)).alias(c)
          for c in schemas.VIDEO_COLUMNS],
        new.alias("_new"),
        F.when(new, F.concat(F.array(insert), "_recent")).otherwise(F.col("_recent")).alias("_refreshes"))


def _refreshed(rows: DataFrame, job_name: str, done: Sequence[dt.date | str]) -> DataFrame:
    """``rows`` with the metrics of their refresh ``_e``, unless a run of ``done`` is newer."""
    hit = F.col("_e").isNotNull() & ~updated_later(F.col("_e.run_date"), done)
    values = {**{c: F.col(f"_e.{c}") for c in METRICS}, "updated_on": F.col("_e.run_date"),
              "updated_by": F.lit(job_name)}
    return rows.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def new_rankings(rankings: DataFrame, store: DataFrame, dates: Sequence[dt.date | str]) -> DataFrame:
    """Ranking rows whose (channel_id, ranking_date) is not stored yet."""
    return insert_if_absent(rankings, store, ["channel_id", "ranking_date"],
                            restrict_to=_dates(dates), date_key="ranking_date")
