"""Joins of the channel job: pairing responses, attaching channels and subscribers,
and the insert-if-absent and refresh steps of the loads.

All are equi-joins on the natural keys.  Spark's adaptive execution picks a
broadcast only when a side's measured size is under the threshold, and splits a
skewed key (a busy channel) across tasks otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions.scalars import window_start

PAIR_KEYS = ["run_date", "channel_id", "video_id"]
#: A run's staged videos are sent to every task up to this number, some 100 MB of ids and counts.
BROADCAST_ROWS = 1_000_000


def tracked_on(rows: DataFrame, watchlist: DataFrame, date_col: str = "run_date",
               id_col: str = "channel_id") -> DataFrame:
    """Rows whose channel the watchlist tracks on the row's date: some watchlist row
    of that exact id has added_on <= date and removed_on NULL or after it."""
    w = watchlist.select(F.col("channel_id").alias("_wl_id"), F.col("added_on").alias("_wl_from"),
                         F.col("removed_on").alias("_wl_to"))
    day = F.col(date_col)
    cond = ((F.col(id_col) == F.col("_wl_id")) & (F.col("_wl_from") <= day)
            & (F.col("_wl_to").isNull() | (F.col("_wl_to") > day)))
    return rows.join(w, cond, "left_semi")


def tracked_channels(channel_responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct (run_date, channel_id) requests whose channel is tracked that day."""
    pairs = channel_responses.select("run_date", "channel_id").distinct()
    return tracked_on(pairs, watchlist)


def statistics_for_videos(statistics: DataFrame, hits: DataFrame) -> DataFrame:
    """Statistics rows for videos that the same day's search of the same channel
    found; a filter only, so a video hit twice is not repeated."""
    return statistics.join(hits.select(*PAIR_KEYS), PAIR_KEYS, "left_semi")


def attach_statistics(hits: DataFrame, statistics: DataFrame) -> DataFrame:
    """Every (hit, statistics item) pair with the same day, channel and video id.

    Pairing is by id, never by list position, so a skipped item cannot shift
    statistics onto another video.
    """
    h = hits.select(*PAIR_KEYS, F.col("response_id").alias("search_response_id"),
                    F.col("item_index").alias("search_item_index"), "title")
    s = statistics.select(*PAIR_KEYS, F.col("response_id").alias("stats_response_id"),
                          F.col("item_index").alias("stats_item_index"), "view_count",
                          "duration_seconds")
    return h.join(s, PAIR_KEYS, "inner").select(
        *PAIR_KEYS, "search_response_id", "search_item_index", "stats_response_id",
        "stats_item_index", "title", "view_count", "duration_seconds")


def attach_channel(hits: DataFrame, subscriber_stage: DataFrame) -> DataFrame:
    """Hits with the channel name of the same day's snapshot; hits of channels
    without a snapshot that day drop out."""
    channels = subscriber_stage.select(F.col("snapshot_date").alias("run_date"), "channel_id",
                                       "channel_name")
    return hits.join(channels, ["run_date", "channel_id"], "inner")


def attach_subscribers(totals: DataFrame, subscriber_log: DataFrame) -> DataFrame:
    """Channel totals plus that day's logged subscriber count, 0 without a snapshot
    (an earlier day's count is never carried forward).  Several logged rows for a
    channel and day give one output row each."""
    subs = subscriber_log.select(F.col("channel_id").alias("_s_id"),
                                 F.col("snapshot_date").alias("_s_day"),
                                 F.col("subscriber_count").alias("_s_count"))
    cond = (F.col("channel_id") == F.col("_s_id")) & (F.col("ranking_date") == F.col("_s_day"))
    return (totals.join(subs, cond, "left")
            .withColumn("subscriber_count", F.coalesce(F.col("_s_count"), F.lit(0).cast("long")))
            .drop("_s_id", "_s_day", "_s_count"))


def insert_if_absent(new_rows: DataFrame, stored: DataFrame, keys: Sequence[str],
                     restrict_to: Sequence[dt.date | str] | None = None,
                     date_key: str | None = None) -> DataFrame:
    """Rows of ``new_rows`` whose key does not occur in ``stored`` (anti join).

    ``restrict_to`` limits the stored side to the dates being loaded, so a daily
    load reads one partition of a date-partitioned history instead of all of it.
    """
    keys = list(keys)
    existing = stored.select(*keys)
    if restrict_to is not None and date_key is not None:
        existing = existing.where(F.col(date_key).isin([str(d) for d in restrict_to]))
    return new_rows.join(existing.distinct(), keys, "left_anti")


def stamp_audit(stage: DataFrame, run_date, job_name: str) -> DataFrame:
    """Staged video rows shaped to the stored video table, with the insert and
    update dates and the job name."""
    day = F.lit(str(run_date)).cast("date")
    return stage.select(*[
        (day if c in ("updated_on", "inserted_on") else
         F.lit(job_name) if c == "updated_by" else F.col(c)).alias(c)
        for c in schemas.VIDEO_COLUMNS])


def with_few(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked to be sent to every task if it has at most ``most_rows`` rows; beyond that
    Spark chooses the join.  Counts the rows, so pass a stored table."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def stored_and_staged(videos: DataFrame, stage: DataFrame) -> DataFrame:
    """The stored rows whose video the stage holds too.  The stage is one run's videos, so the
    stored table is filtered where it lies, before anything is shuffled."""
    return videos.join(with_few(stage.select("video_id")), "video_id", "left_semi")


def insert_new_videos(stage: DataFrame, videos: DataFrame, run_date, job_name: str) -> DataFrame:
    """Staged videos whose id is not stored yet, whatever their age, stamped.  ``stage`` is read
    more than once, so pass a stored table."""
    known = stored_and_staged(videos.select("video_id"), stage)
    return stamp_audit(stage.join(known, "video_id", "left_anti"), run_date, job_name)


def refresh_video_metrics(videos: DataFrame, stage: DataFrame, run_date, job_name: str,
                          days: int = 7, later_runs: Sequence[dt.date | str] = ()) -> DataFrame:
    """Every stored row once; rows whose id matches a staged video published in the
    trailing window take its five refreshable metrics (a staged NULL overwrites
    too), the run date and the job name.  Everything else keeps stored values, and so
    does a row that one of ``later_runs`` (run dates finished before this one) has updated.
    ``stage`` is read more than once, so pass a stored table."""
    fresh = with_few(stage.where(F.col("published_at") >= window_start(run_date, days))
                     .select(F.col("video_id").alias("_f_id"),
                             *[F.col(c).alias(f"_f_{c}") for c in schemas.REFRESHED_COLUMNS]))
    joined = videos.join(fresh, F.col("video_id") == F.col("_f_id"), "left")
    day = F.lit(str(run_date)).cast("date")
    hit = F.col("_f_id").isNotNull() & ~updated_later(day, later_runs)
    out = []
    for c in schemas.VIDEO_COLUMNS:
        if c in schemas.REFRESHED_COLUMNS:
            out.append(F.when(hit, F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_on":
            out.append(F.when(hit, day).otherwise(F.col(c)).alias(c))
        elif c == "updated_by":
            out.append(F.when(hit, F.lit(job_name)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def updated_later(day: Column, later_runs: Sequence[dt.date | str]) -> Column:
    """Whether one of ``later_runs`` after ``day`` has updated the row."""
    runs = [str(d) for d in later_runs]
    return F.coalesce(F.col("updated_on").isin(runs) & (F.col("updated_on") > day), F.lit(False))


def insert_new_snapshots(stage: DataFrame, log: DataFrame, run_date, job_name: str) -> DataFrame:
    """Staged snapshots whose (channel_id, snapshot_date) is not logged yet, stamped."""
    new = insert_if_absent(stage, log, ["channel_id", "snapshot_date"],
                           restrict_to=[run_date], date_key="snapshot_date")
    return new.select("channel_id", "channel_name", "snapshot_date", "subscriber_count",
                      F.lit(str(run_date)).cast("date").alias("inserted_on"),
                      F.lit(job_name).alias("updated_by"))


def stamp_ranking(ranking: DataFrame, job_name: str) -> DataFrame:
    """Ranking rows with the audit columns, dated by their own ranking date."""
    return ranking.select(*schemas.RANKING_COLUMNS,
                          F.col("ranking_date").alias("inserted_on"),
                          F.col("ranking_date").alias("updated_on"),
                          F.lit(job_name).alias("updated_by"))


def insert_new_rankings(ranking: DataFrame, store: DataFrame,
                        dates: Sequence[dt.date | str] | None = None) -> DataFrame:
    """Stamped ranking rows whose (channel_id, ranking_date) is not stored yet.

    New rows are not deduplicated among themselves, so both rows of a renamed
    channel go in; a day already stored is never rewritten.
    """
    return insert_if_absent(ranking, store, ["channel_id", "ranking_date"],
                            restrict_to=dates, date_key="ranking_date")
