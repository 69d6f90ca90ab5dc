"""Grouping operators: per-key choice, channel totals and per-channel lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.scalars import window_start


def keep_best(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, compared in
    turn (NULL lowest); remaining ties go to the greatest row, so the choice is
    deterministic.

    It is a `max` over a struct, a plain aggregate with a map-side partial step,
    so a key with many rows never has to be sorted or held in one place.
    """
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*payload).alias("_row")))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload])


def trailing_window(videos: DataFrame, run_date, days: int = 7) -> DataFrame:
    """Stored videos published at or after midnight UTC ``days`` days before the
    run date; no upper bound."""
    return videos.where(F.col("published_at") >= window_start(run_date, days))


def totals_by_channel(videos: DataFrame, group_cols: Sequence[str] = ("ranking_date",)) -> DataFrame:
    """Sums of views, likes and comments (NULL when all are NULL) and the count of
    videos, per group, channel id and channel name."""
    return videos.groupBy(*group_cols, "channel_id", "channel_name").agg(
        F.sum("view_count").cast("long").alias("total_views"),
        F.sum("like_count").cast("long").alias("total_likes"),
        F.sum("comment_count").cast("long").alias("total_comments"),
        F.count("video_id").cast("long").alias("total_videos"),
    )


def channel_totals(videos: DataFrame, run_date, days: int = 7) -> DataFrame:
    """One row per (channel_id, channel_name) over the trailing window of a day; a
    channel stored under two names gives two rows."""
    recent = trailing_window(videos, run_date, days).withColumn(
        "ranking_date", F.lit(str(run_date)).cast("date"))
    return totals_by_channel(recent)


FIGURES = ("view_count", "like_count", "comment_count")


def totals_by_day(videos: DataFrame) -> DataFrame:
    """Sums of views, likes and comments per publish day, channel id and channel name, with how
    many videos have each figure, so that such totals can be added and taken apart again."""
    return videos.groupBy(F.to_date("published_at").alias("publish_day"), "channel_id", "channel_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FIGURES],
        *[F.count(c).alias(f"with_{c}") for c in FIGURES], F.count("video_id").alias("videos"))


def change_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """`totals_by_day` once the videos ``before`` have become ``after``: their old figures are
    taken out and the new ones added, without reading any other video."""
    keys, sums = totals.columns[:3], totals.columns[3:]
    taken_out = totals_by_day(before).select(*keys, *[(-F.col(c)).alias(c) for c in sums])
    return (totals.unionByName(taken_out).unionByName(totals_by_day(after))
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]))


def channel_totals_from_days(totals: DataFrame, run_date, days: int = 7) -> DataFrame:
    """`channel_totals` of a day, from `totals_by_day` instead of the videos."""
    recent = totals.where(F.col("publish_day") >= F.to_date(window_start(run_date, days)))
    return recent.groupBy(F.lit(str(run_date)).cast("date").alias("ranking_date"), "channel_id", "channel_name").agg(
        *[F.when(F.sum(f"with_{c}") > 0, F.sum(c)).alias(name)
          for c, name in zip(FIGURES, ("total_views", "total_likes", "total_comments"))],
        F.sum("videos").alias("total_videos"))


def video_id_batches(hits: DataFrame) -> DataFrame:
    """Each (run_date, channel_id)'s distinct video ids, sorted by code point and
    joined with commas: the text of the channel's statistics request."""
    return hits.groupBy("run_date", "channel_id").agg(
        F.array_join(F.array_sort(F.collect_set("video_id")), ",").alias("video_ids"))


def latest_videos_per_channel(stage: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest staged videos of each channel on each run date (ties by id).

    The filter on ``row_number`` lets Spark insert a partial top-k before the
    shuffle, so a busy channel ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy("run_date", "channel_id").orderBy(
        F.col("published_at").desc(), F.col("video_id").asc())
    return (stage.select("run_date", "channel_id", "video_id", "published_at",
                         F.row_number().over(w).alias("position"))
            .where(F.col("position") <= k)
            .select("run_date", "channel_id", "position", "video_id", "published_at"))


def videos_by_date(stage: DataFrame) -> DataFrame:
    """Staged videos grouped by their UTC publish day, newest first within a day,
    then by video id.

    The whole group is the output by design: one array per publish day.  The
    array is sorted with Spark's built-in struct ordering, on a key that leads with
    the negated publish time, instead of a per-comparison lambda.
    """
    entry = F.struct(
        (-F.unix_micros("published_at")).alias("_newest_first"),
        F.col("video_id").alias("video_id"),
        F.col("title").alias("title"),
        F.col("published_at").alias("published_at"),
        F.col("video_type").alias("video_type"))
    videos = F.transform(F.sort_array(F.collect_list(entry)), lambda e: F.struct(
        e["video_id"].alias("video_id"), e["title"].alias("title"),
        e["published_at"].alias("published_at"), e["video_type"].alias("video_type")))
    return (stage.withColumn("publish_day", F.date_format("published_at", "yyyy-MM-dd"))
            .groupBy("publish_day").agg(videos.alias("videos")))
