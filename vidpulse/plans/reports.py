"""Reports on the tracked channels, from the stored tables and the staged runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.scalars import engagement_ratio


def tracked_days(watchlist: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Every (day, channel_id) on which the watchlist tracks the channel, both days included."""
    start = F.greatest("added_on", first_day)
    end = F.least(F.date_sub("removed_on", 1), last_day)
    return (watchlist.select("channel_id", start.alias("start"), end.alias("end"))
            .where(F.col("start") <= F.col("end"))
            .select(F.explode(F.sequence("start", "end")).alias("day"), "channel_id")
            .distinct())


def missed_channels(channel_responses: DataFrame, watchlist: DataFrame, directory: DataFrame,
                    subscriber_stage: DataFrame) -> DataFrame:
    """Tracked channels without a snapshot, per run date, with the number of distinct responses
    that did land for them (0: never requested)."""
    asked = channel_responses.groupBy("run_date", "channel_id").agg(
        F.count_distinct("response_id").alias("responses"))
    runs = asked.select("run_date").distinct()
    first, last = runs.agg(F.min("run_date"), F.max("run_date")).first()
    staged = subscriber_stage.select(F.col("snapshot_date").alias("run_date"), "channel_id")
    return (tracked_days(watchlist, F.lit(first).cast("date"), F.lit(last).cast("date"))
            .withColumnRenamed("day", "run_date")
            .join(runs, "run_date", "left_semi")
            .join(staged, ["run_date", "channel_id"], "left_anti")
            .join(asked, ["run_date", "channel_id"], "left")
            .join(directory, "channel_id", "left")
            .select("run_date", "channel_id", "channel_name",
                    F.coalesce("responses", F.lit(0).cast("long")).alias("responses")))


def channel_engagement(videos: DataFrame) -> DataFrame:
    """Likes and comments per view of each channel over all its videos, as ratios of sums.

    A video stored several times counts once, by its row with the most views.  A ratio takes
    only the videos that have both counts.  The name is that of the latest video.
    """
    counts = F.struct("view_count", "like_count", "comment_count")
    once = videos.groupBy("channel_id", "video_id").agg(
        F.max(counts).alias("c"), F.max(F.struct("published_at", "channel_name")).alias("latest"))

    def per_view(count: str) -> Column:
        both = F.col(f"c.{count}").isNotNull() & F.col("c.view_count").isNotNull()
        return engagement_ratio(F.sum(F.when(both, F.col(f"c.{count}"))),
                                F.sum(F.when(both, F.col("c.view_count"))))

    return once.groupBy("channel_id").agg(
        F.max("latest")["channel_name"].alias("channel_name"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("c.view_count").alias("total_views"),
        per_view("like_count").alias("likes_per_view"),
        per_view("comment_count").alias("comments_per_view"))


def video_growth(video_stage: DataFrame) -> DataFrame:
    """What each staged video gained since the run that staged it before.

    One window per video: a video is staged once a run and only in its first week, so a
    window stays small.
    """
    runs = Window.partitionBy("video_id").orderBy("run_date")
    gained = [(F.col(f"{what}_count") - F.lag(f"{what}_count").over(runs)).alias(f"{what}s_gained")
              for what in ("view", "like", "comment")]
    return video_stage.select("run_date", "video_id", "channel_id", "title", "view_count",
                              F.lag("run_date").over(runs).alias("previous_run_date"), *gained)


def channel_trend(watchlist: DataFrame, directory: DataFrame, log: DataFrame, rankings: DataFrame,
                  first_day: str, last_day: str) -> DataFrame:
    """Subscribers and trailing-window views of each tracked channel and day, with the change
    since the day before (NULL when either day has no value).

    Every stored figure is dealt to its own day and, as the earlier figure, to the next day, so
    one grouping brings both together.
    """
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))
    missing = F.lit(None).cast("long")

    def in_range(day: str) -> Column:
        return F.col(day).between(F.date_sub(first, 1), last)

    subscribers = log.where(in_range("snapshot_date")).select(
        "channel_id", F.col("snapshot_date").alias("day"), "subscriber_count",
        missing.alias("window_views"))
    # A renamed channel is ranked under both names for a while, each with its own videos.
    views = (rankings.where(in_range("ranking_date"))
             .groupBy("channel_id", "channel_name", F.col("ranking_date").alias("day"))
             .agg(F.max("total_views").alias("views"))
             .groupBy("channel_id", "day").agg(F.sum("views").alias("window_views"))
             .select("channel_id", "day", missing.alias("subscriber_count"), "window_views"))
    current = F.struct("day", "subscriber_count", "window_views", missing.alias("subscribers_before"),
                       missing.alias("views_before"))
    earlier = F.struct(F.date_add("day", 1).alias("day"), missing.alias("subscriber_count"),
                       missing.alias("window_views"),
                       F.col("subscriber_count").alias("subscribers_before"),
                       F.col("window_views").alias("views_before"))
    figures = ["subscriber_count", "window_views", "subscribers_before", "views_before"]
    by_day = (subscribers.unionByName(views)
              .select("channel_id", F.inline(F.array(current, earlier)))
              .groupBy("channel_id", "day").agg(*[F.max(f).alias(f) for f in figures]))
    return (tracked_days(watchlist, first, last)
            .join(by_day, ["channel_id", "day"], "left").join(directory, "channel_id", "left")
            .select("day", "channel_id", "channel_name", "subscriber_count",
                    (F.col("subscriber_count") - F.col("subscribers_before")).alias("subscriber_change"),
                    "window_views",
                    (F.col("window_views") - F.col("views_before")).alias("views_change")))
