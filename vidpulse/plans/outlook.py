"""What an advertiser can expect of a channel, which found videos were lost, how channels were
named, and stored tables without repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions.scalars import iso_instant, window_start
from vidpulse.operators.aggregates import keep_best
from vidpulse.operators.joins import PAIR_KEYS, tracked_on
from vidpulse.operators.ranking import value_ranks
from vidpulse.sources.responses import explode_items, parse_responses, search_hits

LAST_AGE = 7


def one_row_per_video(videos: DataFrame) -> DataFrame:
    """Of the stored rows of each video the one updated last, whole; ties go to the most views,
    likes and comments, then to the greatest row."""
    return keep_best(videos.select(*schemas.VIDEO_COLUMNS), ["video_id"], [
        F.col("updated_on"), F.col("view_count"), F.col("like_count"), F.col("comment_count")])


def one_row_per_snapshot(log: DataFrame) -> DataFrame:
    """Of the logged rows of each channel and day the one written first, whole; ties go to the
    most subscribers."""
    return keep_best(log.select(*schemas.SUBSCRIBER_COLUMNS), ["channel_id", "snapshot_date"], [
        -F.unix_date("inserted_on"), F.col("subscriber_count")])


def projected_week_views(stage: DataFrame, run_date: str) -> DataFrame:
    """The views that one run's staged videos will have at the age of seven days, if they grow as
    all earlier staged videos did from day to day.

    ``stage`` holds every run up to ``run_date`` and is read twice, so pass a stored table.
    """
    aged = stage.where(F.col("run_date") <= F.lit(run_date).cast("date")).select(
        "run_date", "video_id", "channel_id", "title", "view_count",
        F.date_diff("run_date", F.to_date("published_at")).alias("age_days"))
    following = Window.partitionBy("video_id").orderBy("run_date")
    after = lambda c: F.lead(c).over(following)
    pairs = aged.select("age_days", "view_count", after("view_count").alias("later"), (
        (F.date_diff(after("run_date"), F.col("run_date")) == 1)
        & (after("age_days") == F.col("age_days") + 1)).alias("next_day")).where(
        F.col("next_day") & F.col("age_days").between(0, LAST_AGE - 1)
        & F.col("view_count").isNotNull() & F.col("later").isNotNull())
    grown = {r["age_days"]: r["later"] / r["earlier"] for r in pairs.groupBy("age_days").agg(
        F.sum("later").alias("later"), F.sum("view_count").alias("earlier")).collect() if r["earlier"]}
    factors = [1.0]
    for age in range(LAST_AGE - 1, -1, -1):
        factors.insert(0, grown.get(age, 1.0) * factors[0])
    return aged.where((F.col("run_date") == F.lit(run_date).cast("date")) & F.col("age_days").between(0, LAST_AGE)).select(
        "video_id", "channel_id", "title", "age_days", "view_count",
        (F.col("view_count") * F.get(F.array(*map(F.lit, factors)), F.col("age_days"))).alias("projected_views"))


def expected_reach(videos: DataFrame, run_date: str, days: int = 7) -> DataFrame:
    """First-week views of each channel's videos by format: the counts that a quarter, half and
    three quarters of them don't exceed.  Only videos too old to be refreshed count, each once.

    The counts are ranked in ranges, so a channel with very many videos fills no single task.
    """
    video_format = (F.when(F.col("video_type") != "none", F.col("video_type"))
                    .when(F.col("is_short"), "short").otherwise("video"))
    group = ["channel_id", "format"]
    final = (videos.where((F.col("published_at") < window_start(run_date, days)) & F.col("view_count").isNotNull())
             .groupBy("channel_id", video_format.alias("format"), "video_id")
             .agg(F.max("view_count").alias("view_count")))
    sizes = final.groupBy(*group).agg(F.count(F.lit(1)).alias("videos"))
    # The greatest count with fewer than this many videos below it is the one at that place.
    place = lambda quarters: F.floor((quarters * F.col("videos") + 3) / 4)
    reached = lambda quarters: F.max(F.when(F.col("_rank") <= place(quarters), F.col("view_count")))
    named = videos.groupBy("channel_id").agg(
        F.max(F.struct("published_at", "channel_name"))["channel_name"].alias("channel_name"))
    return (value_ranks(final, group, "view_count", descending=False).join(sizes, group)
            .groupBy(*group, "videos").agg(reached(1).alias("low_views"), reached(2).alias("median_views"),
                                           reached(3).alias("high_views"))
            .join(named, "channel_id")
            .select("channel_id", "format", "channel_name", "videos", "low_views", "median_views", "high_views"))


def lost_videos(search_responses: DataFrame, statistics_responses: DataFrame, watchlist: DataFrame,
                subscriber_stage: DataFrame, video_stage: DataFrame) -> DataFrame:
    """Videos that a run's searches of tracked channels found but its stage doesn't hold, each
    with the first thing that went wrong."""
    hits = search_hits(search_responses).where(iso_instant("published_at") >= iso_instant("published_after"))
    found = tracked_on(hits.select(*PAIR_KEYS).distinct(), watchlist)
    lost = found.join(video_stage.select("run_date", "video_id"), ["run_date", "video_id"], "left_anti")

    named = subscriber_stage.select(F.col("snapshot_date").alias("run_date"), "channel_id",
                                    F.lit(True).alias("has_channel"))
    answers = parse_responses(statistics_responses, schemas.STATISTICS_ITEM)
    asked = answers.select("run_date", "channel_id", F.explode(F.split("requested_ids", ",")).alias("video_id"),
                           F.col("problem").isNull().alias("usable")).groupBy(*PAIR_KEYS).agg(
        F.max("usable").alias("answered"))
    returned = explode_items(answers, "run_date", "channel_id").select(
        "run_date", "channel_id", F.col("item.id").alias("video_id"),
        F.col("item.contentDetails.duration").isNotNull().alias("timed")).groupBy(*PAIR_KEYS).agg(
        F.max("timed").alias("has_duration"))
    reason = (F.when(F.col("has_channel").isNull(), "no_channel").when(F.col("answered").isNull(), "not_requested")
              .when(~F.col("answered"), "no_answer").when(F.col("has_duration").isNull(), "not_returned")
              .when(~F.col("has_duration"), "no_duration").otherwise("rejected_item"))
    return (lost.join(named, ["run_date", "channel_id"], "left").join(asked, PAIR_KEYS, "left")
            .join(returned, PAIR_KEYS, "left").select(*PAIR_KEYS, reason.alias("reason")))


def channel_name_history(log: DataFrame, subscriber_stage: DataFrame) -> DataFrame:
    """Each channel's names with the days from and to which each was valid (to: null if it still
    is).  The log's name of a day stands before the stage's.  A window holds one channel's days."""
    logged = log.select("channel_id", F.col("snapshot_date").alias("day"), F.lit(1).alias("rank"), "channel_name")
    staged = subscriber_stage.select("channel_id", F.col("snapshot_date").alias("day"), F.lit(0).alias("rank"),
                                     "channel_name")
    days = Window.partitionBy("channel_id").orderBy("day")
    names = logged.unionByName(staged).where(F.col("channel_name").isNotNull()).groupBy("channel_id", "day").agg(
        F.max(F.struct("rank", "channel_name"))["channel_name"].alias("channel_name"))
    changes = names.withColumn("before", F.lag("channel_name").over(days)).where(
        F.col("before").isNull() | (F.col("before") != F.col("channel_name")))
    return changes.select("channel_id", F.col("day").alias("valid_from"),
                          F.date_sub(F.lead("day").over(days), 1).alias("valid_to"), "channel_name")
