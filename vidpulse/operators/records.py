"""Row-level steps over the readers' output: filters, defaults, conversions and
the small derived fields of the channel job.  Each is `DataFrame -> DataFrame`
and uses built-in expressions only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.scalars import (
    LOOKBACK_DAYS,
    engagement_ratio,
    extraction_cutoff_text,
    is_short,
    iso_instant,
    publish_day,
    whole_number,
    window_start,
)
from vidpulse.sources.responses import parse_responses, search_items, statistics_items
from vidpulse import schemas

ITEM_KEY = ["response_id", "item_index"]


# --- search items ------------------------------------------------------------

def only_videos(search_responses: DataFrame) -> DataFrame:
    """Search items that are videos (``id.videoId`` present); playlist and other
    hits drop out.  Copies of a page count once."""
    return (search_items(search_responses)
            .where(F.col("item.id.videoId").isNotNull())
            .select(*ITEM_KEY, F.col("item.id.videoId").alias("video_id"))
            .dropDuplicates(ITEM_KEY))


def resolve_video_id(search_responses: DataFrame) -> DataFrame:
    """A search record's video id from its flat ``video_id`` field, else its nested
    ``id.videoId``; records with neither are left out (never a placeholder)."""
    vid = F.coalesce(F.col("item.video_id"), F.col("item.id.videoId"))
    return (search_items(search_responses)
            .select(*ITEM_KEY, vid.alias("video_id"))
            .where(F.col("video_id").isNotNull())
            .dropDuplicates(ITEM_KEY))


def video_titles(search_responses: DataFrame) -> DataFrame:
    """Title and publish time text of every raw search item, hits without a video
    id included."""
    return (search_items(search_responses)
            .select(*ITEM_KEY, F.col("item.snippet.title").alias("title"),
                    F.col("item.snippet.publishedAt").alias("published_at"))
            .dropDuplicates(ITEM_KEY))


def recent_videos(hits: DataFrame) -> DataFrame:
    """Hits published at or after the cutoff their request was sent with
    (inclusive, no upper bound); unreadable times drop out."""
    published = iso_instant("published_at")
    cutoff = iso_instant("published_after")
    return (hits.select(*ITEM_KEY, "video_id", published.alias("published_at"),
                        cutoff.alias("_cutoff"))
            .where(F.col("published_at") >= F.col("_cutoff"))
            .drop("_cutoff")
            .dropDuplicates(ITEM_KEY))


def publish_days(hits: DataFrame) -> DataFrame:
    return hits.select(*ITEM_KEY, publish_day("published_at").alias("publish_day"))


def parse_published_at(hits: DataFrame) -> DataFrame:
    return hits.select(*ITEM_KEY, "published_at",
                       iso_instant("published_at").alias("published_at_ts"))


# --- statistics items --------------------------------------------------------

def drop_missing_duration(statistics_responses: DataFrame) -> DataFrame:
    """Statistics items that carry a duration, whatever its text."""
    return (statistics_items(statistics_responses)
            .select(*ITEM_KEY, "video_id", "duration")
            .dropDuplicates(ITEM_KEY))


def duration_rows(statistics_responses: DataFrame) -> DataFrame:
    """Items with a duration, and that duration in whole seconds (NULL if invalid)."""
    return (statistics_items(statistics_responses)
            .select(*ITEM_KEY, "video_id", "duration", "duration_seconds")
            .dropDuplicates(ITEM_KEY))


def fill_defaults(statistics_responses: DataFrame) -> DataFrame:
    """Counter texts of items with a duration and a statistics object; an absent or
    null counter becomes '0', present text (junk included) is kept as landed."""
    return (statistics_items(statistics_responses)
            .where(F.col("has_statistics"))
            .select(*ITEM_KEY, "video_id",
                    F.coalesce("view_text", F.lit("0")).alias("view_count"),
                    F.coalesce("like_text", F.lit("0")).alias("like_count"),
                    F.coalesce("comment_text", F.lit("0")).alias("comment_count"))
            .dropDuplicates(ITEM_KEY))


def coerce_counters(counter_texts: DataFrame) -> DataFrame:
    """Counter texts to 64-bit integers; junk becomes NULL instead of an error."""
    return counter_texts.select(*ITEM_KEY, "video_id",
                                *[whole_number(c).alias(c)
                                  for c in ("view_count", "like_count", "comment_count")])


def engagement_ratios(counters: DataFrame) -> DataFrame:
    """Likes per view and comments per view, unrounded, NULL on a NULL operand or
    zero views."""
    return counters.select(
        *ITEM_KEY, "video_id",
        engagement_ratio("like_count", "view_count").alias("likes_per_view"),
        engagement_ratio("comment_count", "view_count").alias("comments_per_view"))


def flag_shorts(durations: DataFrame) -> DataFrame:
    """Items with a valid duration, flagged short strictly below sixty seconds."""
    return (durations.where(F.col("duration_seconds").isNotNull())
            .select(*ITEM_KEY, "video_id", "duration_seconds",
                    is_short("duration_seconds").alias("is_short")))


# --- channel snapshots -------------------------------------------------------

def subscriber_snapshot(channels: DataFrame) -> DataFrame:
    """Each read channel stamped with its run's date: raw snapshot rows, nothing
    filtered or deduplicated."""
    return channels.select("response_id", "channel_name", "channel_id",
                           F.col("run_date").alias("snapshot_date"), "subscriber_count")


def cast_snapshot_fields(snapshots: DataFrame) -> DataFrame:
    """Snapshot date as a date and subscriber count as a 64-bit integer; a count
    that is not a whole number becomes NULL (loads reject such rows)."""
    return snapshots.select("response_id", "channel_id",
                            F.col("snapshot_date").cast("date").alias("snapshot_date"),
                            whole_number("subscriber_count").alias("subscriber_count"))


def subscribers_on_date(log: DataFrame, run_date) -> DataFrame:
    """The log's rows for exactly the run date (a partition filter on a
    date-partitioned log)."""
    return log.where(F.col("snapshot_date") == F.lit(str(run_date)).cast("date"))


# --- run parameters ----------------------------------------------------------

def run_bounds(run_dates: DataFrame, run_time: dt.time = dt.time(6, 0, 0),
               days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per run date: the run instant (the date at ``run_time`` UTC), the search
    cutoff text (instant minus days x 24 h) and the midnight window start."""
    secs = run_time.hour * 3600 + run_time.minute * 60 + run_time.second
    day = F.col("run_date")
    run_ts = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0),
                              F.lit(0).cast("decimal(16,6)"), F.lit("UTC")) + F.make_interval(
        secs=F.lit(secs).cast("decimal(18,6)"))
    return (run_dates.select("run_date").distinct()
            .select("run_date", run_ts.alias("run_ts"))
            .select("run_date", "run_ts",
                    extraction_cutoff_text("run_ts", days).alias("extraction_cutoff"),
                    window_start("run_date", days).alias("window_start")))


def dedupe_landed_responses(channel_responses: DataFrame, search_responses: DataFrame,
                            statistics_responses: DataFrame) -> DataFrame:
    """Inventory of landed responses: one row per (endpoint, response_id) with its
    copy count and whether it is usable (status 200 and a body holding an
    ``items`` array, empty included)."""
    parts = []
    for endpoint, frame, item in (("channels", channel_responses, schemas.CHANNEL_ITEM),
                                  ("search", search_responses, schemas.SEARCH_ITEM),
                                  ("statistics", statistics_responses, schemas.STATISTICS_ITEM)):
        parsed = parse_responses(frame.select("response_id", "run_date", "channel_id",
                                              "http_status", "body"), item)
        parts.append(parsed.groupBy("response_id").agg(
            F.first("run_date").alias("run_date"),
            F.first("channel_id").alias("channel_id"),
            F.first("http_status").alias("http_status"),
            F.count(F.lit(1)).alias("copies"),
            F.max(F.col("problem").isNull()).alias("usable"),
        ).select(F.lit(endpoint).alias("endpoint"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
