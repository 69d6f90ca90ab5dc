"""Staging: landed responses of each run date to typed staging rows.

Both builders work on any number of run dates at once: every rule is keyed by
the run date, so a backfill is the same plan as a single day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse import schemas
from vidpulse.functions.scalars import engagement_ratio, iso_instant, whole_number
from vidpulse.operators.aggregates import keep_best
from vidpulse.operators.joins import PAIR_KEYS, tracked_on
from vidpulse.sources.responses import channel_rows, search_hits, statistics_rows

SUBSCRIBER_STAGE_COLUMNS = [f.name for f in schemas.SUBSCRIBER_STAGE.fields]
VIDEO_STAGE_COLUMNS = [f.name for f in schemas.VIDEO_STAGE.fields]


def build_subscriber_stage(channel_responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One subscriber snapshot per tracked channel and run date.

    Usable responses only (status 200, parseable, a first item with id, title and
    statistics, and a whole-number or hidden count, hidden giving 0).  Among
    several usable responses for a channel and day: the highest count, then the
    latest request, then the greatest response id.
    """
    rows = channel_rows(channel_responses).where(F.col("problem").isNull())
    count = F.when(F.col("subscriber_text").isNull(), F.lit(0).cast("long")).otherwise(
        whole_number("subscriber_text"))
    usable = (rows.select("response_id", "requested_at", "channel_id", "channel_name",
                          F.col("run_date").alias("snapshot_date"),
                          count.alias("subscriber_count"))
              .where(F.col("subscriber_count").isNotNull()))
    tracked = tracked_on(usable, watchlist, date_col="snapshot_date")
    best = keep_best(tracked, ["channel_id", "snapshot_date"],
                     [F.col("subscriber_count"), F.col("requested_at"), F.col("response_id")])
    return best.select(*SUBSCRIBER_STAGE_COLUMNS)


def found_videos(search_responses: DataFrame) -> DataFrame:
    """Accepted hits published at or after their request's cutoff."""
    return (search_hits(search_responses)
            .where(F.col("problem").isNull()
                   & (F.col("published_at_ts") >= iso_instant("published_after")))
            .select(*PAIR_KEYS, F.col("response_id").alias("search_response_id"),
                    F.col("item_index").alias("search_item_index"), "title",
                    F.col("published_at_ts").alias("published_at"), "video_type"))


def paired_videos(channel_responses: DataFrame, search_responses: DataFrame,
                  statistics_responses: DataFrame, watchlist: DataFrame,
                  subscriber_stage: DataFrame | None = None) -> DataFrame:
    """Every hit with each of the same day's statistics items of the same channel and
    video, and the channel's name from that day's subscriber snapshot."""
    channels = (subscriber_stage if subscriber_stage is not None
                else build_subscriber_stage(channel_responses, watchlist))
    hits = found_videos(search_responses)
    stats = statistics_rows(statistics_responses).select(
        *PAIR_KEYS, F.col("requested_at").alias("stats_requested_at"),
        F.col("response_id").alias("stats_response_id"),
        whole_number("view_count").alias("view_count"),
        whole_number("like_count").alias("like_count"),
        whole_number("comment_count").alias("comment_count"),
        "duration_seconds", "is_short")
    named = channels.select(F.col("snapshot_date").alias("run_date"), "channel_id",
                            "channel_name")
    return hits.join(stats, PAIR_KEYS, "inner").join(named, ["run_date", "channel_id"], "inner")


def best_pairings(pairs: DataFrame, *also_by: str) -> DataFrame:
    """One pairing per (run_date, video_id), and per value of the columns ``also_by``: the
    highest view count (NULL lowest), then the latest statistics request, then the greatest
    statistics response id.  The best of each channel's best is the best of all."""
    return keep_best(pairs, ["run_date", "video_id", *also_by],
                     [F.col("view_count"), F.col("stats_requested_at"),
                      F.col("stats_response_id")])


def build_video_stage(channel_responses: DataFrame, search_responses: DataFrame,
                      statistics_responses: DataFrame, watchlist: DataFrame,
                      subscriber_stage: DataFrame | None = None) -> DataFrame:
    """One typed staging row per (run_date, video_id): the best pairing of a hit with
    statistics."""
    return staged_videos(paired_videos(channel_responses, search_responses, statistics_responses,
                                       watchlist, subscriber_stage))


def staged_videos(pairs: DataFrame) -> DataFrame:
    """The typed staging rows of paired videos."""
    return best_pairings(pairs).select(
        "run_date", "channel_name", "channel_id", "title", "published_at", "video_id",
        "video_type", "view_count", "like_count", "comment_count", "duration_seconds",
        "is_short",
        engagement_ratio("like_count", "view_count").alias("likes_per_view"),
        engagement_ratio("comment_count", "view_count").alias("comments_per_view"))
