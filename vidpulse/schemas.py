"""Schemas of the landed API responses and of the stored warehouse tables.

Every leaf inside a landed response body is JSON text, counters included, so the
body schemas declare strings and the typing happens in Spark expressions.  Reading
with these schemas (instead of inferring) keeps the parse stable when a day's
responses lack a field, and lets Catalyst prune what a query does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# --- landed tables -----------------------------------------------------------

CHANNEL_WATCHLIST = T.StructType([
    T.StructField("channel_id", S),
    T.StructField("added_on", T.DateType()),
    T.StructField("removed_on", T.DateType()),
    T.StructField("category", S),
    T.StructField("note", S),
])

_RESPONSE_HEAD = [
    T.StructField("response_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("channel_id", S),
]

CHANNEL_RESPONSES = T.StructType(_RESPONSE_HEAD + [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

SEARCH_RESPONSES = T.StructType(_RESPONSE_HEAD + [
    T.StructField("published_after", S),
    T.StructField("page_token", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

STATISTICS_RESPONSES = T.StructType(_RESPONSE_HEAD + [
    T.StructField("requested_ids", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

# --- response bodies ---------------------------------------------------------

CHANNEL_ITEM = T.StructType([
    T.StructField("id", S),
    T.StructField("snippet", _struct("title", "country")),
    T.StructField("statistics", _struct("viewCount", "videoCount", "subscriberCount",
                                        "hiddenSubscriberCount")),
])

# A search hit carries its id as an object; `video_id` is the flat form some
# producers write instead of (or next to) the nested one.
SEARCH_ITEM = T.StructType([
    T.StructField("video_id", S),
    T.StructField("id", _struct("videoId", "playlistId", "channelId")),
    T.StructField("snippet", _struct("publishedAt", "channelId", "title",
                                     "liveBroadcastContent")),
])

STATISTICS_ITEM = T.StructType([
    T.StructField("id", S),
    T.StructField("statistics", _struct("viewCount", "likeCount", "favoriteCount",
                                        "commentCount")),
    T.StructField("contentDetails", _struct("duration", "definition")),
])


def body_schema(item: T.StructType) -> T.StructType:
    """`{"items": [...]}` plus the column that receives unparseable text."""
    return T.StructType([
        T.StructField("items", T.ArrayType(item)),
        T.StructField(CORRUPT_COLUMN, S),
    ])


# --- stored tables -----------------------------------------------------------

VIDEO_STAGE = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("channel_name", S),
    T.StructField("channel_id", S),
    T.StructField("title", S),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("video_id", S),
    T.StructField("video_type", S),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("is_short", T.BooleanType()),
    T.StructField("likes_per_view", T.DoubleType()),
    T.StructField("comments_per_view", T.DoubleType()),
])

SUBSCRIBER_STAGE = T.StructType([
    T.StructField("channel_name", S),
    T.StructField("channel_id", S),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("subscriber_count", T.LongType()),
])

VIDEO_STATS = T.StructType([
    T.StructField("video_id", S),
    T.StructField("channel_id", S),
    T.StructField("channel_name", S),
    T.StructField("title", S),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("video_type", S),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("is_short", T.BooleanType()),
    T.StructField("likes_per_view", T.DoubleType()),
    T.StructField("comments_per_view", T.DoubleType()),
    T.StructField("updated_on", T.DateType()),
    T.StructField("inserted_on", T.DateType()),
    T.StructField("updated_by", S),
])

SUBSCRIBER_LOG = T.StructType([
    T.StructField("channel_id", S),
    T.StructField("channel_name", S),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("inserted_on", T.DateType()),
    T.StructField("updated_by", S),
])

RANKING = T.StructType([
    T.StructField("ranking_date", T.DateType()),
    T.StructField("channel_id", S),
    T.StructField("channel_name", S),
    T.StructField("total_views", T.LongType()),
    T.StructField("total_likes", T.LongType()),
    T.StructField("total_comments", T.LongType()),
    T.StructField("total_videos", T.LongType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("rank_by_views", T.LongType()),
    T.StructField("rank_by_likes", T.LongType()),
    T.StructField("rank_by_comments", T.LongType()),
    T.StructField("rank_by_subscribers", T.LongType()),
    T.StructField("rank_of_the_day", T.LongType()),
])

AUDIT = [
    T.StructField("inserted_on", T.DateType()),
    T.StructField("updated_on", T.DateType()),
    T.StructField("updated_by", S),
]

CHANNEL_RANKING = T.StructType(RANKING.fields + AUDIT)

CHANNEL_DIRECTORY = _struct("channel_id", "channel_name")

REJECTS = T.StructType([
    T.StructField("endpoint", S),
    T.StructField("response_id", T.LongType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("reason", S),
])

REFRESHED_COLUMNS = ("view_count", "like_count", "comment_count",
                     "likes_per_view", "comments_per_view")

VIDEO_COLUMNS = [f.name for f in VIDEO_STATS.fields]
SUBSCRIBER_COLUMNS = [f.name for f in SUBSCRIBER_LOG.fields]
RANKING_COLUMNS = [f.name for f in RANKING.fields]
CHANNEL_RANKING_COLUMNS = [f.name for f in CHANNEL_RANKING.fields]
