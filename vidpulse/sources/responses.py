"""Landed API responses to typed rows.

A landed row is one HTTP response: its request's run date and channel, its status
and the raw JSON body.  Bodies are parsed with `from_json` against an explicit
schema.  A field of the wrong type is null and the rest of its response stays; text that
does not parse has no items.  Neither fails the job, as every response gets an outcome:

* ``http_error``  - status other than 200, or no body;
* ``unparseable`` - the body is not a JSON object holding an ``items`` array.

Items of usable responses are exploded with their 0-based position.  Copies of a
response (same ``response_id``) are identical, so each reader removes them on its
own output key after projecting, which shuffles a few columns instead of bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse import schemas
from vidpulse.functions.scalars import duration_seconds, is_short, iso_instant

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

HTTP_ERROR = "http_error"
UNPARSEABLE = "unparseable"
NO_CHANNEL = "no_channel"
BAD_COUNT = "bad_count"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_DURATION = "bad_duration"


def is_parsed(responses: DataFrame) -> bool:
    """Whether ``responses`` already went through `parse_responses`."""
    cols = set(responses.columns)
    return "body" not in cols and {"items", "problem"} <= cols


def parse_responses(responses: DataFrame, item_schema: T.StructType) -> DataFrame:
    """Replace ``body`` by its ``items`` array and add the response outcome ``problem``.

    Parsed rows pass through unchanged, so a run can parse each landed table
    once, store the result, and hand it to every reader below.
    """
    if is_parsed(responses):
        return responses
    doc = F.from_json(F.col("body"), schemas.body_schema(item_schema), JSON_OPTIONS)
    keep = [c for c in responses.columns if c != "body"]
    # Text after the object's end is not noticed by the parser, which stops there.
    closed = F.endswith(F.rtrim(F.col("body"), F.lit(" \t\r\n")), F.lit("}"))
    # A filter is never moved below a generator, so the parse isn't repeated inside it.
    parsed = responses.select(*keep, F.col("body").isNull().alias("_no_body"),
                              closed.alias("_closed"), F.explode(F.array(doc)).alias("_doc"))
    problem = (
        F.when((F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("_no_body"),
               F.lit(HTTP_ERROR))
        .when(~F.col("_closed") | F.col("_doc.items").isNull(), F.lit(UNPARSEABLE))
    )
    return parsed.select(*keep, F.col("_doc.items").alias("items"), problem.alias("problem"))


ITEM_SCHEMAS = {
    "channel_responses": schemas.CHANNEL_ITEM,
    "search_responses": schemas.SEARCH_ITEM,
    "statistics_responses": schemas.STATISTICS_ITEM,
}


def parse_landed(landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three landed response tables of ``landed`` parsed (other entries kept)."""
    return {name: (parse_responses(df, ITEM_SCHEMAS[name]) if name in ITEM_SCHEMAS else df)
            for name, df in landed.items()}


def explode_items(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per item of each usable response, with ``item_index`` (0-based)."""
    return (parsed.where(F.col("problem").isNull())
            .select(*keep, F.posexplode("items").alias("item_index", "item")))


# --- channels ----------------------------------------------------------------

def _channel_problem(first: Column) -> Column:
    return F.when(first.isNull() | first["id"].isNull() | first["snippet"]["title"].isNull()
                  | first["statistics"].isNull(), F.lit(NO_CHANNEL))


def channel_rows(channel_responses: DataFrame) -> DataFrame:
    """Each landed channel response with its outcome and its first item's fields.

    Columns: response_id, run_date, requested_at, landed_at, requested_channel_id,
    http_status, problem, channel_id, channel_name, subscriber_text.  ``problem`` is
    NULL for a usable response; a usable response may still carry a subscriber
    text that is not a whole number (checked where it is converted).
    """
    parsed = parse_responses(channel_responses, schemas.CHANNEL_ITEM)
    first = F.get(F.col("items"), 0)
    return parsed.select(
        "response_id", "run_date", "requested_at", "landed_at",
        F.col("channel_id").alias("requested_channel_id"), "http_status",
        F.coalesce(F.col("problem"), _channel_problem(first)).alias("problem"),
        first["id"].alias("channel_id"),
        first["snippet"]["title"].alias("channel_name"),
        first["statistics"]["subscriberCount"].alias("subscriber_text"),
    )


def read_channels(channel_responses: DataFrame) -> DataFrame:
    """One row per usable channel response: the channel's name, id and subscriber
    count text ('0' when the count is hidden)."""
    return (channel_rows(channel_responses)
            .where(F.col("problem").isNull())
            .select("response_id", "run_date", "requested_channel_id", "channel_id",
                    "channel_name",
                    F.coalesce(F.col("subscriber_text"), F.lit("0")).alias("subscriber_count"))
            .dropDuplicates(["response_id"]))


def first_channel_item(channel_responses: DataFrame) -> DataFrame:
    """The first item of each parseable channel response; an empty list gives a
    row with ``has_item`` false instead of an error."""
    parsed = parse_responses(channel_responses, schemas.CHANNEL_ITEM)
    first = F.get(F.col("items"), 0)
    return (parsed.where(F.col("problem").isNull())
            .select("response_id",
                    (F.size("items") > 0).alias("has_item"),
                    first["id"].alias("item_id"),
                    first["snippet"]["title"].alias("title"),
                    first["statistics"]["subscriberCount"].alias("subscriber_count_text"))
            .dropDuplicates(["response_id"]))


# --- search ------------------------------------------------------------------

def search_items(search_responses: DataFrame) -> DataFrame:
    """Every item of every usable search page, copies of a page included."""
    parsed = parse_responses(search_responses, schemas.SEARCH_ITEM)
    return explode_items(parsed, "response_id", "run_date", "requested_at", "channel_id",
                         "published_after")


def hit_problem() -> Column:
    """Why a video hit ``item`` is rejected, or NULL."""
    snippet = F.col("item.snippet")
    return (F.when(snippet["title"].isNull() | snippet["publishedAt"].isNull(), F.lit(MISSING_FIELD))
            .when(iso_instant(snippet["publishedAt"]).isNull(), F.lit(BAD_TIMESTAMP)))


def search_hits(search_responses: DataFrame) -> DataFrame:
    """Video hits (items with ``id.videoId``) of usable search pages, with the
    request's cutoff and each hit's outcome; copies of a page are kept.

    Columns: response_id, item_index, run_date, requested_at, channel_id,
    published_after, video_id, title, published_at (text), published_at_ts,
    video_type, problem.
    """
    items = search_items(search_responses)
    snippet = F.col("item.snippet")
    return (items.where(F.col("item.id.videoId").isNotNull())
            .select("response_id", "item_index", "run_date", "requested_at", "channel_id",
                    "published_after",
                    F.col("item.id.videoId").alias("video_id"),
                    snippet["title"].alias("title"),
                    snippet["publishedAt"].alias("published_at"),
                    iso_instant(snippet["publishedAt"]).alias("published_at_ts"),
                    F.coalesce(snippet["liveBroadcastContent"], F.lit("none")).alias("video_type"),
                    hit_problem().alias("problem")))


SEARCH_COLUMNS = ["response_id", "item_index", "run_date", "channel_id", "video_id", "title",
                  "published_at", "video_type"]


def read_video_search(search_responses: DataFrame) -> DataFrame:
    """One row per video hit of each distinct usable search page; no time filter."""
    return (search_hits(search_responses).select(*SEARCH_COLUMNS)
            .dropDuplicates(["response_id", "item_index"]))


def combine_batches(search_responses: DataFrame) -> DataFrame:
    """All landed search pages as one table of hits, every landed copy kept."""
    return (search_items(search_responses)
            .where(F.col("item.id.videoId").isNotNull())
            .select("response_id", "run_date", "channel_id",
                    F.col("item.id.videoId").alias("video_id")))


# --- statistics --------------------------------------------------------------

def statistics_problem() -> Column:
    """Why a statistics ``item`` that carries a duration is rejected, or NULL."""
    return (F.when(F.col("item.statistics").isNull(), F.lit(MISSING_FIELD))
            .when(duration_seconds(F.col("item.contentDetails.duration")).isNull(),
                  F.lit(BAD_DURATION)))


def statistics_items(statistics_responses: DataFrame) -> DataFrame:
    """Items of usable statistics responses that carry a duration, with their
    outcome; copies of a response are kept.

    Columns: response_id, item_index, run_date, requested_at, channel_id, video_id,
    has_statistics, view_text, like_text, comment_text (raw, NULL when absent),
    duration, duration_seconds, problem.
    """
    parsed = parse_responses(statistics_responses, schemas.STATISTICS_ITEM)
    items = explode_items(parsed, "response_id", "run_date", "requested_at", "channel_id")
    stats = F.col("item.statistics")
    duration = F.col("item.contentDetails.duration")
    return (items.where(duration.isNotNull())
            .select("response_id", "item_index", "run_date", "requested_at", "channel_id",
                    F.col("item.id").alias("video_id"),
                    stats.isNotNull().alias("has_statistics"),
                    stats["viewCount"].alias("view_text"),
                    stats["likeCount"].alias("like_text"),
                    stats["commentCount"].alias("comment_text"),
                    duration.alias("duration"),
                    duration_seconds(duration).alias("duration_seconds"),
                    statistics_problem().alias("problem")))


def _counter_text(raw: str) -> Column:
    return F.coalesce(F.col(raw), F.lit("0"))


def statistics_rows(statistics_responses: DataFrame) -> DataFrame:
    """Accepted statistics items (valid duration and a statistics object), counters
    still text with '0' for an absent or null counter; copies kept."""
    return (statistics_items(statistics_responses)
            .where(F.col("problem").isNull())
            .select("response_id", "item_index", "run_date", "requested_at", "channel_id",
                    "video_id",
                    _counter_text("view_text").alias("view_count"),
                    _counter_text("like_text").alias("like_count"),
                    _counter_text("comment_text").alias("comment_count"),
                    "duration_seconds",
                    is_short("duration_seconds").alias("is_short")))


STATISTICS_COLUMNS = ["response_id", "item_index", "run_date", "channel_id", "video_id",
                      "view_count", "like_count", "comment_count", "duration_seconds", "is_short"]


def read_video_statistics(statistics_responses: DataFrame) -> DataFrame:
    """One row per accepted statistics item of each distinct usable response."""
    return (statistics_rows(statistics_responses).select(*STATISTICS_COLUMNS)
            .dropDuplicates(["response_id", "item_index"]))
