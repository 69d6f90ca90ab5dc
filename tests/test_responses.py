"""Reading landed responses: whole, malformed and partial ones.  All bodies are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json

from vidpulse import schemas
from vidpulse.plans.stage import build_subscriber_stage, build_video_stage
from vidpulse.sources import responses

DAY = dt.date(2024, 9, 30)
AT = dt.datetime(2024, 9, 30, 12, 0, 0)


def landed(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def channel_row(rid, channel, body, status=200, at=AT):
    return (rid, DAY, at, at, channel, status, body)


def search_row(rid, channel, body, status=200, cutoff="2024-09-24T12:00:00Z"):
    return (rid, DAY, AT, AT, channel, cutoff, None, status, body)


def stats_row(rid, channel, body, ids="", status=200, at=AT):
    return (rid, DAY, at, at, channel, ids, status, body)


def hit(video, **snippet):
    return {"id": {"videoId": video}, "snippet": {"title": f"about {video}",
                                                  "publishedAt": "2024-02-10T08:30:00Z"} | snippet}


def test_a_badly_typed_item_loses_only_itself(spark):
    bodies = [{"items": [hit("kite"), {"id": "plain text", "snippet": {"title": "x"}}]},
              {"items": [hit("oak", title="Å 🎈 "), hit("elm") | {"snippet": "plain text"}]},
              {"items": [{"id": {"playlistId": "mix"}}, hit("fern", liveBroadcastContent="upcoming")]}]
    rows = [search_row(i, "UCsea", json.dumps(b)) for i, b in enumerate(bodies)]
    df = landed(spark, schemas.SEARCH_RESPONSES, rows + rows[:1])
    got = {(r["response_id"], r["item_index"], r["video_id"], r["title"], r["video_type"])
           for r in responses.read_video_search(df).collect()}
    assert got == {(0, 0, "kite", "about kite", "none"), (1, 0, "oak", "Å 🎈 ", "none"),
                   (1, 1, "elm", None, "none"), (2, 1, "fern", "about fern", "upcoming")}


def test_only_whole_json_objects_are_read(spark):
    good = json.dumps({"items": [hit("kite")]})
    bodies = [good, good + " \n", good + " tail", good[:-3], "[1]", '{"items": "text"}', "{}"]
    df = landed(spark, schemas.SEARCH_RESPONSES, [search_row(i, "UCsea", b) for i, b in enumerate(bodies)])
    assert {r["response_id"] for r in responses.read_video_search(df).collect()} == {0, 1}


def test_later_channel_items_do_not_matter(spark):
    first = {"id": "UCsea", "snippet": {"title": " Sea "}, "statistics": {"subscriberCount": "012"}}
    body = json.dumps({"items": [first, {"id": 7, "snippet": [], "statistics": "none"}]})
    rows = responses.read_channels(landed(spark, schemas.CHANNEL_RESPONSES, [channel_row(4, "UCsea", body)]))
    assert [(r["channel_name"], r["subscriber_count"]) for r in rows.collect()] == [(" Sea ", "012")]


def test_statistics_keep_their_texts(spark):
    item = {"id": "kite", "statistics": {"viewCount": "n/a", "likeCount": "7"},
            "contentDetails": {"duration": "P1DT0.9S"}}
    late = item | {"contentDetails": {"duration": "PT59S\n"}}
    rows = responses.read_video_statistics(landed(spark, schemas.STATISTICS_RESPONSES, [
        stats_row(9, "UCsea", json.dumps({"items": [item, late]}))])).collect()
    assert [(r["view_count"], r["like_count"], r["comment_count"], r["duration_seconds"], r["is_short"])
            for r in rows] == [("n/a", "7", "0", 86400, False)]


def test_pairing_is_by_id_not_position(spark):
    channel = json.dumps({"items": [{"id": "C1", "snippet": {"title": "Chan"},
                                     "statistics": {"subscriberCount": "5"}}]})
    search = json.dumps({"items": [
        {"id": {"videoId": v}, "snippet": {"title": v, "publishedAt": "2024-09-28T12:00:00Z"}}
        for v in ("x", "y", "z")]})
    stats = json.dumps({"items": [
        {"id": "x", "statistics": {"viewCount": "1"}, "contentDetails": {}},
        {"id": "y", "statistics": {"viewCount": "2", "likeCount": "1"}, "contentDetails": {"duration": "PT1M"}},
        {"id": "z", "statistics": {"viewCount": "3"}, "contentDetails": {"duration": "PT2M"}}]})
    watch = spark.createDataFrame([("C1", dt.date(2024, 1, 1), None, None, None)], schemas.CHANNEL_WATCHLIST)
    ch = landed(spark, schemas.CHANNEL_RESPONSES, [channel_row(1, "C1", channel)])
    se = landed(spark, schemas.SEARCH_RESPONSES, [search_row(2, "C1", search)])
    st = landed(spark, schemas.STATISTICS_RESPONSES, [stats_row(3, "C1", stats)])
    rows = {r["video_id"]: r for r in build_video_stage(ch, se, st, watch).collect()}
    assert set(rows) == {"y", "z"}
    assert (rows["y"]["view_count"], rows["y"]["like_count"], rows["y"]["likes_per_view"]) == (2, 1, 0.5)
    assert (rows["z"]["view_count"], rows["z"]["like_count"], rows["z"]["likes_per_view"]) == (3, 0, 0.0)
    assert rows["z"]["channel_name"] == "Chan" and rows["z"]["video_type"] == "none"


def test_every_search_response_empty_gives_empty_typed_stage(spark):
    channel = json.dumps({"items": [{"id": "C1", "snippet": {"title": "Chan"}, "statistics": {}}]})
    watch = spark.createDataFrame([("C1", dt.date(2024, 1, 1), None, None, None)], schemas.CHANNEL_WATCHLIST)
    ch = landed(spark, schemas.CHANNEL_RESPONSES, [channel_row(1, "C1", channel)])
    se = landed(spark, schemas.SEARCH_RESPONSES, [search_row(2, "C1", '{"items":[]}')])
    st = landed(spark, schemas.STATISTICS_RESPONSES, [])
    stage = build_video_stage(ch, se, st, watch)
    assert stage.count() == 0
    assert [f.name for f in stage.schema.fields] == [f.name for f in schemas.VIDEO_STAGE.fields]
    assert build_subscriber_stage(ch, watch).count() == 1
