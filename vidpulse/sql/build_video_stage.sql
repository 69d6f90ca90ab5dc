-- One typed staging row per (run_date, video_id): accepted hits at or after their
-- request's cutoff, paired by (run_date, channel_id, video_id) with accepted
-- statistics items, named from that day's subscriber stage; among repeats the
-- highest view count (NULL lowest), then latest statistics request, then greatest
-- statistics response id wins.
WITH cr AS (
    SELECT DISTINCT response_id, run_date, requested_at, channel_id, http_status, body FROM channel_responses
), cp AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM cr WHERE http_status = 200
), cok AS (
    SELECT *, json_extract(j, '$.items[0]') AS it FROM cp
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'
), ch AS (
    SELECT response_id, run_date, requested_at,
           json_extract_string(it, '$.id') AS channel_id,
           json_extract_string(it, '$.snippet.title') AS channel_name,
           json_extract_string(it, '$.statistics.subscriberCount') AS sub_text
    FROM cok
    WHERE it IS NOT NULL AND json_extract_string(it, '$.id') IS NOT NULL
      AND json_extract_string(it, '$.snippet.title') IS NOT NULL
      AND json_type(it, '$.statistics') = 'OBJECT'
), counted AS (
    SELECT *, CASE WHEN sub_text IS NULL THEN 0
                   WHEN regexp_matches(sub_text, '^\s*[+-]?[0-9]+\s*$')
                   THEN TRY_CAST(regexp_extract(sub_text, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
              END AS subscriber_count
    FROM ch
), tracked AS (
    SELECT c.* FROM counted c
    WHERE c.subscriber_count IS NOT NULL AND EXISTS (
        SELECT 1 FROM channel_watchlist w
        WHERE w.channel_id = c.channel_id AND w.added_on <= c.run_date
          AND (w.removed_on IS NULL OR w.removed_on > c.run_date))
), channels AS (
    SELECT channel_id, run_date, channel_name FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id, run_date
                                     ORDER BY subscriber_count DESC, requested_at DESC, response_id DESC) AS rn
        FROM tracked) WHERE rn = 1
), sr AS (
    SELECT DISTINCT response_id, run_date, channel_id, published_after, http_status, body FROM search_responses
), sok AS (
    SELECT response_id, run_date, channel_id, published_after, CAST(body AS JSON) AS j FROM sr
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
), sitems AS (
    SELECT response_id, run_date, channel_id, published_after, json_extract(j, '$.items[' || i || ']') AS it
    FROM sok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
), hits AS (
    SELECT run_date, channel_id, json_extract_string(it, '$.id.videoId') AS video_id,
           json_extract_string(it, '$.snippet.title') AS title,
           json_extract_string(it, '$.snippet.publishedAt') AS pub_text,
           COALESCE(json_extract_string(it, '$.snippet.liveBroadcastContent'), 'none') AS video_type,
           published_after
    FROM sitems WHERE json_extract_string(it, '$.id.videoId') IS NOT NULL
), good_hits AS (
    SELECT *, TRY_CAST(pub_text AS TIMESTAMPTZ) AS published_at FROM hits
    WHERE title IS NOT NULL AND pub_text IS NOT NULL
      AND regexp_matches(pub_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$')
      AND TRY_CAST(pub_text AS TIMESTAMPTZ) IS NOT NULL
      AND TRY_CAST(pub_text AS TIMESTAMPTZ) >= TRY_CAST(published_after AS TIMESTAMPTZ)
), tr AS (
    SELECT DISTINCT response_id, run_date, requested_at, channel_id, http_status, body FROM statistics_responses
), tok AS (
    SELECT response_id, run_date, requested_at, channel_id, CAST(body AS JSON) AS j FROM tr
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
), titems AS (
    SELECT response_id, run_date, requested_at, channel_id, json_extract(j, '$.items[' || i || ']') AS it
    FROM tok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
), tfields AS (
    SELECT response_id, run_date, requested_at, channel_id,
           json_extract_string(it, '$.id') AS video_id,
           json_type(it, '$.statistics') = 'OBJECT' AS has_stats,
           COALESCE(json_extract_string(it, '$.statistics.viewCount'), '0') AS v,
           COALESCE(json_extract_string(it, '$.statistics.likeCount'), '0') AS l,
           COALESCE(json_extract_string(it, '$.statistics.commentCount'), '0') AS c,
           json_extract_string(it, '$.contentDetails.duration') AS d
    FROM titems
), tvalid AS (
    SELECT *,
           604800 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)W', 1), '') AS BIGINT), 0)
           + 86400 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)D', 1), '') AS BIGINT), 0)
           + 3600 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, 'T([0-9]+)H', 1), '') AS BIGINT), 0)
           + 60 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, 'T(?:[0-9]+H)?([0-9]+)M', 1), '') AS BIGINT), 0)
           + COALESCE(TRY_CAST(NULLIF(regexp_extract(d, 'T(?:[0-9]+H)?(?:[0-9]+M)?([0-9]+)(?:[.,][0-9]+)?S', 1), '') AS BIGINT), 0)
           AS duration_seconds
    FROM tfields
    WHERE d IS NOT NULL AND has_stats
      AND regexp_matches(d, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:[.,][0-9]+)?S)?)?$')
      AND d <> 'P' AND NOT regexp_matches(d, 'T$')
), stats AS (
    SELECT response_id AS stats_response_id, run_date, requested_at AS stats_requested_at, channel_id, video_id,
           duration_seconds,
           CASE WHEN regexp_matches(v, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(v, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS view_count,
           CASE WHEN regexp_matches(l, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(l, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS like_count,
           CASE WHEN regexp_matches(c, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_extract(c, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS comment_count
    FROM tvalid
), pairs AS (
    SELECT h.run_date, ch.channel_name, h.channel_id, h.title, h.published_at, h.video_id, h.video_type,
           s.view_count, s.like_count, s.comment_count, s.duration_seconds,
           s.stats_requested_at, s.stats_response_id
    FROM good_hits h
    JOIN stats s ON s.run_date = h.run_date AND s.channel_id = h.channel_id AND s.video_id = h.video_id
    JOIN channels ch ON ch.run_date = h.run_date AND ch.channel_id = h.channel_id
), best AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, video_id
                                 ORDER BY view_count DESC NULLS LAST, stats_requested_at DESC,
                                          stats_response_id DESC) AS rn
    FROM pairs
)
SELECT run_date, channel_name, channel_id, title, published_at, video_id, video_type,
       view_count, like_count, comment_count, CAST(duration_seconds AS BIGINT) AS duration_seconds,
       duration_seconds < 60 AS is_short,
       CASE WHEN view_count <> 0 THEN CAST(like_count AS DOUBLE) / view_count END AS likes_per_view,
       CASE WHEN view_count <> 0 THEN CAST(comment_count AS DOUBLE) / view_count END AS comments_per_view
FROM best WHERE rn = 1
