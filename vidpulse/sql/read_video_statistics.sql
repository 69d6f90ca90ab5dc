-- One row per accepted statistics item of each distinct usable response: items
-- with a duration in the accepted ISO 8601 grammar and a statistics object.  The
-- grammar is written without lookahead: the pattern, plus "not a bare P" and "no
-- trailing T".
WITH r AS (
    SELECT DISTINCT response_id, run_date, channel_id, http_status, body FROM statistics_responses
), ok AS (
    SELECT response_id, run_date, channel_id, CAST(body AS JSON) AS j FROM r
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
), items AS (
    SELECT response_id, run_date, channel_id, CAST(i AS INTEGER) AS item_index,
           json_extract(j, '$.items[' || i || ']') AS it
    FROM ok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
), fields AS (
    SELECT response_id, item_index, run_date, channel_id,
           json_extract_string(it, '$.id') AS video_id,
           json_type(it, '$.statistics') = 'OBJECT' AS has_stats,
           json_extract_string(it, '$.statistics.viewCount') AS v,
           json_extract_string(it, '$.statistics.likeCount') AS l,
           json_extract_string(it, '$.statistics.commentCount') AS c,
           json_extract_string(it, '$.contentDetails.duration') AS d
    FROM items
), parsed AS (
    SELECT *,
           regexp_matches(d, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:[.,][0-9]+)?S)?)?$')
           AND d <> 'P' AND NOT regexp_matches(d, 'T$') AS valid
    FROM fields WHERE d IS NOT NULL
), seconds AS (
    SELECT *,
           CASE WHEN valid THEN
             604800 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)W', 1), '') AS BIGINT), 0)
             + 86400 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, '([0-9]+)D', 1), '') AS BIGINT), 0)
             + 3600 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, 'T([0-9]+)H', 1), '') AS BIGINT), 0)
             + 60 * COALESCE(TRY_CAST(NULLIF(regexp_extract(d, 'T(?:[0-9]+H)?([0-9]+)M', 1), '') AS BIGINT), 0)
             + COALESCE(TRY_CAST(NULLIF(regexp_extract(d, 'T(?:[0-9]+H)?(?:[0-9]+M)?([0-9]+)(?:[.,][0-9]+)?S', 1), '') AS BIGINT), 0)
           END AS duration_seconds
    FROM parsed
)
SELECT response_id, item_index, run_date, channel_id, video_id,
       COALESCE(v, '0') AS view_count, COALESCE(l, '0') AS like_count, COALESCE(c, '0') AS comment_count,
       CAST(duration_seconds AS BIGINT) AS duration_seconds, duration_seconds < 60 AS is_short
FROM seconds WHERE has_stats AND valid
