-- One row per video hit (item with id.videoId) of each distinct usable search page.
WITH r AS (
    SELECT DISTINCT response_id, run_date, channel_id, http_status, body FROM search_responses
), ok AS (
    SELECT response_id, run_date, channel_id, CAST(body AS JSON) AS j FROM r
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
), items AS (
    SELECT response_id, run_date, channel_id, CAST(i AS INTEGER) AS item_index,
           json_extract(j, '$.items[' || i || ']') AS it
    FROM ok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
)
SELECT response_id, item_index, run_date, channel_id,
       json_extract_string(it, '$.id.videoId') AS video_id,
       json_extract_string(it, '$.snippet.title') AS title,
       json_extract_string(it, '$.snippet.publishedAt') AS published_at,
       COALESCE(json_extract_string(it, '$.snippet.liveBroadcastContent'), 'none') AS video_type
FROM items WHERE json_extract_string(it, '$.id.videoId') IS NOT NULL
