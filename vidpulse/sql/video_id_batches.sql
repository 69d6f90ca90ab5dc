-- Each (run_date, channel_id)'s distinct found video ids, sorted and comma-joined.
WITH r AS (
    SELECT DISTINCT response_id, run_date, channel_id, http_status, body FROM search_responses
), ok AS (
    SELECT response_id, run_date, channel_id, CAST(body AS JSON) AS j FROM r
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
), hits AS (
    SELECT run_date, channel_id, json_extract_string(j, '$.items[' || i || '].id.videoId') AS video_id
    FROM ok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
)
SELECT run_date, channel_id, array_to_string(list_sort(list_distinct(list(video_id))), ',') AS video_ids
FROM hits WHERE video_id IS NOT NULL GROUP BY run_date, channel_id
