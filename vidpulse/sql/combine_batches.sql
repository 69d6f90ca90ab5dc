-- Every landed copy of every usable search page, one row per video hit.
WITH ok AS (
    SELECT response_id, run_date, channel_id, CAST(body AS JSON) AS j FROM search_responses
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
), hits AS (
    SELECT response_id, run_date, channel_id, json_extract_string(j, '$.items[' || i || '].id.videoId') AS video_id
    FROM ok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
)
SELECT * FROM hits WHERE video_id IS NOT NULL
