-- Every item of each distinct usable search page (status 200, a JSON object body
-- with an items array), with its 0-based position.
WITH r AS (
    SELECT DISTINCT response_id, run_date, channel_id, published_after, http_status, body
    FROM search_responses
), ok AS (
    SELECT response_id, run_date, channel_id, published_after, CAST(body AS JSON) AS j FROM r
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
)
SELECT response_id, run_date, channel_id, published_after, CAST(i AS INTEGER) AS item_index,
       json_extract(j, '$.items[' || i || ']') AS it
FROM ok, range(CAST(json_array_length(j, '$.items') AS BIGINT)) AS t(i)
