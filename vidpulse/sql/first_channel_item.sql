-- The first item of each distinct parseable channel response, if any.
WITH r AS (
    SELECT DISTINCT response_id, http_status, body FROM channel_responses
), ok AS (
    SELECT response_id, CAST(body AS JSON) AS j FROM r
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
      AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY'
)
SELECT response_id, json_array_length(j, '$.items') > 0 AS has_item,
       json_extract_string(j, '$.items[0].id') AS item_id,
       json_extract_string(j, '$.items[0].snippet.title') AS title,
       json_extract_string(j, '$.items[0].statistics.subscriberCount') AS subscriber_count_text
FROM ok
