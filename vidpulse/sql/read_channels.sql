-- One row per distinct usable channel response: status 200, a JSON object body with
-- an items array whose first item has id, snippet.title and a statistics object.
WITH r AS (
    SELECT DISTINCT response_id, run_date, channel_id, http_status, body FROM channel_responses
), p AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM r WHERE http_status = 200
), ok AS (
    SELECT *, json_extract(j, '$.items[0]') AS it FROM p
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'
)
SELECT response_id, run_date, channel_id AS requested_channel_id,
       json_extract_string(it, '$.id') AS channel_id,
       json_extract_string(it, '$.snippet.title') AS channel_name,
       COALESCE(json_extract_string(it, '$.statistics.subscriberCount'), '0') AS subscriber_count
FROM ok
WHERE it IS NOT NULL AND json_extract_string(it, '$.id') IS NOT NULL
  AND json_extract_string(it, '$.snippet.title') IS NOT NULL
  AND json_type(it, '$.statistics') = 'OBJECT'
