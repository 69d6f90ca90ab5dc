-- One snapshot per tracked channel and run date from usable channel responses; a
-- hidden count is 0, other non-integer text rejects the response; among several
-- usable responses the highest count, then latest request, then greatest id wins.
WITH r AS (
    SELECT DISTINCT response_id, run_date, requested_at, channel_id, http_status, body
    FROM channel_responses
), p AS (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM r WHERE http_status = 200
), ok AS (
    SELECT *, json_extract(j, '$.items[0]') AS it FROM p
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'
), ch AS (
    SELECT response_id, run_date, requested_at,
           json_extract_string(it, '$.id') AS channel_id,
           json_extract_string(it, '$.snippet.title') AS channel_name,
           json_extract_string(it, '$.statistics.subscriberCount') AS sub_text
    FROM ok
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
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id, run_date
                                 ORDER BY subscriber_count DESC, requested_at DESC, response_id DESC) AS rn
    FROM tracked
)
SELECT channel_name, channel_id, run_date AS snapshot_date, subscriber_count
FROM ordered WHERE rn = 1
