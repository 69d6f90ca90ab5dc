-- One row per (endpoint, response_id): copy count and whether the response is usable.
WITH landed AS (
    SELECT 'channels' AS endpoint, response_id, run_date, channel_id, http_status, body FROM channel_responses
    UNION ALL
    SELECT 'search', response_id, run_date, channel_id, http_status, body FROM search_responses
    UNION ALL
    SELECT 'statistics', response_id, run_date, channel_id, http_status, body FROM statistics_responses
), classified AS (
    SELECT *, COALESCE(http_status = 200 AND body IS NOT NULL AND json_valid(body)
                       AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'OBJECT'
                       AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON), '$.items') = 'ARRAY',
                       FALSE) AS usable
    FROM landed
)
SELECT endpoint, response_id, ANY_VALUE(run_date) AS run_date, ANY_VALUE(channel_id) AS channel_id,
       ANY_VALUE(http_status) AS http_status, CAST(COUNT(*) AS BIGINT) AS copies, BOOL_OR(usable) AS usable
FROM classified GROUP BY endpoint, response_id
