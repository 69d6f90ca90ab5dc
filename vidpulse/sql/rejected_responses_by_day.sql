-- uses: check_required_fields
-- Rejected distinct responses and items per run date, endpoint and reason.
WITH dates AS (
    SELECT DISTINCT 'channels' AS endpoint, response_id, run_date FROM channel_responses
    UNION ALL
    SELECT DISTINCT 'search', response_id, run_date FROM search_responses
    UNION ALL
    SELECT DISTINCT 'statistics', response_id, run_date FROM statistics_responses
)
SELECT d.run_date, r.endpoint, r.reason,
       CAST(COUNT(*) FILTER (WHERE r.item_index IS NULL) AS BIGINT) AS rejected_responses,
       CAST(COUNT(*) FILTER (WHERE r.item_index IS NOT NULL) AS BIGINT) AS rejected_items
FROM check_required_fields r
JOIN dates d ON d.endpoint = r.endpoint AND d.response_id = r.response_id
GROUP BY d.run_date, r.endpoint, r.reason
