-- uses: check_required_fields, build_video_stage
-- A faulty response of a tracked channel fails its date, unless the same request was answered well.
WITH landed AS (
    SELECT DISTINCT 'channels' AS endpoint, response_id, run_date, channel_id, NULL AS detail
    FROM channel_responses
    UNION ALL SELECT DISTINCT 'search', response_id, run_date, channel_id, page_token FROM search_responses
    UNION ALL SELECT DISTINCT 'statistics', response_id, run_date, channel_id, requested_ids
    FROM statistics_responses
), judged AS (
    SELECT l.*, EXISTS (SELECT 1 FROM check_required_fields AS f
                        WHERE f.endpoint = l.endpoint AND f.response_id = l.response_id) AS faulty,
           l.endpoint = 'search' AND EXISTS (
               SELECT 1 FROM check_required_fields AS f
               WHERE f.endpoint = 'search' AND f.response_id = l.response_id
                 AND f.reason <> 'http_error') AS final
    FROM landed AS l
), lasting AS (
    SELECT j.run_date, COUNT(*) AS n
    FROM judged AS j
    WHERE j.faulty
      AND EXISTS (SELECT 1 FROM channel_watchlist AS w
                  WHERE w.channel_id = j.channel_id AND w.added_on <= j.run_date
                    AND COALESCE(w.removed_on > j.run_date, TRUE))
      AND (j.final OR NOT EXISTS (
          SELECT 1 FROM judged AS o
          WHERE NOT o.faulty AND o.endpoint = j.endpoint AND o.run_date = j.run_date
            AND o.channel_id = j.channel_id AND o.detail IS NOT DISTINCT FROM j.detail))
    GROUP BY j.run_date
)
SELECT r.run_date, CASE WHEN n > 0 THEN 'failed' ELSE 'completed' END AS status,
       COALESCE(n, 0) AS failed_responses,
       CASE WHEN n > 0 THEN 0
            ELSE (SELECT COUNT(*) FROM build_video_stage AS s WHERE s.run_date = r.run_date) END AS staged_videos
FROM (SELECT DISTINCT run_date FROM landed) AS r LEFT JOIN lasting USING (run_date)
