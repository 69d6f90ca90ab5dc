-- Each run date's run instant (06:00 UTC), extraction cutoff text (seven times 24
-- hours earlier) and window start (midnight UTC seven days before the date).
WITH d AS (SELECT DISTINCT run_date FROM search_responses)
SELECT run_date,
       CAST(CAST(run_date AS TIMESTAMP) + INTERVAL 6 HOUR AS TIMESTAMPTZ) AS run_ts,
       strftime(CAST(run_date AS TIMESTAMP) + INTERVAL 6 HOUR - INTERVAL 7 DAY, '%Y-%m-%dT%H:%M:%SZ')
           AS extraction_cutoff,
       CAST(CAST(run_date AS TIMESTAMP) - INTERVAL 7 DAY AS TIMESTAMPTZ) AS window_start
FROM d
