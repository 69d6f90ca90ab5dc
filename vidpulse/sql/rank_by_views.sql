-- Rank of each channel's total views over the window of 2024-01-03, most first,
-- NULL totals ahead of every number.
WITH totals AS (
    SELECT channel_id, channel_name, CAST(SUM(view_count) AS BIGINT) AS total_views
    FROM video_history
    WHERE published_at >= TIMESTAMPTZ '2023-12-27 00:00:00+00'
    GROUP BY channel_id, channel_name
)
SELECT channel_id, channel_name, total_views,
       CAST(RANK() OVER (ORDER BY total_views DESC NULLS FIRST) AS BIGINT) AS rank_by_views
FROM totals
