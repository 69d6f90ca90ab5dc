-- Per channel id and name: sums and video count over videos published since
-- 2023-12-27 00:00 UTC (the window of 2024-01-03).
SELECT DATE '2024-01-03' AS ranking_date, channel_id, channel_name,
       CAST(SUM(view_count) AS BIGINT) AS total_views, CAST(SUM(like_count) AS BIGINT) AS total_likes,
       CAST(SUM(comment_count) AS BIGINT) AS total_comments,
       CAST(COUNT(video_id) AS BIGINT) AS total_videos
FROM video_history
WHERE published_at >= TIMESTAMPTZ '2023-12-27 00:00:00+00'
GROUP BY channel_id, channel_name
