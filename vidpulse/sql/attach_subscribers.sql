-- Channel totals of 2024-01-03 with that day's logged subscriber count, 0 without one.
WITH totals AS (
    SELECT channel_id, channel_name,
           CAST(SUM(view_count) AS BIGINT) AS total_views, CAST(SUM(like_count) AS BIGINT) AS total_likes,
           CAST(SUM(comment_count) AS BIGINT) AS total_comments,
           CAST(COUNT(video_id) AS BIGINT) AS total_videos
    FROM video_history
    WHERE published_at >= TIMESTAMPTZ '2023-12-27 00:00:00+00'
    GROUP BY channel_id, channel_name
)
SELECT DATE '2024-01-03' AS ranking_date, t.channel_id, t.channel_name, t.total_views, t.total_likes,
       t.total_comments, t.total_videos, CAST(COALESCE(s.subscriber_count, 0) AS BIGINT) AS subscriber_count
FROM totals t
LEFT JOIN subscriber_history s ON s.channel_id = t.channel_id AND s.snapshot_date = DATE '2024-01-03'
