-- Rank of each channel's subscriber count on 2024-01-03 (0 without a snapshot),
-- over the channels with a video in that day's window; one row per matching log row.
WITH totals AS (
    SELECT DISTINCT channel_id, channel_name FROM video_history
    WHERE published_at >= TIMESTAMPTZ '2023-12-27 00:00:00+00'
), detail AS (
    SELECT t.channel_id, t.channel_name, CAST(COALESCE(s.subscriber_count, 0) AS BIGINT) AS subscriber_count
    FROM totals t
    LEFT JOIN subscriber_history s ON s.channel_id = t.channel_id AND s.snapshot_date = DATE '2024-01-03'
)
SELECT channel_id, channel_name, subscriber_count,
       CAST(RANK() OVER (ORDER BY subscriber_count DESC) AS BIGINT) AS rank_by_subscribers
FROM detail
