-- uses: upsert_videos, build_subscriber_stage
-- What every channel name had on the days that the ranking statements look at.
-- run: 'stored' reads the stored tables, 'loaded' what the run of 2024-01-04 leaves.
SELECT run, day AS ranking_date, v.channel_id, v.channel_name,
       v.total_views, v.total_likes, v.total_comments, v.total_videos,
       COALESCE(n.subscriber_count, 0) AS subscriber_count,
       ROW_NUMBER() OVER (ORDER BY run, day, v.channel_id, v.channel_name, n.subscriber_count) AS line
FROM (
    SELECT d.run, d.day, c.channel_id, c.channel_name, SUM(c.view_count)::BIGINT AS total_views,
           SUM(c.like_count)::BIGINT AS total_likes, SUM(c.comment_count)::BIGINT AS total_comments,
           COUNT(*) AS total_videos
    FROM (VALUES ('stored', DATE '2024-01-02'), ('stored', DATE '2024-01-03'),
                 ('loaded', DATE '2024-01-04')) AS d(run, day)
    JOIN (SELECT 'stored' AS run, * FROM video_history
          UNION ALL BY NAME SELECT 'loaded' AS run, * FROM upsert_videos) AS c
      ON c.run = d.run AND c.published_at >= (d.day - 7)::TIMESTAMPTZ
    GROUP BY ALL
) AS v
LEFT JOIN (
    SELECT channel_id, snapshot_date, subscriber_count FROM subscriber_history
    UNION ALL
    -- of the loaded day, only channels that the log did not have yet
    SELECT channel_id, snapshot_date, subscriber_count FROM build_subscriber_stage
    WHERE snapshot_date = DATE '2024-01-04' AND channel_id NOT IN (
        SELECT channel_id FROM subscriber_history WHERE snapshot_date = DATE '2024-01-04')
) AS n ON n.channel_id = v.channel_id AND n.snapshot_date = v.day
