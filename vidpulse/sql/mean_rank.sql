-- uses: daily_ranking
-- The mean of each ranking row's four ranks for 2024-01-03.
SELECT channel_id, channel_name, subscriber_count,
       CAST(rank_by_views + rank_by_likes + rank_by_comments + rank_by_subscribers AS DOUBLE) / 4
           AS mean_rank
FROM daily_ranking
