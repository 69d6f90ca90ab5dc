-- Each video once, by its fullest row, then ratios of sums per channel.
WITH once AS (
    SELECT * FROM video_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY channel_id, video_id ORDER BY view_count DESC NULLS LAST,
                               like_count DESC NULLS LAST, comment_count DESC NULLS LAST) = 1
), named AS (
    SELECT channel_id, channel_name FROM video_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY channel_id
                               ORDER BY published_at DESC, channel_name DESC) = 1
)
SELECT channel_id, ANY_VALUE(channel_name) AS channel_name, COUNT(*) AS videos,
       SUM(view_count)::BIGINT AS total_views,
       SUM(like_count) FILTER (view_count IS NOT NULL)::DOUBLE
           / NULLIF(SUM(view_count) FILTER (like_count IS NOT NULL), 0) AS likes_per_view,
       SUM(comment_count) FILTER (view_count IS NOT NULL)::DOUBLE
           / NULLIF(SUM(view_count) FILTER (comment_count IS NOT NULL), 0) AS comments_per_view
FROM (SELECT o.* EXCLUDE (channel_name), n.channel_name FROM once AS o JOIN named AS n USING (channel_id))
GROUP BY channel_id
