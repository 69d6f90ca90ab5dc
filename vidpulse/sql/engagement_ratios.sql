-- uses: coerce_counters
-- Likes and comments per view, unrounded; NULL for a NULL operand or zero views.
SELECT response_id, item_index, video_id,
       CASE WHEN view_count <> 0 THEN CAST(like_count AS DOUBLE) / view_count END AS likes_per_view,
       CASE WHEN view_count <> 0 THEN CAST(comment_count AS DOUBLE) / view_count END AS comments_per_view
FROM coerce_counters
