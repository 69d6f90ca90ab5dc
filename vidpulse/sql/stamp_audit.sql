-- uses: build_video_stage
-- The stage rows of 2024-01-04 in the stored table's columns, stamped with the
-- run date and the job name.
SELECT video_id, channel_id, channel_name, title, published_at, video_type,
       view_count, like_count, comment_count, duration_seconds, is_short,
       likes_per_view, comments_per_view,
       DATE '2024-01-04' AS updated_on, DATE '2024-01-04' AS inserted_on,
       'daily_channel_etl' AS updated_by
FROM build_video_stage WHERE run_date = DATE '2024-01-04'
