-- uses: build_video_stage
-- Every stored row once; a row whose id matches a stage row of 2024-01-04
-- published since 2023-12-28 00:00 UTC takes its five metrics (NULL included),
-- the run date and the job name.
WITH fresh AS (
    SELECT * FROM build_video_stage
    WHERE run_date = DATE '2024-01-04' AND published_at >= TIMESTAMPTZ '2023-12-28 00:00:00+00'
)
SELECT v.video_id, v.channel_id, v.channel_name, v.title, v.published_at, v.video_type,
       CASE WHEN f.video_id IS NOT NULL THEN f.view_count ELSE v.view_count END AS view_count,
       CASE WHEN f.video_id IS NOT NULL THEN f.like_count ELSE v.like_count END AS like_count,
       CASE WHEN f.video_id IS NOT NULL THEN f.comment_count ELSE v.comment_count END AS comment_count,
       v.duration_seconds, v.is_short,
       CASE WHEN f.video_id IS NOT NULL THEN f.likes_per_view ELSE v.likes_per_view END AS likes_per_view,
       CASE WHEN f.video_id IS NOT NULL THEN f.comments_per_view ELSE v.comments_per_view END AS comments_per_view,
       CASE WHEN f.video_id IS NOT NULL THEN DATE '2024-01-04' ELSE v.updated_on END AS updated_on,
       v.inserted_on,
       CASE WHEN f.video_id IS NOT NULL THEN 'daily_channel_etl' ELSE v.updated_by END AS updated_by
FROM video_history v LEFT JOIN fresh f ON f.video_id = v.video_id
