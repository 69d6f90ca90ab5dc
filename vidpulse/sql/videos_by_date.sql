-- uses: build_video_stage
-- The stage rows of 2024-01-04 grouped by UTC publish day, newest first, then by
-- video id.
SELECT strftime(published_at, '%Y-%m-%d') AS publish_day,
       list(struct_pack(video_id := video_id, title := title, published_at := published_at,
                        video_type := video_type)
            ORDER BY published_at DESC, video_id ASC) AS videos
FROM build_video_stage
WHERE run_date = DATE '2024-01-04'
GROUP BY 1
