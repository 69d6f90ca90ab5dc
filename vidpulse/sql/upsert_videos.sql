-- uses: refresh_video_metrics, insert_new_videos
-- The whole video table after merging the stage of 2024-01-04: refreshed stored
-- rows plus the new videos.
SELECT * FROM refresh_video_metrics
UNION ALL
SELECT * FROM insert_new_videos
