-- uses: build_video_stage
-- The five newest staged videos of each channel and run date (ties by video id).
SELECT run_date, channel_id, CAST(position AS INTEGER) AS position, video_id, published_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, channel_id
                                 ORDER BY published_at DESC, video_id ASC) AS position
    FROM build_video_stage
) WHERE position <= 5
