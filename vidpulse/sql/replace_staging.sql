-- uses: build_video_stage
-- What the staging table holds after the stage of 2024-01-04 replaces it.
SELECT * FROM build_video_stage WHERE run_date = DATE '2024-01-04'
