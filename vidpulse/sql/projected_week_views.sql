-- uses: build_video_stage
-- Day-to-day growth by age over all staged videos, multiplied up from a video's age to its seventh day.
WITH aged AS (
    SELECT *, date_diff('day', CAST(published_at AT TIME ZONE 'UTC' AS DATE), run_date) AS age
    FROM build_video_stage WHERE run_date <= DATE '2024-02-29'
), growth AS (
    SELECT a.age, SUM(b.view_count)::DOUBLE / NULLIF(SUM(a.view_count), 0) AS factor
    FROM aged AS a JOIN aged AS b
      ON b.video_id = a.video_id AND b.run_date = a.run_date + 1 AND b.age = a.age + 1
    WHERE a.age BETWEEN 0 AND 6 AND a.view_count IS NOT NULL AND b.view_count IS NOT NULL
    GROUP BY a.age
)
SELECT video_id, channel_id, title, age::INTEGER AS age_days, view_count,
       view_count * COALESCE((SELECT PRODUCT(COALESCE(factor, 1)) FROM growth AS g WHERE g.age >= aged.age), 1)
           AS projected_views
FROM aged WHERE run_date = DATE '2024-02-29' AND age BETWEEN 0 AND 7
