-- uses: channel_engagement
-- Discrete quartiles of each channel's final first-week views, by format.
WITH final AS (
    SELECT channel_id, CASE WHEN video_type <> 'none' THEN video_type WHEN is_short THEN 'short'
                            ELSE 'video' END AS format, video_id, MAX(view_count) AS views
    FROM video_history
    WHERE published_at < TIMESTAMPTZ '2023-12-27 00:00:00+00' AND view_count IS NOT NULL
    GROUP BY ALL
)
SELECT f.channel_id, f.format, ANY_VALUE(e.channel_name) AS channel_name, COUNT(*) AS videos,
       quantile_disc(views, 0.25) AS low_views, quantile_disc(views, 0.5) AS median_views,
       quantile_disc(views, 0.75) AS high_views
FROM final AS f JOIN channel_engagement AS e USING (channel_id)
GROUP BY f.channel_id, f.format
