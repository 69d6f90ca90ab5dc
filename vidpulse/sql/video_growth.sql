-- uses: build_video_stage
-- Each staged video against the row of the latest earlier run that staged it.
SELECT s.run_date, s.video_id, s.channel_id, s.title, s.view_count, p.run_date AS previous_run_date,
       s.view_count - p.view_count AS views_gained, s.like_count - p.like_count AS likes_gained,
       s.comment_count - p.comment_count AS comments_gained
FROM build_video_stage AS s
LEFT JOIN build_video_stage AS p ON p.video_id = s.video_id AND p.run_date = (
    SELECT MAX(e.run_date) FROM build_video_stage AS e
    WHERE e.video_id = s.video_id AND e.run_date < s.run_date)
