-- uses: build_video_stage, build_subscriber_stage, recent_videos, statistics_items
-- Found videos that no staged row has, with the first reason that applies.
WITH pages AS (
    SELECT DISTINCT response_id, run_date, channel_id FROM search_responses
), found AS (
    SELECT DISTINCT p.run_date, p.channel_id, r.video_id
    FROM recent_videos AS r JOIN pages AS p USING (response_id)
    JOIN channel_watchlist AS w ON w.channel_id = p.channel_id AND w.added_on <= p.run_date
     AND COALESCE(w.removed_on > p.run_date, TRUE)
), lost AS (
    SELECT * FROM found AS f WHERE NOT EXISTS (
        SELECT 1 FROM build_video_stage AS s WHERE s.run_date = f.run_date AND s.video_id = f.video_id)
), asked AS (
    SELECT DISTINCT run_date, channel_id, response_id, unnest(string_split(requested_ids, ',')) AS video_id,
           http_status = 200 AND body IS NOT NULL AND json_valid(body)
               AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END, '$.items') = 'ARRAY', FALSE) AS usable
    FROM statistics_responses
), requests AS (
    SELECT run_date, channel_id, video_id, BOOL_OR(usable) AS usable FROM asked GROUP BY ALL
), returned AS (
    SELECT run_date, channel_id, json_extract_string(it, '$.id') AS video_id,
           BOOL_OR(json_extract_string(it, '$.contentDetails.duration') IS NOT NULL) AS timed
    FROM statistics_items GROUP BY ALL
)
SELECT l.run_date, l.channel_id, l.video_id,
       CASE WHEN c.channel_id IS NULL THEN 'no_channel'
            WHEN q.video_id IS NULL THEN 'not_requested'
            WHEN NOT q.usable THEN 'no_answer'
            WHEN a.video_id IS NULL THEN 'not_returned'
            WHEN NOT a.timed THEN 'no_duration'
            ELSE 'rejected_item' END AS reason
FROM lost AS l
LEFT JOIN build_subscriber_stage AS c ON c.snapshot_date = l.run_date AND c.channel_id = l.channel_id
LEFT JOIN requests AS q ON q.run_date = l.run_date AND q.channel_id = l.channel_id AND q.video_id = l.video_id
LEFT JOIN returned AS a ON a.run_date = l.run_date AND a.channel_id = l.channel_id AND a.video_id = l.video_id
