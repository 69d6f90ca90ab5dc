-- uses: build_subscriber_stage
-- Days on which a channel's name differs from that of its last day with a name start a period.
WITH logged AS (
    SELECT channel_id, snapshot_date AS day, MAX(channel_name) AS channel_name FROM subscriber_history GROUP BY ALL
), named AS (
    SELECT * FROM logged
    UNION ALL
    SELECT channel_id, snapshot_date, channel_name FROM build_subscriber_stage AS s
    WHERE NOT EXISTS (SELECT 1 FROM logged AS l WHERE l.channel_id = s.channel_id AND l.day = s.snapshot_date)
), starts AS (
    SELECT * FROM named
    QUALIFY LAG(channel_name) OVER (PARTITION BY channel_id ORDER BY day) IS DISTINCT FROM channel_name
)
SELECT channel_id, day AS valid_from, channel_name,
       LEAD(day) OVER (PARTITION BY channel_id ORDER BY day) - 1 AS valid_to
FROM starts
