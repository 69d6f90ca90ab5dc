-- Daily figures of each tracked channel from 2023-11-15 to 2024-01-03, against the day before.
WITH subscribers AS (
    SELECT channel_id, snapshot_date AS day, MAX(subscriber_count) AS n
    FROM subscriber_history GROUP BY ALL
), views AS (
    SELECT channel_id, day, SUM(best)::BIGINT AS n
    FROM (SELECT channel_id, channel_name, ranking_date AS day, MAX(total_views) AS best
          FROM channel_ranking GROUP BY ALL)
    GROUP BY ALL
), tracked AS (
    SELECT DISTINCT d.day::DATE AS day, w.channel_id
    FROM generate_series(DATE '2023-11-15', DATE '2024-01-03', INTERVAL 1 DAY) AS d(day)
    JOIN channel_watchlist AS w ON w.added_on <= d.day AND COALESCE(w.removed_on > d.day, TRUE)
)
SELECT t.day, t.channel_id, d.channel_name, s.n AS subscriber_count, s.n - sb.n AS subscriber_change,
       v.n AS window_views, v.n - vb.n AS views_change
FROM tracked AS t
LEFT JOIN channel_directory AS d ON d.channel_id = t.channel_id
LEFT JOIN subscribers AS s ON s.channel_id = t.channel_id AND s.day = t.day
LEFT JOIN subscribers AS sb ON sb.channel_id = t.channel_id AND sb.day = t.day - 1
LEFT JOIN views AS v ON v.channel_id = t.channel_id AND v.day = t.day
LEFT JOIN views AS vb ON vb.channel_id = t.channel_id AND vb.day = t.day - 1
