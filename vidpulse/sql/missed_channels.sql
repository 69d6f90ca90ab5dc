-- uses: build_subscriber_stage
-- Tracked channels of each run date that the subscriber stage doesn't hold.
SELECT r.run_date, w.channel_id, ANY_VALUE(d.channel_name) AS channel_name,
       (SELECT COUNT(DISTINCT response_id) FROM channel_responses AS c
        WHERE c.run_date = r.run_date AND c.channel_id = w.channel_id) AS responses
FROM (SELECT DISTINCT run_date FROM channel_responses) AS r
JOIN channel_watchlist AS w
  ON w.added_on <= r.run_date AND COALESCE(w.removed_on > r.run_date, TRUE)
LEFT JOIN channel_directory AS d ON d.channel_id = w.channel_id
WHERE NOT EXISTS (SELECT 1 FROM build_subscriber_stage AS s
                  WHERE s.snapshot_date = r.run_date AND s.channel_id = w.channel_id)
GROUP BY r.run_date, w.channel_id
