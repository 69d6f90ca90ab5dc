-- Distinct (run_date, channel_id) requests whose channel the watchlist tracks that day.
SELECT DISTINCT r.run_date, r.channel_id
FROM channel_responses r
WHERE EXISTS (
    SELECT 1 FROM channel_watchlist w
    WHERE w.channel_id = r.channel_id AND w.added_on <= r.run_date
      AND (w.removed_on IS NULL OR w.removed_on > r.run_date))
