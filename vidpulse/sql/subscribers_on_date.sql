-- The subscriber log's rows for exactly 2024-01-03.
SELECT channel_id, snapshot_date, subscriber_count FROM subscriber_history
WHERE snapshot_date = DATE '2024-01-03'
