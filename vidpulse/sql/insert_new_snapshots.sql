-- uses: build_subscriber_stage
-- Snapshots of 2024-01-03 whose channel and day are not logged yet, stamped.
SELECT s.channel_id, s.channel_name, s.snapshot_date, s.subscriber_count,
       DATE '2024-01-03' AS inserted_on, 'daily_channel_etl' AS updated_by
FROM build_subscriber_stage s
WHERE s.snapshot_date = DATE '2024-01-03'
  AND NOT EXISTS (SELECT 1 FROM subscriber_history h
                  WHERE h.channel_id = s.channel_id AND h.snapshot_date = s.snapshot_date)
