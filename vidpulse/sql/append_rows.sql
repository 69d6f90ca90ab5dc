-- uses: build_subscriber_stage
-- The log after appending every staged snapshot of 2024-01-04, unchecked.
SELECT channel_id, channel_name, snapshot_date, subscriber_count, inserted_on, updated_by
FROM subscriber_history
UNION ALL
SELECT channel_id, channel_name, snapshot_date, subscriber_count,
       DATE '2024-01-04' AS inserted_on, 'daily_channel_etl' AS updated_by
FROM build_subscriber_stage WHERE snapshot_date = DATE '2024-01-04'
