-- uses: insert_new_snapshots
-- The whole log after appending the new snapshots of 2024-01-03.
SELECT channel_id, channel_name, snapshot_date, subscriber_count, inserted_on, updated_by
FROM subscriber_history
UNION ALL
SELECT channel_id, channel_name, snapshot_date, subscriber_count, inserted_on, updated_by
FROM insert_new_snapshots
