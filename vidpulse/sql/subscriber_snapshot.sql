-- uses: read_channels
-- Every usable channel response's channel, stamped with its run date.
SELECT response_id, channel_name, channel_id, run_date AS snapshot_date, subscriber_count
FROM read_channels
