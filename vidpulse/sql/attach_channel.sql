-- uses: read_video_search, build_subscriber_stage
-- Hits with the channel name of the same day's subscriber snapshot.
SELECT h.response_id, h.item_index, h.run_date, h.channel_id, c.channel_name, h.video_id
FROM read_video_search h
JOIN build_subscriber_stage c ON c.snapshot_date = h.run_date AND c.channel_id = h.channel_id
