-- uses: read_video_search, read_video_statistics
-- Every pairing of a hit and a statistics item with the same day, channel and video id.
SELECT h.run_date, h.channel_id, h.video_id,
       h.response_id AS search_response_id, h.item_index AS search_item_index,
       s.response_id AS stats_response_id, s.item_index AS stats_item_index,
       h.title, s.view_count, s.duration_seconds
FROM read_video_search h
JOIN read_video_statistics s
  ON s.run_date = h.run_date AND s.channel_id = h.channel_id AND s.video_id = h.video_id
