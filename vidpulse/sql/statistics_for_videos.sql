-- uses: read_video_statistics, read_video_search
-- Statistics rows of videos that the same day's search of the same channel found;
-- a filter, so a video hit twice is not repeated.
SELECT s.response_id, s.item_index, s.run_date, s.channel_id, s.video_id
FROM read_video_statistics s
WHERE EXISTS (SELECT 1 FROM read_video_search h
              WHERE h.run_date = s.run_date AND h.channel_id = s.channel_id AND h.video_id = s.video_id)
