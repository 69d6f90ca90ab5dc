-- uses: read_video_search
-- The publish time text before its first 'T' (all of it without a 'T').
SELECT response_id, item_index, split_part(published_at, 'T', 1) AS publish_day
FROM read_video_search
