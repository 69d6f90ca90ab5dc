-- uses: statistics_items
-- Statistics items carrying a duration, whatever its text.
SELECT response_id, item_index, json_extract_string(it, '$.id') AS video_id,
       json_extract_string(it, '$.contentDetails.duration') AS duration
FROM statistics_items
WHERE json_extract_string(it, '$.contentDetails.duration') IS NOT NULL
