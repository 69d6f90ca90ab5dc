-- uses: search_items
-- A flat video_id when present, else id.videoId; items with neither left out.
SELECT response_id, item_index,
       COALESCE(json_extract_string(it, '$.video_id'), json_extract_string(it, '$.id.videoId')) AS video_id
FROM search_items
WHERE COALESCE(json_extract_string(it, '$.video_id'), json_extract_string(it, '$.id.videoId')) IS NOT NULL
