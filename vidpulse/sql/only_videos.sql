-- uses: search_items
-- Search items with a non-null id.videoId, kept as landed.
SELECT response_id, item_index, json_extract_string(it, '$.id.videoId') AS video_id
FROM search_items
WHERE json_extract_string(it, '$.id.videoId') IS NOT NULL
