-- uses: statistics_items
-- Counter texts of items with a duration and a statistics object; an absent or
-- null counter becomes '0', any other text is kept as landed.
SELECT response_id, item_index, json_extract_string(it, '$.id') AS video_id,
       COALESCE(json_extract_string(it, '$.statistics.viewCount'), '0') AS view_count,
       COALESCE(json_extract_string(it, '$.statistics.likeCount'), '0') AS like_count,
       COALESCE(json_extract_string(it, '$.statistics.commentCount'), '0') AS comment_count
FROM statistics_items
WHERE json_extract_string(it, '$.contentDetails.duration') IS NOT NULL
  AND json_type(it, '$.statistics') = 'OBJECT'
