-- uses: duration_seconds
-- Valid durations with the short flag: strictly under sixty seconds.
SELECT response_id, item_index, video_id, duration_seconds, duration_seconds < 60 AS is_short
FROM duration_seconds WHERE duration_seconds IS NOT NULL
