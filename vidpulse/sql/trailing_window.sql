-- Stored videos published at or after 2023-12-27 00:00 UTC, no upper bound.
SELECT * FROM video_history WHERE published_at >= TIMESTAMPTZ '2023-12-27 00:00:00+00'
