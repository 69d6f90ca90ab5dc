-- Every stored video row as stored.
SELECT * FROM video_history
