-- uses: stamp_audit
-- Stamped stage rows of 2024-01-04 whose video id is not stored, whatever their age.
SELECT * FROM stamp_audit s
WHERE NOT EXISTS (SELECT 1 FROM video_history v WHERE v.video_id = s.video_id)
