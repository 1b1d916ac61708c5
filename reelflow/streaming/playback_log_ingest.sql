SELECT DISTINCT p.* FROM playbacks p
WHERE (p.play_end IS NULL OR p.play_start <= p.play_end)
  AND EXISTS (SELECT 1 FROM sessions s WHERE s.session_start = p.session_start AND s.device_id = p.device_id)
  AND p.file_id IN (SELECT file_id FROM media_files)
