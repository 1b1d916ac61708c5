SELECT DISTINCT s.* FROM sessions s
WHERE (s.session_end IS NULL OR s.session_start <= s.session_end)
  AND s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180
  AND s.user_id IN (SELECT user_id FROM accounts)
