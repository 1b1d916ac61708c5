WITH ss AS (SELECT DISTINCT * FROM sessions)
SELECT ss.session_start, ss.device_id, ss.user_id, ss.session_end, c.country_code
FROM ss JOIN countries c ON c.lon = ss.lon AND c.lat = ss.lat
