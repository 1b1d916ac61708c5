WITH pb AS (SELECT DISTINCT * FROM playbacks),
ss AS (SELECT DISTINCT * FROM sessions),
facts AS (
  SELECT pb.play_start, pb.session_start, pb.device_id, pb.play_end, pb.file_id, pb.server_id,
         ss.user_id, ss.lon, ss.lat, mf.film_id, mf.container_id
  FROM pb
  JOIN ss ON pb.session_start = ss.session_start AND pb.device_id = ss.device_id
  JOIN media_files mf ON mf.file_id = pb.file_id
),
wk AS (SELECT * FROM facts WHERE CAST(floor((dayofyear(session_start) + 7 - (dayofweek(session_start) + 1)) / 7) AS INTEGER) = 1),
cc_plays AS (
  SELECT c.country_code, wk.film_id, count(*) AS plays
  FROM wk JOIN countries c ON c.lon = wk.lon AND c.lat = wk.lat
  GROUP BY c.country_code, wk.film_id
),
chart_country AS (
  SELECT country_code, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY plays DESC, film_id ASC) AS position FROM cc_plays
  ) WHERE position <= 10
)
SELECT * FROM chart_country
