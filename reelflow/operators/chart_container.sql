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
ct_plays AS (
  SELECT film_id, container_id, count(*) AS plays FROM wk
  WHERE film_id IN (SELECT film_id FROM films)
  GROUP BY film_id, container_id
),
chart_container AS (
  SELECT film_id, container_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY plays DESC, container_id ASC) AS position FROM ct_plays
  ) WHERE position <= 10
)
SELECT * FROM chart_container
