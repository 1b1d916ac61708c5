WITH pb AS (SELECT DISTINCT * FROM playbacks),
ss AS (SELECT DISTINCT * FROM sessions),
facts AS (
  SELECT pb.play_start, pb.session_start, pb.device_id, pb.play_end, pb.file_id, pb.server_id,
         ss.user_id, ss.lon, ss.lat, mf.film_id, mf.container_id
  FROM pb
  JOIN ss ON pb.session_start = ss.session_start AND pb.device_id = ss.device_id
  JOIN media_files mf ON mf.file_id = pb.file_id
),
srv AS (
  SELECT s.server_id, s.total_bandwidth, s.free_bandwidth, c.country_code AS server_country, c.lon AS s_lon, c.lat AS s_lat
  FROM cdn_servers s JOIN countries c ON c.country_code = s.country_code
),
dist AS (
  SELECT c.country_code, srv.server_id, srv.total_bandwidth, srv.free_bandwidth,
         2 * 6370.986 * asin(least(1.0, sqrt(pow(sin(radians(srv.s_lat - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(srv.s_lat)) * pow(sin(radians(srv.s_lon - c.lon) / 2), 2)))) AS km
  FROM countries c, srv
),
nearest AS (
  SELECT country_code, server_id, km,
         row_number() OVER (PARTITION BY country_code ORDER BY server_id) = 1 AS picked
  FROM dist d
  WHERE km = (SELECT min(km) FROM dist d2 WHERE d2.country_code = d.country_code)
),
hourly AS (
  SELECT pb.server_id, CAST(dayofweek(pb.play_start) + 1 AS INTEGER) AS weekday, CAST(hour(pb.play_start) AS INTEGER) AS hour,
         count(*) AS playbacks, CAST(sum((CASE lower(rtrim(m.resolution)) WHEN '720p' THEN 3 WHEN '1080p' THEN 5 WHEN '4k' THEN 15 ELSE 0 END)) AS BIGINT) AS load
  FROM (SELECT DISTINCT * FROM playbacks) pb
  JOIN media_files m ON m.file_id = pb.file_id
  WHERE CAST(floor((dayofyear(pb.play_start) + 7 - (dayofweek(pb.play_start) + 1)) / 7) AS INTEGER) = 1 AND pb.server_id IN (SELECT server_id FROM cdn_servers)
  GROUP BY 1, 2, 3
),
classes AS (
  SELECT server_id, mean_load, CAST(rk AS INTEGER) AS rank, CASE WHEN rk <= 5 THEN 'source' ELSE 'destination' END AS role
  FROM (
    SELECT s.server_id, coalesce((SELECT avg(load) FROM hourly h WHERE h.server_id = s.server_id), 0.0) AS mean_load,
           row_number() OVER (ORDER BY coalesce((SELECT avg(load) FROM hourly h WHERE h.server_id = s.server_id), 0.0) DESC, s.server_id ASC) AS rk
    FROM cdn_servers s
  )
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
),
chart_moves AS (
  SELECT DISTINCT x.source_server, x.file_id, n.server_id AS dest_server, cc.country_code
  FROM (SELECT file_id, film_id, unnest(cached_on) AS source_server FROM media_files) x
  JOIN classes cl ON cl.server_id = x.source_server AND cl.role = 'source'
  JOIN chart_country cc ON cc.film_id = x.film_id
  JOIN nearest n ON n.country_code = cc.country_code AND n.picked
)
SELECT * FROM chart_moves
