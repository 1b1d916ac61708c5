WITH srv AS (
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
hot AS (
  SELECT server_id, file_id, plays, CAST(rk AS INTEGER) AS rank FROM (
    SELECT server_id, file_id, count(*) AS plays,
           row_number() OVER (PARTITION BY server_id ORDER BY count(*) DESC, file_id ASC) AS rk
    FROM (SELECT DISTINCT * FROM playbacks)
    WHERE server_id IN (SELECT server_id FROM classes WHERE role = 'source')
    GROUP BY server_id, file_id
  ) WHERE rk <= 3
),
votes AS (
  SELECT h.server_id AS source_server, h.file_id, n.server_id AS dest, count(*) AS votes
  FROM hot h
  JOIN (SELECT DISTINCT * FROM playbacks) pb ON pb.server_id = h.server_id AND pb.file_id = h.file_id
  JOIN (SELECT DISTINCT * FROM sessions) ss ON ss.session_start = pb.session_start AND ss.device_id = pb.device_id
  JOIN countries c ON c.lon = ss.lon AND c.lat = ss.lat
  JOIN nearest n ON n.country_code = c.country_code
  GROUP BY 1, 2, 3
),
winners AS (
  SELECT source_server, file_id, dest, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY source_server, file_id ORDER BY votes DESC, dest ASC) AS rn FROM votes
  ) WHERE rn = 1
),
demand_moves AS (
  SELECT w.source_server, w.file_id, w.dest AS dest_server, CAST(w.votes AS BIGINT) AS votes
  FROM winners w JOIN classes c ON c.server_id = w.dest WHERE c.role = 'destination'
)
SELECT * FROM demand_moves
