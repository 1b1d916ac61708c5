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
month_sessions AS (
  SELECT ss.user_id, c.country_code, count(*) AS sessions
  FROM (SELECT DISTINCT * FROM sessions) ss JOIN countries c ON c.lon = ss.lon AND c.lat = ss.lat
  WHERE month(ss.session_start) = 12
  GROUP BY 1, 2
),
cache_target AS (
  SELECT t.user_id, t.country_code, t.sessions, n.server_id,
         t.country_code IN (SELECT country_code FROM cdn_servers) AS hosts_server
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sessions ASC, country_code ASC) AS rn FROM month_sessions
  ) t LEFT JOIN nearest n ON n.country_code = t.country_code AND n.picked
  WHERE t.rn = 1
)
SELECT * FROM cache_target
