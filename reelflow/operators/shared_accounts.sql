WITH located AS (
  SELECT row_number() OVER () AS id, s.user_id, s.session_start AS a, coalesce(s.session_end, s.session_start) AS b, c.country_code, c.lon, c.lat
  FROM (SELECT DISTINCT * FROM sessions) s JOIN countries c ON c.lon = s.lon AND c.lat = s.lat
),
clash AS (
  SELECT x.user_id, x.country_code AS one, y.country_code AS two, greatest(x.a, y.a) AS moment,
         2 * 6370.986 * asin(least(1.0, sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2) + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) AS km
  FROM located x JOIN located y
    ON x.user_id = y.user_id AND x.id < y.id AND x.country_code <> y.country_code AND x.a <= x.b AND y.a <= y.b AND x.a <= y.b AND y.a <= x.b
)
SELECT user_id, count(*) AS clashes,
       (SELECT count(DISTINCT c) FROM (SELECT one AS c FROM clash k WHERE k.user_id = clash.user_id UNION ALL SELECT two FROM clash k WHERE k.user_id = clash.user_id)) AS countries,
       max(km) AS km, min(moment) AS first_at
FROM clash GROUP BY user_id
