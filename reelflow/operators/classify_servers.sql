WITH hourly AS (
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
)
SELECT * FROM classes
