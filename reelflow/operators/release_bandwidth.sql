WITH ended AS (
  SELECT pb.server_id, coalesce((CASE lower(rtrim(m.resolution)) WHEN '720p' THEN 3 WHEN '1080p' THEN 5 WHEN '4k' THEN 15 ELSE 0 END), 0) AS rate
  FROM (SELECT DISTINCT * FROM playbacks) pb LEFT JOIN media_files m ON m.file_id = pb.file_id
  WHERE pb.play_end IS NOT NULL AND pb.server_id IS NOT NULL
)

SELECT s.server_id,
       CAST((SELECT count(*) FROM ended e WHERE e.server_id = s.server_id) AS BIGINT) AS ended,
       CAST(coalesce((SELECT sum(rate) FROM ended e WHERE e.server_id = s.server_id), 0) AS BIGINT) AS released,
       CAST(s.free_bandwidth + coalesce((SELECT sum(rate) FROM ended e WHERE e.server_id = s.server_id), 0) AS BIGINT) AS free_bandwidth
FROM cdn_servers s
