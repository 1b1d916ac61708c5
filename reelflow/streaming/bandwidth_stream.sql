WITH ev AS (
  SELECT pb.server_id, pb.play_end, (CASE lower(rtrim(m.resolution)) WHEN '720p' THEN 3 WHEN '1080p' THEN 5 WHEN '4k' THEN 15 ELSE 0 END) AS rate
  FROM (SELECT DISTINCT * FROM playbacks) pb JOIN media_files m ON m.file_id = pb.file_id
  WHERE pb.server_id IN (SELECT server_id FROM cdn_servers)
)

SELECT s.server_id,
       CAST((SELECT count(*) FROM ev WHERE ev.server_id = s.server_id) AS BIGINT) AS started,
       CAST((SELECT count(*) FROM ev WHERE ev.server_id = s.server_id AND play_end IS NOT NULL) AS BIGINT) AS ended,
       CAST((SELECT count(*) FROM ev WHERE ev.server_id = s.server_id AND play_end IS NULL) AS BIGINT) AS open_playbacks,
       CAST(coalesce((SELECT sum(rate) FROM ev WHERE ev.server_id = s.server_id AND play_end IS NULL), 0) AS BIGINT) AS reserved,
       CAST(s.free_bandwidth - coalesce((SELECT sum(rate) FROM ev WHERE ev.server_id = s.server_id AND play_end IS NULL), 0) AS BIGINT) AS free_bandwidth
FROM cdn_servers s
