WITH pb AS (SELECT DISTINCT * FROM playbacks),
ss AS (SELECT DISTINCT * FROM sessions),
facts AS (
  SELECT pb.play_start, pb.session_start, pb.device_id, pb.play_end, pb.file_id, pb.server_id,
         ss.user_id, ss.lon, ss.lat, mf.film_id, mf.container_id
  FROM pb
  JOIN ss ON pb.session_start = ss.session_start AND pb.device_id = ss.device_id
  JOIN media_files mf ON mf.file_id = pb.file_id
)
SELECT * FROM facts
