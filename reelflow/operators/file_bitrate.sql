SELECT file_id, resolution,
       CAST(CASE lower(rtrim(resolution)) WHEN '720p' THEN 3 WHEN '1080p' THEN 5 WHEN '4k' THEN 15 ELSE 0 END AS BIGINT) AS bitrate
FROM media_files
