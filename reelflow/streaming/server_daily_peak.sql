WITH pb AS (
  SELECT p.server_id, p.play_start, p.play_end,
         CASE lower(rtrim(m.resolution)) WHEN '720p' THEN 3 WHEN '1080p' THEN 5 WHEN '4k' THEN 15 ELSE 0 END AS rate
  FROM (SELECT DISTINCT * FROM playbacks) p JOIN media_files m ON m.file_id = p.file_id
  WHERE p.server_id IN (SELECT server_id FROM cdn_servers)
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(play_start AS DATE)), max(CAST(play_start AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM pb
),
reserved AS (SELECT * FROM pb WHERE play_end IS NULL OR play_end > play_start),
changes AS (
  SELECT server_id, play_start AS moment, rate AS change FROM reserved
  UNION ALL SELECT server_id, play_end, -rate FROM reserved WHERE play_end IS NOT NULL
  UNION ALL SELECT server_id, CAST(day AS TIMESTAMP), 0 FROM cdn_servers, days
),
loads AS (
  SELECT server_id, moment, sum(sum(change)) OVER (PARTITION BY server_id ORDER BY moment) AS load FROM changes GROUP BY server_id, moment
),
ranked AS (
  SELECT *, CAST(moment AS DATE) AS day, row_number() OVER (PARTITION BY server_id, CAST(moment AS DATE) ORDER BY load DESC, moment) AS rn FROM loads
)
SELECT server_id, day, CAST(load AS BIGINT) AS peak_reserved, moment AS peak_at
FROM ranked WHERE rn = 1 AND day IN (SELECT day FROM days)
