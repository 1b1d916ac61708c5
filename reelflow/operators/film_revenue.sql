WITH facts AS (
  SELECT ss.user_id, m.film_id, CAST(pb.play_start AS DATE) AS day,
         greatest(0, coalesce(CAST(trunc((epoch_us(pb.play_end) - epoch_us(pb.play_start)) / 60000000) AS BIGINT), 0)) AS minutes
  FROM (SELECT DISTINCT * FROM playbacks) pb
  JOIN (SELECT DISTINCT * FROM sessions) ss ON pb.session_start = ss.session_start AND pb.device_id = ss.device_id
  JOIN media_files m ON m.file_id = pb.file_id
),
paid AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM payments WHERE paid_on <= DATE '2025-12-31')),
watched AS (
  SELECT p.id, f.film_id, sum(f.minutes) AS minutes
  FROM paid p JOIN facts f ON f.user_id = p.user_id AND f.day >= p.paid_on AND f.day < p.paid_on + 30
  GROUP BY p.id, f.film_id HAVING sum(f.minutes) > 0
),
totals AS (SELECT id, sum(minutes) AS total FROM watched GROUP BY id)
SELECT CAST(date_trunc('month', p.paid_on) AS DATE) AS month, w.film_id,
       sum(CASE WHEN t.id IS NULL THEN CAST(p.amount AS DOUBLE) ELSE CAST(p.amount AS DOUBLE) * w.minutes / t.total END) AS revenue,
       count(DISTINCT p.user_id) AS payers
FROM paid p LEFT JOIN totals t ON t.id = p.id LEFT JOIN watched w ON w.id = p.id
GROUP BY ALL
