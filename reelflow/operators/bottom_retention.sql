WITH ret_rows AS (
  SELECT f.film_id, f.title, f.duration_min,
         CASE WHEN pb.play_end IS NULL OR f.duration_min = 0 THEN NULL
              ELSE CAST(date_sub('minute', pb.play_start, pb.play_end) AS DOUBLE) * 0.95 * 100 / f.duration_min END AS retention
  FROM (SELECT DISTINCT * FROM playbacks) pb
  JOIN media_files mf ON mf.file_id = pb.file_id
  JOIN films f ON f.film_id = mf.film_id
),
retention AS (
  SELECT film_id, title, duration_min, avg(retention) AS mean_retention FROM ret_rows GROUP BY film_id, title, duration_min
),
top_retention AS (
  SELECT film_id, title, duration_min, mean_retention,
         CAST(row_number() OVER (ORDER BY mean_retention DESC NULLS LAST, film_id ASC) AS INTEGER) AS position
  FROM retention ORDER BY mean_retention DESC NULLS LAST, film_id ASC LIMIT 20
),
bottom_retention AS (
  SELECT film_id, title, duration_min, mean_retention,
         CAST(row_number() OVER (ORDER BY mean_retention ASC NULLS FIRST, film_id ASC) AS INTEGER) AS position
  FROM retention ORDER BY mean_retention ASC NULLS FIRST, film_id ASC LIMIT 20
)
SELECT * FROM bottom_retention
