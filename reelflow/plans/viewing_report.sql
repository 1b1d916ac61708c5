WITH around AS (SELECT * FROM (SELECT DISTINCT * FROM playbacks) WHERE month(play_start) BETWEEN 12 - 3 AND 12 + 3),
busiest_hour AS (SELECT CAST(hour(play_start) AS INTEGER) AS bucket, count(*) AS plays FROM around GROUP BY 1 ORDER BY plays DESC, bucket ASC LIMIT 1),
quietest_hour AS (SELECT CAST(hour(play_start) AS INTEGER) AS bucket, count(*) AS plays FROM around GROUP BY 1 ORDER BY plays ASC, bucket ASC LIMIT 1),
busiest_weekday AS (SELECT CAST(dayofweek(play_start) + 1 AS INTEGER) AS bucket, count(*) AS plays FROM around GROUP BY 1 ORDER BY plays DESC, bucket ASC LIMIT 1),
quietest_weekday AS (SELECT CAST(dayofweek(play_start) + 1 AS INTEGER) AS bucket, count(*) AS plays FROM around GROUP BY 1 ORDER BY plays ASC, bucket ASC LIMIT 1),
busiest_month AS (SELECT CAST(month(play_start) AS INTEGER) AS bucket, count(*) AS plays FROM around GROUP BY 1 ORDER BY plays DESC, bucket ASC LIMIT 1),
quietest_month AS (SELECT CAST(month(play_start) AS INTEGER) AS bucket, count(*) AS plays FROM around GROUP BY 1 ORDER BY plays ASC, bucket ASC LIMIT 1),
ret_rows AS (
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
SELECT 'busiest_hour' AS metric, 1 AS position, bucket, CAST(NULL AS BIGINT) AS film_id, CAST(plays AS DOUBLE) AS value FROM busiest_hour
UNION ALL SELECT 'quietest_hour' AS metric, 1 AS position, bucket, CAST(NULL AS BIGINT) AS film_id, CAST(plays AS DOUBLE) AS value FROM quietest_hour
UNION ALL SELECT 'busiest_weekday' AS metric, 1 AS position, bucket, CAST(NULL AS BIGINT) AS film_id, CAST(plays AS DOUBLE) AS value FROM busiest_weekday
UNION ALL SELECT 'quietest_weekday' AS metric, 1 AS position, bucket, CAST(NULL AS BIGINT) AS film_id, CAST(plays AS DOUBLE) AS value FROM quietest_weekday
UNION ALL SELECT 'busiest_month' AS metric, 1 AS position, bucket, CAST(NULL AS BIGINT) AS film_id, CAST(plays AS DOUBLE) AS value FROM busiest_month
UNION ALL SELECT 'quietest_month' AS metric, 1 AS position, bucket, CAST(NULL AS BIGINT) AS film_id, CAST(plays AS DOUBLE) AS value FROM quietest_month
UNION ALL SELECT 'top_retention', position, CAST(NULL AS INTEGER), film_id, mean_retention FROM top_retention
UNION ALL SELECT 'bottom_retention', position, CAST(NULL AS INTEGER), film_id, mean_retention FROM bottom_retention
