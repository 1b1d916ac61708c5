WITH around AS (SELECT * FROM (SELECT DISTINCT * FROM playbacks) WHERE month(play_start) BETWEEN 12 - 3 AND 12 + 3),
b AS (SELECT CAST(month(play_start) AS INTEGER) AS month, count(*) AS plays FROM around GROUP BY 1)
SELECT month, plays FROM b ORDER BY plays DESC, month ASC LIMIT 1
