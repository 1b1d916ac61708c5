WITH around AS (SELECT * FROM (SELECT DISTINCT * FROM playbacks) WHERE month(play_start) BETWEEN 12 - 3 AND 12 + 3),
b AS (SELECT CAST(hour(play_start) AS INTEGER) AS hour, count(*) AS plays FROM around GROUP BY 1)
SELECT hour, plays FROM b ORDER BY plays DESC, hour ASC LIMIT 1
