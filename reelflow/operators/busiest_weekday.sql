WITH around AS (SELECT * FROM (SELECT DISTINCT * FROM playbacks) WHERE month(play_start) BETWEEN 12 - 3 AND 12 + 3),
b AS (SELECT CAST(dayofweek(play_start) + 1 AS INTEGER) AS weekday, count(*) AS plays FROM around GROUP BY 1)
SELECT weekday, plays FROM b ORDER BY plays DESC, weekday ASC LIMIT 1
