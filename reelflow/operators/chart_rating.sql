WITH chart_rating AS (
  SELECT f.film_id,
         CAST(1 + (SELECT count(*) FROM films g WHERE g.rating > f.rating) AS INTEGER) AS position,
         f.rating
  FROM films f
)
SELECT * FROM chart_rating
