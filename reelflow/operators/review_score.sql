WITH rv AS (
  SELECT film_id, score,
         CASE WHEN upvotes - downvotes >= 0 THEN CAST(upvotes - downvotes AS DOUBLE)
              ELSE 1.0 / (downvotes - upvotes) END AS w
  FROM (SELECT DISTINCT * FROM reviews)
),
review_score AS (
  SELECT film_id, count(*) AS reviews, sum(w) AS weight_sum,
         CASE WHEN sum(w) = 0 THEN NULL ELSE sum(score * w) / sum(w) END AS weighted_score
  FROM rv GROUP BY film_id
)
SELECT * FROM review_score
