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
),
award_entries AS (
  SELECT film_id, unnest(awards) AS a FROM films
),
award_values AS (
  SELECT film_id,
         CASE lower(rtrim(a.award_name))
           WHEN 'oscar' THEN 0.20 WHEN 'golden globe awards' THEN 0.18 WHEN 'bafta' THEN 0.16
           WHEN 'cannes film festival awards' THEN 0.19 WHEN 'venice film festival awards' THEN 0.19
           ELSE 0 END AS b
  FROM award_entries
),
award_bonus AS (
  SELECT f.film_id, CAST(len(f.awards) AS INTEGER) AS awards,
         CAST(coalesce((SELECT sum(b) FROM award_values v WHERE v.film_id = f.film_id), 0) AS DOUBLE) AS raw_bonus
  FROM films f
),
bonus AS (SELECT film_id, awards, raw_bonus, least(1.0, raw_bonus) AS bonus FROM award_bonus),
title_rating AS (
  SELECT f.film_id, f.rating AS old_rating,
         CASE WHEN r.weighted_score IS NOT NULL THEN 0.9 * r.weighted_score + b.bonus ELSE f.rating END AS rating,
         r.weighted_score IS NOT NULL AS updated
  FROM films f JOIN bonus b ON b.film_id = f.film_id LEFT JOIN review_score r ON r.film_id = f.film_id
)
SELECT * FROM title_rating
