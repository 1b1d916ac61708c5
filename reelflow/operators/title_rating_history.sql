WITH rv AS (
  SELECT film_id, score, CAST(posted_at AS DATE) AS day,
         CASE WHEN upvotes - downvotes >= 0 THEN CAST(upvotes - downvotes AS DOUBLE)
              ELSE 1.0 / (downvotes - upvotes) END AS w
  FROM (SELECT DISTINCT * FROM reviews)
),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
film_days AS (SELECT f.film_id, f.rating, d.day FROM films f JOIN days d ON d.day >= f.added_on),
scores AS (
  SELECT x.film_id, x.day, CASE WHEN sum(w) <> 0 THEN sum(score * w) / sum(w) END AS weighted_score
  FROM film_days x JOIN rv ON rv.film_id = x.film_id AND rv.day <= x.day GROUP BY x.film_id, x.day
),
won AS (
  SELECT film_id, a.won_on AS day,
         CASE lower(rtrim(a.award_name))
           WHEN 'oscar' THEN 0.20 WHEN 'golden globe awards' THEN 0.18 WHEN 'bafta' THEN 0.16
           WHEN 'cannes film festival awards' THEN 0.19 WHEN 'venice film festival awards' THEN 0.19
           ELSE 0 END AS b
  FROM (SELECT film_id, unnest(awards) AS a FROM films)
),
bonuses AS (
  SELECT x.film_id, x.day, least(1.0, CAST(sum(b) AS DOUBLE)) AS bonus
  FROM film_days x JOIN won ON won.film_id = x.film_id AND (won.day IS NULL OR won.day <= x.day) GROUP BY x.film_id, x.day
)
SELECT x.film_id, x.day AS snapshot_on, s.weighted_score, coalesce(b.bonus, 0.0) AS bonus,
       coalesce(0.9 * s.weighted_score + coalesce(b.bonus, 0.0), x.rating) AS rating
FROM film_days x
LEFT JOIN scores s ON s.film_id = x.film_id AND s.day = x.day
LEFT JOIN bonuses b ON b.film_id = x.film_id AND b.day = x.day
