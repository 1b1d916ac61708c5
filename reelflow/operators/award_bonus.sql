WITH award_entries AS (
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
bonus AS (SELECT film_id, awards, raw_bonus, least(1.0, raw_bonus) AS bonus FROM award_bonus)
SELECT * FROM bonus
