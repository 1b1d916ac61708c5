WITH pb AS (SELECT DISTINCT * FROM playbacks),
ss AS (SELECT DISTINCT * FROM sessions),
facts AS (
  SELECT pb.play_start, pb.session_start, pb.device_id, pb.play_end, pb.file_id, pb.server_id,
         ss.user_id, ss.lon, ss.lat, mf.film_id, mf.container_id
  FROM pb
  JOIN ss ON pb.session_start = ss.session_start AND pb.device_id = ss.device_id
  JOIN media_files mf ON mf.file_id = pb.file_id
),
cp_pick AS (
  SELECT user_id, paid_on, plan_name FROM (
    SELECT user_id, paid_on, plan_name,
           row_number() OVER (PARTITION BY user_id ORDER BY paid_on DESC, plan_name ASC, card_no ASC) AS rn
    FROM (SELECT DISTINCT * FROM payments WHERE paid_on <= DATE '2025-12-31')
  ) WHERE rn = 1
),
current_plan AS (
  SELECT c.user_id, c.paid_on, c.plan_name, p.resolution
  FROM cp_pick c LEFT JOIN plans p ON lower(rtrim(p.plan_name)) = lower(rtrim(c.plan_name))
),
wk AS (SELECT * FROM facts WHERE CAST(floor((dayofyear(session_start) + 7 - (dayofweek(session_start) + 1)) / 7) AS INTEGER) = 1),
cc_plays AS (
  SELECT c.country_code, wk.film_id, count(*) AS plays
  FROM wk JOIN countries c ON c.lon = wk.lon AND c.lat = wk.lat
  GROUP BY c.country_code, wk.film_id
),
chart_country AS (
  SELECT country_code, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY plays DESC, film_id ASC) AS position FROM cc_plays
  ) WHERE position <= 10
),
pc_plays AS (
  SELECT f.production_country, wk.film_id, count(*) AS plays
  FROM wk JOIN countries c ON c.lon = wk.lon AND c.lat = wk.lat
  JOIN films f ON f.film_id = wk.film_id
  GROUP BY f.production_country, wk.film_id
),
chart_production_country AS (
  SELECT production_country, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY production_country ORDER BY plays DESC, film_id ASC) AS position FROM pc_plays
  ) WHERE position <= 10
),
pl_plays AS (
  SELECT cp.plan_name, wk.film_id, count(*) AS plays
  FROM wk JOIN current_plan cp ON cp.user_id = wk.user_id
  WHERE wk.user_id IN (SELECT user_id FROM accounts) AND wk.film_id IN (SELECT film_id FROM films)
  GROUP BY cp.plan_name, wk.film_id
),
chart_plan AS (
  SELECT plan_name, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_name ORDER BY plays DESC, film_id ASC) AS position FROM pl_plays
  ) WHERE position <= 10
),
ct_plays AS (
  SELECT film_id, container_id, count(*) AS plays FROM wk
  WHERE film_id IN (SELECT film_id FROM films)
  GROUP BY film_id, container_id
),
chart_container AS (
  SELECT film_id, container_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY plays DESC, container_id ASC) AS position FROM ct_plays
  ) WHERE position <= 10
),
chart_rating AS (
  SELECT f.film_id,
         CAST(1 + (SELECT count(*) FROM films g WHERE g.rating > f.rating) AS INTEGER) AS position,
         f.rating
  FROM films f
)

SELECT 'rating' AS chart, CAST(NULL AS VARCHAR) AS group_key, CAST(film_id AS VARCHAR) AS item, position, rating AS value FROM chart_rating
UNION ALL SELECT 'country', country_code, CAST(film_id AS VARCHAR), position, CAST(plays AS DOUBLE) FROM chart_country
UNION ALL SELECT 'production_country', production_country, CAST(film_id AS VARCHAR), position, CAST(plays AS DOUBLE) FROM chart_production_country
UNION ALL SELECT 'plan', plan_name, CAST(film_id AS VARCHAR), position, CAST(plays AS DOUBLE) FROM chart_plan
UNION ALL SELECT 'container', CAST(film_id AS VARCHAR), container_id, position, CAST(plays AS DOUBLE) FROM chart_container
