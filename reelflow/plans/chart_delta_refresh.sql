WITH pb AS (SELECT DISTINCT * FROM playbacks),
ss AS (SELECT DISTINCT * FROM sessions),
facts AS (
  SELECT side, pb.play_start, pb.session_start, pb.device_id, pb.play_end, pb.file_id, pb.server_id,
         ss.user_id, ss.lon, ss.lat, mf.film_id, mf.container_id
  FROM pb JOIN (VALUES ('old'), ('new')) sides(side) ON side = 'new' OR pb.logged_at < TIMESTAMPTZ '2025-01-11 00:00:00+00'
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
  SELECT side, c.country_code, wk.film_id, count(*) AS plays
  FROM wk JOIN countries c ON c.lon = wk.lon AND c.lat = wk.lat
  GROUP BY side, c.country_code, wk.film_id
),
chart_country AS (
  SELECT side, country_code, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY side, country_code ORDER BY plays DESC, film_id ASC) AS position FROM cc_plays
  ) WHERE position <= 10
),
pc_plays AS (
  SELECT side, f.production_country, wk.film_id, count(*) AS plays
  FROM wk JOIN countries c ON c.lon = wk.lon AND c.lat = wk.lat
  JOIN films f ON f.film_id = wk.film_id
  GROUP BY side, f.production_country, wk.film_id
),
chart_production_country AS (
  SELECT side, production_country, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY side, production_country ORDER BY plays DESC, film_id ASC) AS position FROM pc_plays
  ) WHERE position <= 10
),
pl_plays AS (
  SELECT side, cp.plan_name, wk.film_id, count(*) AS plays
  FROM wk JOIN current_plan cp ON cp.user_id = wk.user_id
  WHERE wk.user_id IN (SELECT user_id FROM accounts) AND wk.film_id IN (SELECT film_id FROM films)
  GROUP BY side, cp.plan_name, wk.film_id
),
chart_plan AS (
  SELECT side, plan_name, film_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY side, plan_name ORDER BY plays DESC, film_id ASC) AS position FROM pl_plays
  ) WHERE position <= 10
),
ct_plays AS (
  SELECT side, film_id, container_id, count(*) AS plays FROM wk
  WHERE film_id IN (SELECT film_id FROM films)
  GROUP BY side, film_id, container_id
),
chart_container AS (
  SELECT side, film_id, container_id, CAST(position AS INTEGER) AS position, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY side, film_id ORDER BY plays DESC, container_id ASC) AS position FROM ct_plays
  ) WHERE position <= 10
),
charts AS (
  SELECT side, 'country' AS chart, country_code AS group_key, CAST(film_id AS VARCHAR) AS item, position, plays FROM chart_country
  UNION ALL SELECT side, 'production_country', production_country, CAST(film_id AS VARCHAR), position, plays FROM chart_production_country
  UNION ALL SELECT side, 'plan', plan_name, CAST(film_id AS VARCHAR), position, plays FROM chart_plan
  UNION ALL SELECT side, 'container', CAST(film_id AS VARCHAR), container_id, position, plays FROM chart_container
)
SELECT chart, group_key, item, o.position AS old_position, n.position AS new_position, o.plays AS old_plays, n.plays AS new_plays
FROM (SELECT * FROM charts WHERE side = 'old') o FULL JOIN (SELECT * FROM charts WHERE side = 'new') n USING (chart, group_key, item)
WHERE o.position IS DISTINCT FROM n.position OR o.plays IS DISTINCT FROM n.plays
