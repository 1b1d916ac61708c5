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
)
SELECT * FROM chart_plan
