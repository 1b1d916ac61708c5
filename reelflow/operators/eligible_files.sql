WITH cp_pick AS (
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
req_ctx AS (
  SELECT r.request_id, r.user_id, r.film_id, c.country_code, c.primary_language, c.banned_containers, cp.resolution AS plan_resolution
  FROM play_requests r
  JOIN countries c ON c.lon = r.lon AND c.lat = r.lat
  JOIN current_plan cp ON cp.user_id = r.user_id
  WHERE cp.resolution IS NOT NULL
),
eligible AS (
  SELECT x.request_id, x.country_code, m.file_id, m.cached_on, m.resolution
  FROM req_ctx x JOIN media_files m ON m.film_id = x.film_id
  WHERE len(list_filter(m.audio_languages, lambda l: lower(rtrim(l)) = lower(rtrim(x.primary_language)))) > 0
    AND lower(rtrim(m.resolution)) = lower(rtrim(x.plan_resolution))
    AND len(list_filter(x.banned_containers, lambda b: lower(rtrim(b)) = lower(rtrim(m.container_id)))) = 0
)
SELECT request_id, file_id FROM eligible
