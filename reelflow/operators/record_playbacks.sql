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
srv AS (
  SELECT s.server_id, s.total_bandwidth, s.free_bandwidth, c.country_code AS server_country, c.lon AS s_lon, c.lat AS s_lat
  FROM cdn_servers s JOIN countries c ON c.country_code = s.country_code
),
dist AS (
  SELECT c.country_code, srv.server_id, srv.total_bandwidth, srv.free_bandwidth,
         2 * 6370.986 * asin(least(1.0, sqrt(pow(sin(radians(srv.s_lat - c.lat) / 2), 2) + cos(radians(c.lat)) * cos(radians(srv.s_lat)) * pow(sin(radians(srv.s_lon - c.lon) / 2), 2)))) AS km
  FROM countries c, srv
),
nearest AS (
  SELECT country_code, server_id, km,
         row_number() OVER (PARTITION BY country_code ORDER BY server_id) = 1 AS picked
  FROM dist d
  WHERE km = (SELECT min(km) FROM dist d2 WHERE d2.country_code = d.country_code)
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
),
cand AS (
  SELECT e.request_id, d.server_id, e.file_id, d.km, d.total_bandwidth, d.free_bandwidth
  FROM eligible e
  JOIN dist d ON d.country_code = e.country_code
  WHERE list_contains(e.cached_on, d.server_id) AND d.free_bandwidth > 0
),
cand_servers AS (
  SELECT request_id, server_id,
         CASE WHEN CAST(round(km, 0) AS BIGINT) = 0 THEN 1 ELSE CAST(round(km, 0) AS BIGINT) END AS km,
         total_bandwidth, free_bandwidth, count(DISTINCT file_id) AS files, min(file_id) AS min_file
  FROM cand GROUP BY request_id, server_id, km, total_bandwidth, free_bandwidth
),
scored AS (
  SELECT request_id, server_id, km,
         (1 - CAST(total_bandwidth AS DOUBLE) / free_bandwidth) / (km * km) AS "index", files, min_file
  FROM cand_servers
),
best AS (
  SELECT request_id, server_id, min_file FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY "index" ASC, server_id ASC) AS rn FROM scored
  ) WHERE rn = 1
),
rec_sessions AS (SELECT DISTINCT session_start, device_id, user_id FROM sessions),
req AS (SELECT r.*, r.request_id IN (SELECT request_id FROM best) AS routable FROM play_requests r),
owner AS (
  SELECT session_start, device_id, request_id AS owner_request, user_id AS owner_user FROM (
    SELECT *, row_number() OVER (PARTITION BY session_start, device_id ORDER BY request_id) AS rn FROM req WHERE routable
  ) WHERE rn = 1
),
decided AS (
  SELECT r.request_id, r.user_id, r.routable,
         EXISTS (SELECT 1 FROM rec_sessions s WHERE s.session_start = r.session_start AND s.device_id = r.device_id) AS on_record,
         EXISTS (SELECT 1 FROM rec_sessions s WHERE s.session_start = r.session_start AND s.device_id = r.device_id AND s.user_id <> r.user_id) AS other_owner,
         o.owner_request, o.owner_user
  FROM req r LEFT JOIN owner o ON o.session_start = r.session_start AND o.device_id = r.device_id
),
routes AS (
  SELECT d.request_id,
         CASE WHEN d.other_owner OR (NOT d.on_record AND d.owner_request IS NOT NULL AND d.request_id > d.owner_request AND d.user_id <> d.owner_user)
              THEN 'session_conflict'
              WHEN d.routable THEN 'routed' ELSE 'unavailable' END AS status,
         NOT d.on_record AND d.request_id = d.owner_request AS new_session
  FROM decided d
),
route_requests AS (
  SELECT r.request_id, r.status,
         CASE WHEN r.status = 'routed' THEN b.server_id END AS server_id,
         CASE WHEN r.status = 'routed' THEN b.min_file END AS file_id
  FROM routes r LEFT JOIN best b ON b.request_id = r.request_id
)

SELECT r.request_id, coalesce(x.new_session, false) AS new_session, r.user_id, r.session_start, r.device_id, r.session_end, r.lon, r.lat,
       r.play_start, CAST(NULL AS TIMESTAMP) AS play_end, rr.file_id, rr.server_id
FROM route_requests rr JOIN play_requests r ON r.request_id = rr.request_id JOIN routes x ON x.request_id = rr.request_id
WHERE rr.status = 'routed'
