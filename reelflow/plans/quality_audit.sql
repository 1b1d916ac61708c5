WITH date_checks AS (
  SELECT 'films' AS "table", 'release_year' AS rule, CAST(count(*) FILTER (WHERE release_year > 2025) AS BIGINT) AS violations FROM films
  UNION ALL
  SELECT 'films', 'award_date', CAST(coalesce(sum(len(list_filter(awards, lambda a: a.won_on > DATE '2025-12-31'))), 0) AS BIGINT) FROM films
  UNION ALL
  SELECT 'payments', 'payment_date', CAST(count(*) FILTER (WHERE paid_on > DATE '2025-12-31') AS BIGINT) FROM (SELECT DISTINCT * FROM payments)
),
value_checks AS (
  SELECT 'reviews' AS "table", 'score_range' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(score BETWEEN 0 AND 10, true)) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM reviews)
  UNION ALL SELECT 'media_files', 'file_size', CAST(count(*) FILTER (WHERE NOT coalesce(size_mb > 0, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM media_files)
  UNION ALL SELECT 'countries', 'latitude', CAST(count(*) FILTER (WHERE NOT coalesce(lat BETWEEN -90 AND 90, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM countries)
  UNION ALL SELECT 'countries', 'longitude', CAST(count(*) FILTER (WHERE NOT coalesce(lon BETWEEN -180 AND 180, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM countries)
  UNION ALL SELECT 'sessions', 'latitude', CAST(count(*) FILTER (WHERE NOT coalesce(lat BETWEEN -90 AND 90, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM sessions)
  UNION ALL SELECT 'sessions', 'longitude', CAST(count(*) FILTER (WHERE NOT coalesce(lon BETWEEN -180 AND 180, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM sessions)
  UNION ALL SELECT 'sessions', 'start_end', CAST(count(*) FILTER (WHERE NOT coalesce(session_start <= session_end, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM sessions)
  UNION ALL SELECT 'playbacks', 'start_end', CAST(count(*) FILTER (WHERE NOT coalesce(play_start <= play_end, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM playbacks)
  UNION ALL SELECT 'accounts', 'card_year', CAST(count(*) FILTER (WHERE len(list_filter(cards, lambda c: c.expiry_year < 0)) > 0) AS BIGINT) FROM (SELECT DISTINCT * FROM accounts)
  UNION ALL SELECT 'accounts', 'card_month', CAST(count(*) FILTER (WHERE len(list_filter(cards, lambda c: c.expiry_month < 0 OR c.expiry_month > 12)) > 0) AS BIGINT) FROM (SELECT DISTINCT * FROM accounts)
  UNION ALL SELECT 'plans', 'plan_price', CAST(count(*) FILTER (WHERE NOT coalesce(price IN (5, 10, 12.5, 15, 20), true)) AS BIGINT) FROM (SELECT DISTINCT * FROM plans)
  UNION ALL SELECT 'films', 'title_length', CAST(count(*) FILTER (WHERE NOT coalesce(length(title) <= 50, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM films)
  UNION ALL SELECT 'films', 'description_length', CAST(count(*) FILTER (WHERE NOT coalesce(length(description) <= 3000, true)) AS BIGINT) FROM (SELECT DISTINCT * FROM films)
),
key_checks AS (
SELECT 'films' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT film_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT film_id, films AS t FROM films) GROUP BY film_id)
UNION ALL
SELECT 'media_files' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT file_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT file_id, media_files AS t FROM media_files) GROUP BY file_id)
UNION ALL
SELECT 'accounts' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT user_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT user_id, accounts AS t FROM accounts) GROUP BY user_id)
UNION ALL
SELECT 'payments' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT user_id, paid_on, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT user_id, paid_on, payments AS t FROM payments) GROUP BY user_id, paid_on)
UNION ALL
SELECT 'sessions' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT session_start, device_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT session_start, device_id, sessions AS t FROM sessions) GROUP BY session_start, device_id)
UNION ALL
SELECT 'playbacks' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT play_start, session_start, device_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT play_start, session_start, device_id, playbacks AS t FROM playbacks) GROUP BY play_start, session_start, device_id)
UNION ALL
SELECT 'reviews' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT film_id, user_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT film_id, user_id, reviews AS t FROM reviews) GROUP BY film_id, user_id)
UNION ALL
SELECT 'countries' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT country_code, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT country_code, countries AS t FROM countries) GROUP BY country_code)
UNION ALL
SELECT 'plans' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT plan_name, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT plan_name, plans AS t FROM plans) GROUP BY plan_name)
UNION ALL
SELECT 'cdn_servers' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT server_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT server_id, cdn_servers AS t FROM cdn_servers) GROUP BY server_id)
UNION ALL
SELECT 'play_requests' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT request_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT request_id, play_requests AS t FROM play_requests) GROUP BY request_id)
UNION ALL
SELECT 'purchase_requests' AS "table", CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS excess_rows,
       CAST(sum(n) - sum(v) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS conflicting_keys
FROM (SELECT request_id, count(*) AS n, count(DISTINCT t) AS v FROM (SELECT request_id, purchase_requests AS t FROM purchase_requests) GROUP BY request_id)
),
mf AS (SELECT DISTINCT * FROM media_files), rv AS (SELECT DISTINCT * FROM reviews), pay AS (SELECT DISTINCT * FROM payments),
ssd AS (SELECT DISTINCT * FROM sessions), pbd AS (SELECT DISTINCT * FROM playbacks), acc AS (SELECT DISTINCT * FROM accounts),
srvd AS (SELECT DISTINCT * FROM cdn_servers),
all_cards AS (SELECT DISTINCT unnest(list_transform(cards, lambda c: c.card_no)) AS card_no FROM accounts),
fk_checks AS (
  SELECT 'file_film' AS reference, CAST(count(*) AS BIGINT) AS orphans FROM mf WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM films)
  UNION ALL SELECT 'review_film', count(*) FROM rv WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM films)
  UNION ALL SELECT 'review_user', count(*) FROM rv WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)
  UNION ALL SELECT 'payment_user', count(*) FROM pay WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)
  UNION ALL SELECT 'payment_card', count(*) FROM pay WHERE card_no IS NOT NULL AND card_no NOT IN (SELECT card_no FROM all_cards WHERE card_no IS NOT NULL)
  UNION ALL SELECT 'payment_plan', count(*) FROM pay WHERE plan_name IS NOT NULL AND lower(rtrim(plan_name)) NOT IN (SELECT lower(rtrim(plan_name)) FROM plans)
  UNION ALL SELECT 'session_user', count(*) FROM ssd WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)
  UNION ALL SELECT 'playback_session', count(*) FROM pbd p WHERE p.session_start IS NOT NULL AND p.device_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_start = p.session_start AND s.device_id = p.device_id)
  UNION ALL SELECT 'playback_file', count(*) FROM pbd WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM media_files)
  UNION ALL SELECT 'playback_server', count(*) FROM pbd WHERE server_id IS NOT NULL AND server_id NOT IN (SELECT server_id FROM cdn_servers)
  UNION ALL SELECT 'default_card', count(*) FROM acc WHERE default_card IS NOT NULL AND default_card NOT IN (SELECT card_no FROM all_cards WHERE card_no IS NOT NULL)
  UNION ALL SELECT 'server_country', count(*) FROM srvd WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries)
  UNION ALL SELECT 'cached_server', count(*) FROM (SELECT unnest(cached_on) AS s FROM mf) WHERE s IS NOT NULL AND s NOT IN (SELECT server_id FROM cdn_servers)
)

SELECT 'check_dates' AS "check", "table", rule, violations FROM date_checks
UNION ALL SELECT 'check_values', "table", rule, violations FROM value_checks
UNION ALL SELECT 'check_primary_keys', "table", 'duplicate_keys', duplicate_keys FROM key_checks
UNION ALL SELECT 'check_primary_keys', "table", 'excess_rows', excess_rows FROM key_checks
UNION ALL SELECT 'check_primary_keys', "table", 'exact_repeats', exact_repeats FROM key_checks
UNION ALL SELECT 'check_primary_keys', "table", 'conflicting_keys', conflicting_keys FROM key_checks
UNION ALL SELECT 'check_foreign_keys', CAST(NULL AS VARCHAR), reference, orphans FROM fk_checks
