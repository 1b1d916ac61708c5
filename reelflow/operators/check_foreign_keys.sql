WITH mf AS (SELECT DISTINCT * FROM media_files), rv AS (SELECT DISTINCT * FROM reviews), pay AS (SELECT DISTINCT * FROM payments),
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
SELECT * FROM fk_checks
