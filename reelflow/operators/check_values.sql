WITH value_checks AS (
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
)
SELECT * FROM value_checks
