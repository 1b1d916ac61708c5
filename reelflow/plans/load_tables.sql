SELECT 'countries' AS "table", CAST((SELECT count(*) FROM countries) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM countries)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "country_code" IS NULL) + count(*) FILTER (WHERE "name" IS NULL) + count(*) FILTER (WHERE "lon" IS NULL) + count(*) FILTER (WHERE "lat" IS NULL) + count(*) FILTER (WHERE "primary_language" IS NULL) + count(*) FILTER (WHERE "banned_containers" IS NULL) FROM countries) AS BIGINT) AS null_cells
UNION ALL
SELECT 'plans' AS "table", CAST((SELECT count(*) FROM plans) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "plan_name" IS NULL) + count(*) FILTER (WHERE "price" IS NULL) + count(*) FILTER (WHERE "resolution" IS NULL) + count(*) FILTER (WHERE "has_previews" IS NULL) + count(*) FILTER (WHERE "has_exclusives" IS NULL) FROM plans) AS BIGINT) AS null_cells
UNION ALL
SELECT 'cdn_servers' AS "table", CAST((SELECT count(*) FROM cdn_servers) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM cdn_servers)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "server_id" IS NULL) + count(*) FILTER (WHERE "max_capacity" IS NULL) + count(*) FILTER (WHERE "total_bandwidth" IS NULL) + count(*) FILTER (WHERE "free_bandwidth" IS NULL) + count(*) FILTER (WHERE "country_code" IS NULL) FROM cdn_servers) AS BIGINT) AS null_cells
UNION ALL
SELECT 'films' AS "table", CAST((SELECT count(*) FROM films) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM films)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "film_id" IS NULL) + count(*) FILTER (WHERE "film_code" IS NULL) + count(*) FILTER (WHERE "title" IS NULL) + count(*) FILTER (WHERE "release_year" IS NULL) + count(*) FILTER (WHERE "production_country" IS NULL) + count(*) FILTER (WHERE "description" IS NULL) + count(*) FILTER (WHERE "duration_min" IS NULL) + count(*) FILTER (WHERE "is_exclusive" IS NULL) + count(*) FILTER (WHERE "is_preview" IS NULL) + count(*) FILTER (WHERE "rating" IS NULL) + count(*) FILTER (WHERE "director_id" IS NULL) + count(*) FILTER (WHERE "genres" IS NULL) + count(*) FILTER (WHERE "cast_ids" IS NULL) + count(*) FILTER (WHERE "awards" IS NULL) + count(*) FILTER (WHERE "added_on" IS NULL) FROM films) AS BIGINT) AS null_cells
UNION ALL
SELECT 'media_files' AS "table", CAST((SELECT count(*) FROM media_files) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM media_files)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "file_id" IS NULL) + count(*) FILTER (WHERE "film_id" IS NULL) + count(*) FILTER (WHERE "size_mb" IS NULL) + count(*) FILTER (WHERE "container_id" IS NULL) + count(*) FILTER (WHERE "video_codec" IS NULL) + count(*) FILTER (WHERE "audio_codec" IS NULL) + count(*) FILTER (WHERE "resolution" IS NULL) + count(*) FILTER (WHERE "audio_languages" IS NULL) + count(*) FILTER (WHERE "subtitle_languages" IS NULL) + count(*) FILTER (WHERE "cached_on" IS NULL) FROM media_files) AS BIGINT) AS null_cells
UNION ALL
SELECT 'accounts' AS "table", CAST((SELECT count(*) FROM accounts) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "user_id" IS NULL) + count(*) FILTER (WHERE "first_name" IS NULL) + count(*) FILTER (WHERE "last_name" IS NULL) + count(*) FILTER (WHERE "email" IS NULL) + count(*) FILTER (WHERE "default_card" IS NULL) + count(*) FILTER (WHERE "cards" IS NULL) + count(*) FILTER (WHERE "signed_up_on" IS NULL) FROM accounts) AS BIGINT) AS null_cells
UNION ALL
SELECT 'payments' AS "table", CAST((SELECT count(*) FROM payments) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "user_id" IS NULL) + count(*) FILTER (WHERE "paid_on" IS NULL) + count(*) FILTER (WHERE "amount" IS NULL) + count(*) FILTER (WHERE "card_no" IS NULL) + count(*) FILTER (WHERE "plan_name" IS NULL) FROM payments) AS BIGINT) AS null_cells
UNION ALL
SELECT 'sessions' AS "table", CAST((SELECT count(*) FROM sessions) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "session_start" IS NULL) + count(*) FILTER (WHERE "device_id" IS NULL) + count(*) FILTER (WHERE "user_id" IS NULL) + count(*) FILTER (WHERE "ip" IS NULL) + count(*) FILTER (WHERE "session_end" IS NULL) + count(*) FILTER (WHERE "lon" IS NULL) + count(*) FILTER (WHERE "lat" IS NULL) FROM sessions) AS BIGINT) AS null_cells
UNION ALL
SELECT 'playbacks' AS "table", CAST((SELECT count(*) FROM playbacks) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM playbacks)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "play_start" IS NULL) + count(*) FILTER (WHERE "session_start" IS NULL) + count(*) FILTER (WHERE "device_id" IS NULL) + count(*) FILTER (WHERE "play_end" IS NULL) + count(*) FILTER (WHERE "file_id" IS NULL) + count(*) FILTER (WHERE "server_id" IS NULL) + count(*) FILTER (WHERE "logged_at" IS NULL) FROM playbacks) AS BIGINT) AS null_cells
UNION ALL
SELECT 'reviews' AS "table", CAST((SELECT count(*) FROM reviews) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "film_id" IS NULL) + count(*) FILTER (WHERE "user_id" IS NULL) + count(*) FILTER (WHERE "score" IS NULL) + count(*) FILTER (WHERE "body" IS NULL) + count(*) FILTER (WHERE "upvotes" IS NULL) + count(*) FILTER (WHERE "downvotes" IS NULL) + count(*) FILTER (WHERE "posted_at" IS NULL) FROM reviews) AS BIGINT) AS null_cells
UNION ALL
SELECT 'play_requests' AS "table", CAST((SELECT count(*) FROM play_requests) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM play_requests)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "request_id" IS NULL) + count(*) FILTER (WHERE "user_id" IS NULL) + count(*) FILTER (WHERE "session_start" IS NULL) + count(*) FILTER (WHERE "device_id" IS NULL) + count(*) FILTER (WHERE "ip" IS NULL) + count(*) FILTER (WHERE "session_end" IS NULL) + count(*) FILTER (WHERE "lon" IS NULL) + count(*) FILTER (WHERE "lat" IS NULL) + count(*) FILTER (WHERE "film_id" IS NULL) + count(*) FILTER (WHERE "play_start" IS NULL) FROM play_requests) AS BIGINT) AS null_cells
UNION ALL
SELECT 'purchase_requests' AS "table", CAST((SELECT count(*) FROM purchase_requests) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_requests)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FILTER (WHERE "request_id" IS NULL) + count(*) FILTER (WHERE "user_id" IS NULL) + count(*) FILTER (WHERE "first_name" IS NULL) + count(*) FILTER (WHERE "last_name" IS NULL) + count(*) FILTER (WHERE "email" IS NULL) + count(*) FILTER (WHERE "default_card" IS NULL) + count(*) FILTER (WHERE "card" IS NULL) + count(*) FILTER (WHERE "plan_name" IS NULL) FROM purchase_requests) AS BIGINT) AS null_cells
