WITH key_checks AS (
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
)
SELECT * FROM key_checks
