WITH pb AS (SELECT DISTINCT * FROM playbacks),
ss AS (SELECT DISTINCT * FROM sessions),
facts AS (
  SELECT pb.play_start, pb.session_start, pb.device_id, pb.play_end, pb.file_id, pb.server_id,
         ss.user_id, ss.lon, ss.lat, mf.film_id, mf.container_id
  FROM pb
  JOIN ss ON pb.session_start = ss.session_start AND pb.device_id = ss.device_id
  JOIN media_files mf ON mf.file_id = pb.file_id
),
ufp AS (SELECT user_id, film_id, count(*) AS plays FROM facts GROUP BY user_id, film_id),
g_plays AS (
  SELECT u.user_id, g.genre, sum(u.plays) AS plays
  FROM ufp u JOIN (SELECT DISTINCT film_id, unnest(genres) AS genre FROM films) g ON g.film_id = u.film_id
  GROUP BY u.user_id, g.genre
),
favorite_genres AS (
  SELECT user_id, genre, plays, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre ASC) AS rk FROM g_plays) WHERE rk <= 3
),
a_plays AS (
  SELECT u.user_id, a.actor_id, sum(u.plays) AS plays
  FROM ufp u JOIN (SELECT DISTINCT film_id, unnest(cast_ids) AS actor_id FROM films) a ON a.film_id = u.film_id
  GROUP BY u.user_id, a.actor_id
),
favorite_actors AS (
  SELECT user_id, actor_id, plays, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, actor_id ASC) AS rk FROM a_plays) WHERE rk <= 5
),
d_plays AS (
  SELECT u.user_id, f.director_id, sum(u.plays) AS plays
  FROM ufp u JOIN films f ON f.film_id = u.film_id WHERE f.director_id IS NOT NULL
  GROUP BY u.user_id, f.director_id
),
favorite_directors AS (
  SELECT user_id, director_id, plays, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, director_id ASC) AS rk FROM d_plays) WHERE rk <= 3
),
users AS (SELECT DISTINCT user_id FROM accounts),
cand_films AS (SELECT * FROM films WHERE len(genres) > 0),
pairs AS (
  SELECT u.user_id, f.film_id, f.director_id, f.rating, f.genres, f.cast_ids
  FROM users u CROSS JOIN cand_films f
  WHERE NOT EXISTS (SELECT 1 FROM facts x WHERE x.user_id = u.user_id AND x.film_id = f.film_id)
),
pair_genre AS (
  SELECT p.user_id, p.film_id,
         coalesce(sum(CASE fg.rank WHEN 1 THEN 100 WHEN 2 THEN 85 WHEN 3 THEN 70 ELSE 0 END), 0) AS gp
  FROM pairs p
  JOIN (SELECT DISTINCT film_id, unnest(genres) AS genre FROM cand_films) g ON g.film_id = p.film_id
  LEFT JOIN favorite_genres fg ON fg.user_id = p.user_id AND fg.genre = g.genre
  GROUP BY p.user_id, p.film_id
),
pair_actor AS (
  SELECT p.user_id, p.film_id, count(fa.actor_id) AS n
  FROM pairs p
  JOIN (SELECT DISTINCT film_id, unnest(cast_ids) AS actor_id FROM cand_films) c ON c.film_id = p.film_id
  JOIN favorite_actors fa ON fa.user_id = p.user_id AND fa.actor_id = c.actor_id
  GROUP BY p.user_id, p.film_id
),
scored AS (
  SELECT p.user_id, p.film_id,
         CAST(pg.gp
              + CASE WHEN EXISTS (SELECT 1 FROM favorite_directors fd WHERE fd.user_id = p.user_id AND fd.director_id = p.director_id) THEN 35 ELSE 0 END
              + 25 * coalesce(pa.n, 0)
              + CAST(round(CAST(p.rating AS DECIMAL(20, 6)) * 50, 0) AS BIGINT) AS BIGINT) AS score
  FROM pairs p
  JOIN pair_genre pg ON pg.user_id = p.user_id AND pg.film_id = p.film_id
  LEFT JOIN pair_actor pa ON pa.user_id = p.user_id AND pa.film_id = p.film_id
),
recommend AS (
  SELECT user_id, film_id, score, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, film_id ASC) AS rk FROM scored) WHERE rk <= 5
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
month_sessions AS (
  SELECT ss.user_id, c.country_code, count(*) AS sessions
  FROM (SELECT DISTINCT * FROM sessions) ss JOIN countries c ON c.lon = ss.lon AND c.lat = ss.lat
  WHERE month(ss.session_start) = 12
  GROUP BY 1, 2
),
cache_target AS (
  SELECT t.user_id, t.country_code, t.sessions, n.server_id,
         t.country_code IN (SELECT country_code FROM cdn_servers) AS hosts_server
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sessions ASC, country_code ASC) AS rn FROM month_sessions
  ) t LEFT JOIN nearest n ON n.country_code = t.country_code AND n.picked
  WHERE t.rn = 1
),
wanted AS (
  SELECT DISTINCT t.server_id, m.file_id
  FROM cache_target t
  JOIN current_plan cp ON cp.user_id = t.user_id
  JOIN countries c ON c.country_code = t.country_code
  JOIN recommend r ON r.user_id = t.user_id
  JOIN media_files m ON m.film_id = r.film_id
  WHERE t.hosts_server
    AND len(list_filter(m.audio_languages, lambda l: lower(rtrim(l)) = lower(rtrim(c.primary_language)))) > 0
    AND lower(rtrim(m.resolution)) = lower(rtrim(cp.resolution))
    AND len(list_filter(c.banned_containers, lambda b: lower(rtrim(b)) = lower(rtrim(m.container_id)))) = 0
),
copies AS (
  SELECT DISTINCT s AS server_id, file_id, size_mb FROM (SELECT unnest(cached_on) AS s, file_id, size_mb FROM media_files) WHERE s IS NOT NULL
),
aged AS (
  SELECT c.*, (SELECT max(play_start) FROM playbacks p WHERE p.server_id = c.server_id AND p.file_id = c.file_id AND p.play_start < TIMESTAMP '2026-01-01') AS last_served,
         EXISTS (SELECT 1 FROM wanted w WHERE w.server_id = c.server_id AND w.file_id = c.file_id) AS is_wanted
  FROM copies c
),
marked AS (
  SELECT *, (last_served IS NULL OR DATE '2025-12-31' - CAST(last_served AS DATE) > 30) AND NOT is_wanted AS goes FROM aged
),
spared AS (
  SELECT *, bool_and(goes) OVER (PARTITION BY file_id) AND row_number() OVER (PARTITION BY file_id ORDER BY last_served DESC NULLS LAST, server_id) = 1 AS stays
  FROM marked
)
SELECT server_id, file_id, size_mb, last_served FROM spared WHERE goes AND NOT stays
