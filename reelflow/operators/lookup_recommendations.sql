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
looked AS (SELECT DISTINCT user_id FROM play_requests)

SELECT l.user_id, r.film_id, r.rank, 'ok' AS status
FROM looked l JOIN recommend r ON r.user_id = l.user_id
WHERE l.user_id IN (SELECT user_id FROM accounts)
UNION ALL
SELECT l.user_id, NULL, NULL, 'no_recommendations' FROM looked l
WHERE l.user_id IN (SELECT user_id FROM accounts) AND l.user_id NOT IN (SELECT user_id FROM recommend)
UNION ALL
SELECT l.user_id, NULL, NULL, 'unknown_user' FROM looked l WHERE l.user_id NOT IN (SELECT user_id FROM accounts)
