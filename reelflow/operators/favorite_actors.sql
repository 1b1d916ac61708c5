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
)
SELECT * FROM favorite_actors
