WITH batch AS (SELECT * FROM films WHERE added_on >= DATE '2025-12-01'),
ingest AS (
  SELECT b.film_id, b.film_code,
         CASE WHEN b.film_code IN (SELECT film_code FROM films WHERE added_on < DATE '2025-12-01') THEN 'duplicate_code'
              WHEN EXISTS (SELECT 1 FROM batch e WHERE e.film_code = b.film_code
                           AND (e.added_on < b.added_on OR (e.added_on = b.added_on AND e.film_id < b.film_id))) THEN 'duplicate_code'
              ELSE 'accepted' END AS status,
         CAST(coalesce(len(list_distinct(b.genres)), 0) AS INTEGER) AS genres,
         CAST(coalesce(len(list_distinct(b.cast_ids)), 0) AS INTEGER) AS "cast",
         CAST(coalesce(len(b.awards), 0) AS INTEGER) AS awards,
         CAST((SELECT count(*) FROM media_files m WHERE m.film_id = b.film_id) AS INTEGER) AS files
  FROM batch b
)
SELECT * FROM ingest
