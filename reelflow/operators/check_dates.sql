WITH date_checks AS (
  SELECT 'films' AS "table", 'release_year' AS rule, CAST(count(*) FILTER (WHERE release_year > 2025) AS BIGINT) AS violations FROM films
  UNION ALL
  SELECT 'films', 'award_date', CAST(coalesce(sum(len(list_filter(awards, lambda a: a.won_on > DATE '2025-12-31'))), 0) AS BIGINT) FROM films
  UNION ALL
  SELECT 'payments', 'payment_date', CAST(count(*) FILTER (WHERE paid_on > DATE '2025-12-31') AS BIGINT) FROM (SELECT DISTINCT * FROM payments)
)
SELECT * FROM date_checks
