WITH days AS (
  SELECT user_id, paid_on, min(lower(rtrim(plan_name))) AS plan FROM payments WHERE paid_on <= DATE '2025-12-31' GROUP BY user_id, paid_on
),
marked AS (
  SELECT *, coalesce(paid_on - lag(paid_on) OVER (PARTITION BY user_id ORDER BY paid_on) > 37, true) AS starts FROM days
),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY paid_on) AS spell FROM marked),
spells AS (
  SELECT user_id, spell, count(*) AS n, arg_min(plan, paid_on) AS plan, DATE '2025-12-31' - max(paid_on) <= 37 AS is_open
  FROM numbered GROUP BY user_id, spell
),
terms AS (SELECT DISTINCT plan, CAST(unnest(range(1, n + 1)) AS INTEGER) AS term FROM spells),
risk AS (
  SELECT t.plan, t.term, count(*) FILTER (n > term OR (n = term AND NOT is_open)) AS at_risk, count(*) FILTER (n > term) AS renewed
  FROM terms t JOIN spells s ON s.plan = t.plan GROUP BY t.plan, t.term
)
SELECT plan, term, at_risk, renewed, product(renewed / at_risk) OVER (PARTITION BY plan ORDER BY term) AS survival
FROM risk WHERE at_risk > 0
