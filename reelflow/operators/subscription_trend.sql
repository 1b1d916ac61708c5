WITH paid AS (SELECT DISTINCT * FROM payments),
ends AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(paid_on)) FROM paid), TIMESTAMP '2025-12-31', INTERVAL 1 MONTH)) AS d)
  WHERE last_day(d) <= DATE '2025-12-31'
),
latest AS (
  SELECT e.month_end, p.user_id, p.paid_on, lower(rtrim(p.plan_name)) AS plan,
         row_number() OVER (PARTITION BY e.month_end, p.user_id ORDER BY p.paid_on DESC, p.plan_name, p.card_no) AS rn
  FROM ends e JOIN paid p ON p.paid_on <= e.month_end
),
active AS (SELECT month_end, user_id, plan FROM latest WHERE rn = 1 AND month_end - paid_on < 30),
now_and_before AS (
  SELECT a.month_end, a.user_id, a.plan, b.plan AS before
  FROM active a LEFT JOIN active b ON b.user_id = a.user_id AND b.month_end = last_day(a.month_end - INTERVAL 1 MONTH)
),
then_and_now AS (
  SELECT e.month_end, a.plan, n.plan AS after
  FROM active a JOIN ends e ON last_day(e.month_end - INTERVAL 1 MONTH) = a.month_end
  LEFT JOIN active n ON n.user_id = a.user_id AND n.month_end = e.month_end
),
parts AS (
  SELECT month_end, plan, 1 AS subscribers, CAST(before IS NULL AS INT) AS joined, CAST(coalesce(before <> plan, false) AS INT) AS switched_in,
         0 AS lost, 0 AS switched_out, 0.00 AS revenue FROM now_and_before
  UNION ALL
  SELECT month_end, plan, 0, 0, 0, CAST(after IS NULL AS INT), CAST(coalesce(after <> plan, false) AS INT), 0.00 FROM then_and_now
  UNION ALL
  SELECT last_day(paid_on), lower(rtrim(plan_name)), 0, 0, 0, 0, 0, amount FROM paid WHERE last_day(paid_on) <= DATE '2025-12-31'
)
SELECT month_end, plan, CAST(sum(subscribers) AS BIGINT) AS subscribers, CAST(sum(joined) AS BIGINT) AS joined,
       CAST(sum(switched_in) AS BIGINT) AS switched_in, CAST(sum(lost) AS BIGINT) AS lost,
       CAST(sum(switched_out) AS BIGINT) AS switched_out, CAST(sum(revenue) AS DECIMAL(17, 2)) AS revenue
FROM parts GROUP BY month_end, plan
HAVING sum(subscribers) + sum(joined) + sum(switched_in) + sum(lost) + sum(switched_out) > 0 OR sum(revenue) <> 0
