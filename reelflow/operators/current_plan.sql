WITH cp_pick AS (
  SELECT user_id, paid_on, plan_name FROM (
    SELECT user_id, paid_on, plan_name,
           row_number() OVER (PARTITION BY user_id ORDER BY paid_on DESC, plan_name ASC, card_no ASC) AS rn
    FROM (SELECT DISTINCT * FROM payments WHERE paid_on <= DATE '2025-12-31')
  ) WHERE rn = 1
),
current_plan AS (
  SELECT c.user_id, c.paid_on, c.plan_name, p.resolution
  FROM cp_pick c LEFT JOIN plans p ON lower(rtrim(p.plan_name)) = lower(rtrim(c.plan_name))
)
SELECT * FROM current_plan
