WITH last_pay AS (SELECT user_id, max(paid_on) AS last_paid FROM payments WHERE paid_on <= DATE '2025-12-31' GROUP BY user_id),
base AS (
  SELECT r.request_id, r.user_id, p.plan_name AS matched_plan, p.price,
         CASE WHEN l.last_paid IS NOT NULL AND DATE '2025-12-31' - l.last_paid < 30 THEN 'active_subscription'
              WHEN coalesce(r.card.expiry_year < 2025, false)
                   OR coalesce(r.card.expiry_year = 2025 AND r.card.expiry_month < 12, false) THEN 'card_expired'
              WHEN p.plan_name IS NULL THEN 'unknown_plan'
              ELSE 'accepted' END AS base_status
  FROM purchase_requests r
  LEFT JOIN last_pay l ON l.user_id = r.user_id
  LEFT JOIN plans p ON lower(rtrim(p.plan_name)) = lower(rtrim(r.plan_name))
),
decided AS (
  SELECT b.*,
         CASE WHEN EXISTS (SELECT 1 FROM base e WHERE e.user_id = b.user_id AND e.request_id < b.request_id AND e.base_status = 'accepted')
              THEN 'active_subscription' ELSE b.base_status END AS status
  FROM base b
),
screen AS (
  SELECT request_id, user_id, status,
         CASE WHEN status = 'accepted' THEN matched_plan END AS plan_name,
         CAST(CASE WHEN status = 'accepted' THEN price END AS DECIMAL(7, 2)) AS amount
  FROM decided
),
accepted AS (
  SELECT r.*, s.plan_name AS matched_plan, s.amount FROM purchase_requests r JOIN screen s ON s.request_id = r.request_id
  WHERE s.status = 'accepted'
)

SELECT 'payment' AS kind, user_id, DATE '2025-12-31' AS on_date, amount, card.card_no AS card_no, matched_plan AS plan_name FROM accepted
UNION ALL
SELECT 'due', user_id, CAST(DATE '2025-12-31' + INTERVAL 30 DAY AS DATE), amount, CAST(NULL AS BIGINT), matched_plan FROM accepted
