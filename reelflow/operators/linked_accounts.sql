WITH RECURSIVE keys AS (
  SELECT DISTINCT * FROM (
    SELECT user_id, 'card' AS kind, CAST(c.card_no AS VARCHAR) AS key FROM (SELECT user_id, unnest(cards) AS c FROM accounts)
    UNION ALL SELECT user_id, 'email', lower(trim(email)) FROM accounts WHERE trim(email) <> ''
    UNION ALL SELECT user_id, 'device', CAST(device_id AS VARCHAR) FROM sessions WHERE user_id IN (SELECT user_id FROM accounts)
  ) WHERE key IS NOT NULL
),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b, a.kind FROM keys a JOIN keys b ON a.kind = b.kind AND a.key = b.key AND a.user_id <> b.user_id),
reached AS (
  SELECT a AS user_id, a AS other FROM links
  UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT user_id, min(other) AS group_id, count(*) AS accounts,
       EXISTS (SELECT 1 FROM links l WHERE l.a = r.user_id AND kind = 'card') AS shares_card,
       EXISTS (SELECT 1 FROM links l WHERE l.a = r.user_id AND kind = 'email') AS shares_email,
       EXISTS (SELECT 1 FROM links l WHERE l.a = r.user_id AND kind = 'device') AS shares_device
FROM reached r GROUP BY user_id
