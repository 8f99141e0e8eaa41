-- Contactable customers last seen exactly 90 days ago with loose paid spend over 300,000 and no win-back email in a year.
WITH {views}, spend AS (SELECT user_id, sum(total_price + remaining) AS spend FROM paid_loose_orders GROUP BY user_id)
SELECT u.user_id, s.spend::BIGINT AS spend FROM app_users u JOIN spend s ON s.user_id = u.user_id
WHERE u.email IS NOT NULL AND trim(u.email) <> ''
  AND CAST(u.last_login AS DATE) = CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 90 DAY
  AND s.spend > 300000
  AND NOT EXISTS (SELECT 1 FROM delivery_logs l WHERE l.user_id = u.user_id AND l.feature = 'winback'
                  AND lower(l.status) IN ('queued', 'sending', 'sent') AND l.created_at >= TIMESTAMP '{as_of}' - INTERVAL 1 YEAR)
