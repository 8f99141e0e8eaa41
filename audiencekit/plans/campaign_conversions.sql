-- Per campaign feature and send day: live emails, those followed by a non-cancelled order within 7 days, and the rate.
WITH e AS (
  SELECT d.feature, d.created_at,
    EXISTS (SELECT 1 FROM shop_orders o
            WHERE o.user_id = d.user_id AND (o.status IS NULL OR lower(trim(o.status)) NOT IN ('cancelled', 'canceled'))
              AND o.created_at >= d.created_at AND o.created_at < d.created_at + INTERVAL 7 DAY) AS converted
  FROM delivery_logs d
  WHERE lower(d.status) IN ('queued', 'sending', 'sent') AND d.user_id IS NOT NULL
)
SELECT feature, CAST(created_at AS DATE) AS send_date, count(*)::BIGINT AS emails,
  sum(CASE WHEN converted THEN 1 ELSE 0 END)::BIGINT AS converted,
  sum(CASE WHEN converted THEN 1 ELSE 0 END) / count(*) AS conversion_rate
FROM e GROUP BY ALL
