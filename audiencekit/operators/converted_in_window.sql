-- For each live email: did its customer place a non-cancelled order within 7 days of it?
SELECT d.user_id, d.created_at AS from_ts, d.created_at + INTERVAL 7 DAY AS to_ts,
  EXISTS (SELECT 1 FROM shop_orders o
          WHERE o.user_id = d.user_id AND (o.status IS NULL OR lower(trim(o.status)) NOT IN ('cancelled', 'canceled'))
            AND o.created_at >= d.created_at AND o.created_at < d.created_at + INTERVAL 7 DAY) AS converted
FROM delivery_logs d
WHERE lower(d.status) IN ('queued', 'sending', 'sent') AND d.user_id IS NOT NULL
