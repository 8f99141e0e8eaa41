-- Cart customers without a live leftover_cart email at or after their last activity.
WITH c AS (SELECT user_id, max(created_at) AS last_cart_at FROM cart_lines GROUP BY user_id),
o AS (SELECT user_id, max(created_at) AS last_order_at FROM shop_orders GROUP BY user_id),
a AS (SELECT c.user_id, greatest(c.last_cart_at, coalesce(o.last_order_at, TIMESTAMP '2000-01-01')) AS last_activity
      FROM c LEFT JOIN o ON o.user_id = c.user_id)
SELECT a.user_id, a.last_activity FROM a
WHERE NOT EXISTS (
  SELECT 1 FROM delivery_logs d
  WHERE d.user_id = a.user_id AND d.feature = 'leftover_cart'
    AND lower(d.status) IN ('queued', 'sending', 'sent') AND d.created_at >= a.last_activity)
