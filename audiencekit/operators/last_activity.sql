-- Newest cart line or order of any status per customer with cart lines.
WITH c AS (SELECT user_id, max(created_at) AS last_cart_at FROM cart_lines GROUP BY user_id),
o AS (SELECT user_id, max(created_at) AS last_order_at FROM shop_orders GROUP BY user_id)
SELECT c.user_id, c.last_cart_at, coalesce(o.last_order_at, TIMESTAMP '2000-01-01 00:00:00') AS last_order_at,
  greatest(c.last_cart_at, coalesce(o.last_order_at, TIMESTAMP '2000-01-01 00:00:00')) AS last_activity
FROM c LEFT JOIN o ON o.user_id = c.user_id
