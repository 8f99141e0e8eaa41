-- Contactable customers with a sellable cart item, idle exactly 14 days, with no cart email since.
WITH {views}, c AS (SELECT user_id, max(created_at) AS last_cart_at FROM cart_lines GROUP BY user_id),
o AS (SELECT user_id, max(created_at) AS last_order_at FROM shop_orders GROUP BY user_id),
a AS (SELECT c.user_id, greatest(c.last_cart_at, coalesce(o.last_order_at, TIMESTAMP '2000-01-01')) AS last_activity
      FROM c LEFT JOIN o ON o.user_id = c.user_id)
SELECT a.user_id, a.last_activity FROM a JOIN contactable u ON u.user_id = a.user_id
WHERE CAST(a.last_activity AS DATE) = CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 14 DAY
  AND EXISTS (SELECT 1 FROM cart_lines l JOIN flags f ON f.item_id = l.item_id AND f.is_base WHERE l.user_id = a.user_id)
  AND NOT EXISTS (SELECT 1 FROM delivery_logs d WHERE d.user_id = a.user_id AND d.feature = 'leftover_cart'
                  AND lower(d.status) IN ('queued', 'sending', 'sent') AND d.created_at >= a.last_activity)
